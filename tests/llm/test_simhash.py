import random
import re

import numpy as np
import xxhash

from stayscope.llm import simhash


def slow_fingerprint(text, size=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    for text in ("", None, " \n ", "One", "É Two\x0bthree x  four\nFIVE six", "a b c d " * 40):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_thresholds_are_the_cheapest_that_lose_no_pair():
    cost = [[1, 5, 90], [4, 6, 9], [2, 50, 99]]
    best = min((sum(c[t] for c, t in zip(cost, ts) if t >= 0), list(ts))
               for ts in np.ndindex(4, 4, 4) for ts in [tuple(t - 1 for t in ts)] if sum(ts) == 0)
    assert simhash.best_thresholds(cost, 0) == best


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    marks = []
    for _ in range(60):
        mark = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            marks.append(mark)
            mark ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    marks = sorted({m - (1 << 64) if m >> 63 else m for m in marks})
    close = {(a, b) for a in marks for b in marks if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2}
    table = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    assert {tuple(r) for r in simhash.near_fingerprints(table, 2).collect()} == close


def test_every_plan_finds_every_pair():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for rows in (10, 10 ** 5, 10 ** 9, 10 ** 12):
        plan = simhash.probe_plan(sample, rows, 2)
        for _ in range(200):
            flipped = set(rng.choice(64, 2, replace=False).tolist())
            assert any(len(flipped & set(group)) <= t for group, t in plan)


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(3, base), (1, base), (2, base + " end"), (9, None), (8, ""), (None, base), (5, "other words here"),
            (5, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' fingerprint", "1 id")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[3].component_id == by_id[1].component_id == by_id[None].component_id == 1
    assert by_id[9].fingerprint == "0" * 16 and by_id[9].component_id == 8
    assert by_id[2].fingerprint == f"{slow_fingerprint(base + ' end'):016x}"
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []


def test_components_match_linking_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 200]))) for _ in range(40)]
    texts += [" ".join([*t.split()[:-1], rng.choice(words)]) for t in texts for _ in range(2)]
    marks = [slow_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            root[i] = min(root[j] for j, b in enumerate(marks) if bin(a ^ b).count("1") <= 2)
        root = [root[r] for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(root)) and len(set(root)) < len(root)


def test_dropping_near_duplicates_loses_no_other_text(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(3, base), (1, base), (2, "one text"), (2, "quite another text"), (4, "given twice"), (4, "given twice"),
            (None, base), (None, "without an id"), (3, "unlike its namesake"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' fingerprint", "1 id", "0 component_id")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted((str(i), str(t)) for i, t in [
        (1, base), (2, "one text"), (2, "quite another text"), (4, "given twice"), (None, "without an id"),
        (3, "unlike its namesake"), (7, None)])
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []
