import random
import re

from stayscope.llm import pii


def plain(text):
    """The formats as plain leftmost searches, checked afterwards."""
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(d := re.sub("[ -]", "", s)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


def made_up_text(rng):
    # invented pieces that resemble personal data, for the test only
    pieces = ["a.b@c.de", "@", "x@y", "@q.r.s", "10.0.0.255", "1.2.3.4.5.6.7.8", "0001.2.3.4", "999.1.1.1", "4111 1111 1111 1111",
              "4111111111111112", "+1 (555) 555-0100", "+", "+49-30-1234567", " ", " ", ".", "-", "é", "word", "7", "\n", "%", "("]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))


def test_formats_match_plain_searches():
    rng = random.Random(8)
    for text in ["", "1" * 5000, "a" * 5000 + "@", *(made_up_text(rng) for _ in range(4000))]:
        assert pii.sure_finds(text) == plain(text), text


def test_trees_add_spans_and_keep_the_sure_ones(spark):
    rng = random.Random(9)  # the phone numbers below are made up for the test
    texts = [f"please call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} soon {i} or item{rng.randint(10000, 99999)}"
             for i in range(600)] + ["please call 1 (345) 555-1234 soon", None, "", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x"), (1, texts[1])], "doc_id long, text string").selectExpr(
        "*", "1 id", "2 found")
    rows = pii.find_personal_data(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is not None:
            sure = [tuple(s) for s in r.found if s.kind != "other"]
            assert sure == plain(texts[r.doc_id] or "")
            assert not any("item" in texts[r.doc_id][s.start:s.end] for s in r.found)
    assert pii.find_personal_data(docs.limit(0)).collect() == []


def test_common_unlisted_forms_are_found(spark):
    rng = random.Random(3)  # all addresses, numbers and codes below are made up for the test
    forms = [lambda n: f"ann.lee{n % 90}@mail{n % 9}.example.com", lambda n: f"+1 ({200 + n % 700}) 555-{1000 + n % 9000}",
             lambda n: f"{rng.getrandbits(160):040x}", lambda n: f"2021-0{n % 9 + 1}-1{n % 10}", lambda n: f"item{10000 + n}",
             lambda n: f"bob{n % 90} (at) host{n % 9}.org", lambda n: f"017-555-{1000 + n % 9000}"]
    texts = [f"some words {forms[i % 7](rng.randrange(10**6))} and more" for i in range(2100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [0] * 7
    for r in pii.find_personal_data(docs).collect():
        found[r.doc_id % 7] += any(s.kind == "other" for s in r.found)
    assert found[:5] == [0] * 5 and min(found[5:]) >= 290, found


def test_rare_finds_among_many_documents(spark):
    rng = random.Random(5)  # the addresses, numbers and keys below are made up for the test
    texts = [f"order {rng.getrandbits(64):016x} came on 2021-03-1{i % 10} as item{10000 + i}" for i in range(6000)]
    for i in range(0, 6000, 50):
        texts[i] = (f"mail ann{i}@example.com or set api_key = {rng.getrandbits(96):024x} then",
                    f"write to bob{i} (at) example.org today", f"my password is Xy{rng.getrandbits(40)}q now")[i // 50 % 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    others = {r.doc_id: any(s.kind == "other" for s in r.found)
              for r in pii.find_personal_data(docs, sample_docs=600).collect()}
    assert all(others[i] for i in range(0, 6000, 50))
    assert not any(found for i, found in others.items() if i % 50)


def test_best_of_overlapping_spans():
    assert pii.best_apart([(0.2, (0, 5)), (0.9, (4, 8)), (0.5, (7, 9)), (0.1, (9, 12)), (0.9, (4, 8))]) == [(4, 8), (9, 12)]


def test_ensemble_scores_like_its_model(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    rng = random.Random(1)
    rows = [([rng.random() for _ in range(4)],) for _ in range(400)]
    table = spark.createDataFrame([(x, float(x[0] * x[1] > 0.2)) for (x,) in rows], "x array<double>, label double")
    table = table.select(array_to_vector("x").alias("features"), "label", "x")
    model = GBTClassifier(maxIter=5, maxDepth=pii.DEPTH, seed=1).fit(table)
    got = model.transform(table).collect()
    scores = pii.Trees(model).score(pii.np.array([r.x for r in got]))
    assert all((score > 0) == (r.prediction == 1) for score, r in zip(scores, got))


def test_redaction_merges_overlaps():
    assert pii.redact("ab cd ef", [("x", 0, 2), ("y", 1, 5), ("z", 6, 8)]) == "[x] [z]"
