"""Guest reports against plain Python versions of what they compute."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stayscope.operators.word_index import build_word_index, counted, search_word_index
from stayscope.plans import guests
from stayscope.sources.storage import run_folder
from stayscope.sources.tables import read_table
from tests.rows import d, reviews


def slow_search(rows, phrase, k=20):
    words = lambda t: [w.lower() for w in re.findall(r"[^\W\d_]+", t or "")]
    docs = [(i, t, Counter(words(t))) for i, t in set(rows) if words(t)]
    mean = sum(sum(c.values()) for *_, c in docs) / max(1, len(docs))
    out = []
    for i, t, c in docs:
        score = 0.0
        for w in set(words(phrase)) & set(c):
            n = sum(w in other for *_, other in docs)
            score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * c[w] / (
                c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
        if set(words(phrase)) & set(c):
            out.append((-round(score, 6), i, t))
    return [(rank, i, -s, t) for rank, (s, i, t) in enumerate(sorted(out)[:k], 1)]


def test_search_ranks_like_a_plain_scan(spark):
    rng = random.Random(1)
    vocabulary = ["noisy", "street", "STREET", "quiet", "Zoë", "room", "été", "bed"]
    rows = [(i % 90, " ".join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(120)]
    rows += [(5, "noisy street"), (5, "Street, noisy!"), (5, "Street, noisy!"), (500, None), (501, ""), (502, "123 !")]
    rows += [(i, "the very same noisy street") for i in range(600, 640)]
    folder = run_folder(spark, "test_index")
    build_word_index(spark.createDataFrame(rows, "id long, comments string"), folder, "id", "comments")
    for phrase in ("noisy street", "Street? NOISY", "été zoë", "unheard", "", "room"):
        got = [tuple(r) for r in search_word_index(spark, folder, phrase).collect()]
        assert got == slow_search(rows, phrase), phrase


def test_words_are_counted_without_a_shuffle(spark):
    texts = [["b", "a", "b", "c", "b"], ["a"], []]
    rows = spark.createDataFrame([(i, sorted(t)) for i, t in enumerate(texts)], "id long, words array<string>")
    counts = rows.select("id", counted("words").alias("counts"))
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.id: dict(map(tuple, r.counts)) for r in counts.collect()} == {i: dict(Counter(t)) for i, t in enumerate(texts)}


def test_guests_of_any_period_are_close_to_exact(spark, root_mid):
    table = read_table(spark, root_mid, "reviews")
    summary = guests.day_range_sketches(table, "date", "reviewer_id").cache()
    rows = [(r.date, r.reviewer_id) for r in table.select("date", "reviewer_id").collect()]
    rng, periods = random.Random(3), [(d("1960-01-01"), d("1960-01-01")), (d("1900-01-01"), d("2100-01-01")), (rows[0][0],) * 2]
    for _ in range(60):
        first = dt.date(2009, 1, 1) + dt.timedelta(rng.randrange(2900))
        periods.append((first, first + dt.timedelta(rng.choice([0, 1, 6, 30, 200, 1500]))))
    found = guests.guests_in_periods(summary, spark.createDataFrame(periods + periods[:3], "first_day date, last_day date"))
    got = {(r.first_day, r.last_day): (r.review_rows, r.guests_approx) for r in found.collect()}
    assert set(got) == set(periods) and found.count() == len(set(periods))
    for a, b in periods:
        inside = [g for day, g in rows if a <= day <= b]
        assert got[a, b][0] == len(inside)
        assert abs(got[a, b][1] - len(set(inside))) <= max(1, 0.05 * len(set(inside)))


def test_influence_solves_its_equation(spark):
    rng = random.Random(7)
    pairs = [(rng.choice([1, 2, 3, rng.randint(4, 40)]), rng.randint(1, 60)) for _ in range(200)]
    pairs += [(100, 900), (101, 901), (102, 902), (102, 902)]  # listings that share no guest
    by_guest = defaultdict(set)
    for listing, guest in pairs:
        by_guest[guest].add(listing)
    nodes = sorted({p[0] for p in pairs})
    w = np.array([[sum({a, b} <= g for g in by_guest.values()) if a != b else 0 for b in nodes] for a in nodes], float)
    n, strength = len(nodes), w.sum(axis=0)
    step = np.where(strength > 0, w / np.maximum(strength, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    table = reviews(spark, [(a, i, d("2015-01-01"), g, None, None) for i, (a, g) in enumerate(pairs)])
    got = {r.listing_id: r.score for r in guests.listing_influence(table).collect()}
    assert [got[x] for x in nodes] == pytest.approx(exact.tolist(), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1, abs=1e-4)
    assert got[100] == got[101] == got[102]
    alone = guests.listing_influence(table.where("listing_id >= 100")).collect()
    assert [r.score for r in alone] == pytest.approx([1 / 3] * 3)
    assert guests.listing_influence(table.limit(0)).collect() == []
