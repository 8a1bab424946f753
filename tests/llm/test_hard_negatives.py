import numpy as np
from pyspark.sql import functions as F

from stayscope.llm import hard_negatives, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int"


def slow(rows, asked):
    """Every anchor against every row, in plain Python."""
    whole = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in filter(asked, whole):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a][0], v)), i) for i, (v, _) in whole.items() if i != a)
        for p, positive in [(-s, i) for s, i in ranked if whole[i][1] == whole[a][1]][:5]:
            hard = [(-s, i) for s, i in ranked if whole[i][1] != whole[a][1] and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(out)


def grouped_vectors(n, labels=4, size=6):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(labels, size))
    return [(i, (centres[i % labels] * 0.3 + 0.3 * rng.normal(size=size)).tolist(), i % labels) for i in range(n)]


def test_matches_all_pairs_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_blocks, "BATCH_ROWS", 9)
    rows = grouped_vectors(200)
    rows += [(i, rows[12][1], 1) for i in range(300, 340)]  # one very common vector
    rows += [(400, None, 1), (404, rows[3][1], None), (408, [None] * 6, 2), (412, [float("nan")] * 6, 2), (416, [0.0] * 6, 0),
             (420, [0.001] * 6, 0), (424, [9.0] * 6, 3), (428, rows[3][1], 99)]
    table = spark.createDataFrame([*rows, rows[8], rows[8]], SCHEMA).selectExpr("*", "1 id", "2 positives", "3 block")
    got = hard_negatives.hard_negatives(table, F.col("id") % 4 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == slow(rows, lambda i: i % 4 == 0)


def test_few_or_no_rows(spark):
    rows = grouped_vectors(8, labels=2)
    for n in (0, 1, 8):
        got = hard_negatives.hard_negatives(spark.createDataFrame(rows[:n], SCHEMA), F.col("id") >= 0)
        assert sorted(map(tuple, got.collect())) == slow(rows[:n], lambda i: True)


def test_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-200, 200, (40, 12)), rng.integers(-200, 200, (60, 12))
    a[0], b[0], b[1] = 0, a[1], -a[1]
    directions = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    for n in (0, 1, 5, 12):
        low, high = hard_negatives.score_bounds(*(hard_negatives.lengths_and_angles(v, directions[:, :n]) for v in (a, b)))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
