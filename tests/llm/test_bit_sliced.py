import numpy as np
from pyspark.sql import functions as F

from stayscope.llm import bit_sliced, vector_blocks

SCHEMA = "vec_id long, embedding array<float>"


def slow(rows, asked, k):
    """Every query against every row, in plain Python."""
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in filter(asked, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def vectors(n, seed=3, size=7, scale=1.0):
    rng = np.random.default_rng(seed)
    return [(i, (scale * rng.normal(size=size)).tolist()) for i in range(n)]


def test_matches_all_pairs_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_blocks, "BATCH_ROWS", 7)
    rows = vectors(150)
    rows += [(i, rows[10][1]) for i in range(200, 260)]  # one very common vector
    rows += [(300, None), (305, [1.0, None] + [0.0] * 5), (310, [float("nan")] * 7), (315, [float("inf")] + [0.0] * 6),
             (320, [0.0] * 7), (325, [100.0] * 7), (330, [-100.0] * 7), (335, [0.5, -0.5])]
    table = spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA).selectExpr("*", "1 id", "2 block", "3 score")
    got = bit_sliced.highest_products(table, F.col("id") % 5 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == slow(rows, lambda i: i % 5 == 0, 5)


def test_few_or_no_rows(spark):
    rows = vectors(3)
    for n in (0, 1, 3):
        got = bit_sliced.highest_products(spark.createDataFrame(rows[:n], SCHEMA), F.col("id") >= 0)
        assert sorted(map(tuple, got.collect())) == slow(rows[:n], lambda i: True, 5)


def test_bitmaps_add_up_to_weighted_sums():
    rng = np.random.default_rng(0)
    codes, weights = rng.integers(0, 60, (130, 9)), rng.integers(-40, 40, (11, 9))
    sums = bit_sliced.weighted_sums(bit_sliced.bitmaps(codes), weights)
    bits = [np.unpackbits(s.view(np.uint8), axis=1, bitorder="little")[:, :130].astype(np.int64) for s in sums]
    total = sum(b << place for place, b in enumerate(bits))
    turned = np.where(weights[:, None] < 0, 63 - codes, codes)
    assert (total == (np.abs(weights)[:, None] * turned).sum(axis=2)).all()
    every = np.packbits(np.arange(192) < 130, bitorder="little").view(np.uint64) * np.ones((11, 1), np.uint64)
    assert (bit_sliced.kth_highest(sums, every, 4) == np.sort(total, axis=1)[:, -4]).all()
    least = total[:, 7]
    found = np.unpackbits(bit_sliced.at_least(sums, every, least).view(np.uint8), axis=1, bitorder="little")[:, :130]
    assert (found == (total >= least[:, None])).all()
