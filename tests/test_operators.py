import random

import numpy as np
from pyspark.sql import functions as F
from stayscope.operators.nearby import sums_nearby
from stayscope.operators.small import deal_by
from stayscope.operators.topk import top_k


def _union_find_components(edges):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for l, r in edges:
        a, b = find(("l", l)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for l, _ in edges:
        groups.setdefault(find(("l", l)), set()).add(l)
    return {l: min(g) for g in groups.values() for l in g}


def test_top_k_matches_sort(spark):
    rnd = random.Random(5)
    data = [(g, f"w{rnd.randint(0, 300)}", rnd.randint(0, 20)) for g in ("a", "b") for _ in range(400)]
    df = spark.createDataFrame(data, "g string, word string, n int").groupBy("g", "word").agg(F.sum("n").alias("n"))
    got = [(r.g, r.rank, r.word) for r in top_k(df, ["g"], [F.desc("n"), F.asc("word")], 5,
                                                  bucket_by=["word"], buckets=7).collect()]
    expected = []
    for g in ("a", "b"):
        rows = sorted([(r.n, r.word) for r in df.where(F.col("g") == g).collect()], key=lambda t: (-t[0], t[1]))
        expected += [(g, i + 1, w) for i, (_, w) in enumerate(rows[:5])]
    assert sorted(got) == sorted(expected)


def test_grouping_nights_takes_more_parts_for_more_rows_and_one_shuffle(spark):
    rows = spark.range(1000).selectExpr("id % 10 AS a", "id % 7 AS b", "id AS c")
    dealt = deal_by(rows, 1000, "a", "b", rows_each=10)
    assert dealt.rdd.getNumPartitions() == 100
    plan = dealt.groupBy("a", "b", "c").count().groupBy("a", "b").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_crowded_places_are_added_up_without_pairs(spark):
    rng = np.random.default_rng(5)
    lat = np.r_[rng.normal(47.6, 0.008, 900), rng.normal(-17.0, 0.004, 300), 89.9999, -90.0]
    lon = np.r_[rng.normal(-122.3, 0.01, 900), (rng.normal(180, 0.004, 300) + 180) % 360 - 180, 10.0, 3.0]  # also at the date line
    value = rng.integers(1, 10 ** 12, len(lat))
    a, b = np.radians(lat), np.radians(lon)
    h = np.sin((a[:, None] - a) / 2) ** 2 + np.cos(a[:, None]) * np.cos(a) * np.sin((b[:, None] - b) / 2) ** 2
    want = dict(zip(zip(lat.tolist(), lon.tolist()), ((2 * 6_371_000 * np.arcsin(np.sqrt(h)) <= 500) @ value).tolist()))
    places = spark.createDataFrame(list(zip(lat.tolist(), lon.tolist(), value.tolist())), "lat double, lon double, v long")
    sums = sums_nearby(places, ["v"], 500.0)
    assert "Join" not in sums._jdf.queryExecution().executedPlan().toString()
    assert {(r.lat, r.lon): r.v for r in sums.collect()} == want
