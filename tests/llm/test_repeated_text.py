import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.llm.repeated_text import remove_repeated_text
from stayscope.llm.suffix_order import SuffixOrder
from stayscope.llm.tables import join_counted


def brute_force(texts, length):
    """Removed byte positions of each text, window by window."""
    seen, out = {}, [set() for _ in texts]
    for i, t in enumerate(texts):
        for s in range(len(t) - length + 1):
            seen.setdefault(t[s:s + length], []).append((i, s))
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                out[i].update(range(s, s + length))
    return out


def corpus():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, line = prose(60), prose(20)
    texts = [prose(80) for _ in range(12)] + [prose(10) + passage + prose(10) for _ in range(15)]
    texts += [passage[k:] + word() for k in range(0, 60, 7)] + [line * 5, "ab" * 300, "a" * 500, "a" * 99]
    near = prose(90)
    for _ in range(12):
        k = rng.randrange(len(near))
        texts.append(near[:k] + word() + near[k + 3:])
    return texts + [texts[0], texts[0], "", None, "é" * 100]


@pytest.mark.parametrize("group_limit", [4000, 3])
def test_removes_exactly_the_repeated_bytes(spark, group_limit):
    texts = corpus()
    length = 100
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, owner string")
    got = {r.doc_id: r for r in remove_repeated_text(docs, length=length, group_limit=group_limit).collect()}
    raw = [(t or "").encode() for t in texts]
    assert len(got) == len(texts)
    for i, gone in enumerate(brute_force(raw, length)):
        spans = {p for s in got[i].removed for p in range(s.start, s.end)}
        assert spans == gone, i
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(raw[i]) if p not in gone)
        assert got[i].n_bytes == len(raw[i])


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(700))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[100:600]), (None, None)], "doc_id long, text string")
    rows = remove_repeated_text(docs).collect()
    assert sorted(len(r.kept) for r in rows) == [0, 0, 0, 0]
    assert remove_repeated_text(docs.limit(0)).collect() == []


def test_suffix_order_sorts_like_bytes():
    rng = np.random.default_rng(3)
    data = np.tile(rng.integers(97, 100, 150).astype(np.uint8), 4)
    data[::97] = 120
    starts, depth = np.arange(len(data) - 40 + 1), 40
    order = SuffixOrder(data, depth).sort(starts)
    raw = data.tobytes()
    assert order.tolist() == sorted(starts.tolist(), key=lambda s: raw[s:s + depth])


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_rows_of_a_common_key_do_not_meet_in_one_task(spark, how):
    rows = spark.range(0, 4000, 1, 8).select("id", F.when(F.col("id") % 10 == 0, F.col("id") % 400).otherwise(-1).alias("key"))
    marks = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("key != 40")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        joined = join_counted(rows, marks, ["key"], how, together=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.id for r in joined) == [i for i in range(4000) if i % 10 or i % 400 != 40]
    tasks = [r.task for r in joined if r.key == -1]
    assert len(tasks) == 3600 and max(tasks.count(t) for t in set(tasks)) < 1200
