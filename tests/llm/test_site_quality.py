import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stayscope.llm import site_quality


def test_held_out_accuracy(spark, root_mid):
    root = os.path.join(os.path.dirname(root_mid), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    judged = site_quality.judge_documents(docs, labels.where(~held)).join(
        labels.where(held).withColumnsRenamed({"quality": "good", "toxic": "bad"}), "doc_id")
    right = judged.agg(F.avg(((F.col("quality") > 0.5) == (F.col("good") == 1)).cast("int")),
                       F.avg(((F.col("toxic") > 0.5) == (F.col("bad") == 1)).cast("int"))).first()
    assert min(right) > 0.96
    caught = judged.where("bad = 1").agg(F.avg((F.col("toxic") > 0.5).cast("int"))).first()[0]
    flagged = judged.where("bad = 0").agg(F.avg((F.col("toxic") > 0.5).cast("int"))).first()[0]
    assert caught > 0.85 and flagged < 0.005


def test_small_sites_are_pulled_to_the_whole(spark):
    rows = [("big", "en", float(i % 10 > 0)) for i in range(1000)] + [("poor", "en", float(i % 2)) for i in range(1000)]
    rows += [("tiny", "en", 0.0)]
    overall, shares = site_quality.shrunken_shares(spark.createDataFrame(rows, "site string, section string, quality double"), "quality")
    share = {r.site: r.share for r in shares.collect()}
    assert overall == pytest.approx(0.7, abs=0.01)
    assert share["big"] == pytest.approx(0.9, abs=0.02) and share["poor"] == pytest.approx(0.5, abs=0.02)
    assert 0.4 < share["tiny"] < overall


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "a text", None, None), (None, None, "s", "en"), (1, "", "s", "en")],
                                 "doc_id long, text string, source string, lang string").selectExpr("*", "1 words", "2 toxic")
    labels = spark.createDataFrame([(1, 1, None), (1, None, None)], "doc_id long, quality int, toxic int")
    assert len(site_quality.judge_documents(docs, labels).collect()) == 3
    assert len(site_quality.judge_documents(docs, labels.limit(0)).collect()) == 3
    assert site_quality.judge_documents(docs.limit(0), labels).collect() == []


def test_works_in_a_session_that_observed_a_table(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    docs = spark.range(60).selectExpr("id doc_id", "concat('text ', repeat('# ', id % 9)) text", "'s' source", "'en' lang")
    labels = docs.selectExpr("doc_id", "int(doc_id % 9 < 4) quality", "0 toxic")
    assert len(site_quality.judge_documents(docs, labels).collect()) == 60
