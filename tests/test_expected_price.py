import statistics

import pytest
from pyspark.sql import functions as F

from stayscope.plans.expected_price import expected_listing_price
from stayscope.sources.storage import run_folder
from tests.oracle import data_root


def _expected(spark, listings):
    rows = expected_listing_price(listings, run_folder(spark, "test-expected-price")).collect()
    assert len(rows) == listings.select("id").distinct().count()
    return {r.id: (r.price, r.expected_price) for r in rows}


def test_expected_prices_beat_the_median_and_follow_a_plain_rule(spark):
    listings = spark.read.parquet(f"{data_root('sf0.01')}/listings.parquet")
    found = _expected(spark, listings)
    priced = {i: (p, e) for i, (p, e) in found.items() if p is not None}
    assert all(e > 0 for _, e in found.values())
    middle = statistics.median(p for p, _ in priced.values())
    error = statistics.mean(abs(p - e) for p, e in priced.values())
    assert error <= 1.1 * statistics.mean(abs(p - middle) for p, _ in priced.values())

    ruled = _expected(spark, listings.withColumn("price", F.concat(F.lit("$"), F.col("accommodates") * 40)))
    close = [abs(e - p) <= 0.2 * p for p, e in ruled.values() if p is not None]
    assert sum(close) >= 0.9 * len(close)


def test_own_price_has_no_influence(spark):
    listings = spark.read.parquet(f"{data_root('sf0.001')}/listings.parquet")
    one = listings.select(F.min("id")).first()[0]
    dearer = listings.withColumn("price", F.when(F.col("id") == one, "$99,999.00").otherwise(F.col("price")))
    assert _expected(spark, dearer)[one][1] == pytest.approx(_expected(spark, listings)[one][1], rel=1e-9)


def test_tables_without_prices(spark):
    listings = spark.read.parquet(f"{data_root('odd')}/listings.parquet")
    assert set(_expected(spark, listings.withColumn("price", F.lit("N/A"))).values()) == {(None, None)}
    assert _expected(spark, listings.limit(0)) == {}
