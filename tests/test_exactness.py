"""Cases where a near miss would change the data: worked out by hand."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayscope.functions.dates import night
from stayscope.functions.money import price_value
from stayscope.functions.text import letter_words
from stayscope.plans.jobs import export_scored_reviews_csv
from stayscope.plans.lake import lake_scored_reviews_at, sentiment_share_by_market_month
from stayscope.plans.marts import rising_used_listings_over_time_at
from stayscope.sources.tables import read_table
from stayscope.streaming.calendar_streams import stream_rising_used_listings_at
from stayscope.streaming.review_streams import stream_dedup_reviews_at


def test_prices_keep_their_digits(spark):
    texts = ["$12.345", "$12345678901234567.00", "$ 1,250.5", "N/A"]
    df = spark.createDataFrame([(t,) for t in texts], "p string").select(price_value("p"))
    assert [r[0] for r in df.collect()] == [Decimal("12.345"), Decimal("12345678901234567"), Decimal("1250.5"), None]


def test_a_day_followed_by_a_line_feed_is_no_day(spark):
    df = spark.createDataFrame([("2016-09-06",), ("2016-09-06\n",), ("x2016-09-06",)], "d string").select(night("d"))
    assert [r[0] for r in df.collect()] == [dt.date(2016, 9, 6), None, None]


def test_words_are_found_before_they_are_lowered(spark):
    words = spark.range(1).select(letter_words(F.lit("İstanbul 2x Ünder-Way"))).first()[0]
    assert len(words) == 4 and words[0].endswith("stanbul") and words[1:] == ["x", "ünder", "way"]


def runs_of_words(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else None


def test_export_keeps_empty_and_missing_apart(spark, tmp_path, root_small):
    scored = lake_scored_reviews_at(spark, root_small).limit(3)
    names = F.element_at(F.array(F.lit(""), F.lit(None).cast("string"), F.lit('"')), (F.monotonically_increasing_id() % 3 + 1).cast("int"))
    rows = scored.coalesce(1).withColumn("reviewer_name", names).collect()
    back = export_scored_reviews_csv(spark, spark.createDataFrame(rows, scored.schema), str(tmp_path / "out"))
    assert Counter(back.collect()) == Counter(rows)


def test_shares_of_a_month_add_up_with_two_labels_for_one_review(spark):
    day = dt.date(2016, 5, 3)
    scored = spark.createDataFrame([(1, 7, day, "negative"), (1, 7, day, "positive"), (1, 8, day, "positive")],
                                   "listing_id long, id long, date date, sentiments string")
    listings = spark.createDataFrame([(1, "Boston")], "id long, market string")
    got = {r.sentiments: r.share for r in sentiment_share_by_market_month(scored, listings).collect()}
    assert got == {"negative": 0.5, "positive": 0.5}


@pytest.mark.parametrize("table", ["listing_calendar", "reviews"])
def test_streams_read_a_folder_of_files(spark, tmp_path, root_small, table):
    read_table(spark, root_small, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    if table == "reviews":
        got, want = stream_dedup_reviews_at(spark, str(tmp_path)), read_table(spark, root_small, "reviews").select("id").distinct()
        assert got.count() == want.count()
    else:
        got = stream_rising_used_listings_at(spark, str(tmp_path)).collect()
        assert Counter(got) == Counter(rising_used_listings_over_time_at(spark, root_small).collect())
