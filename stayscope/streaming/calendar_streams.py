"""Calendar marts kept current while calendar rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.config import SEASON_FIRST, SEASON_LAST, STUDY_MARKETS
from stayscope.functions.dates import day_text_between, night
from stayscope.functions.money import price_value
from stayscope.operators.dimension import listing_attribute_copies, listing_markets
from stayscope.sources.storage import read_written, run_folder
from stayscope.sources.tables import LISTING_CALENDAR, read_table
from stayscope.streaming.runner import append_changes, keep_current, read_latest, stream_files


def rising_used_listings_stream(calendar: DataFrame, first=SEASON_FIRST, last=SEASON_LAST) -> DataFrame:
    """Used nights per day of the season, as a streaming aggregate."""
    return (calendar.where((F.col("available") == "f") & day_text_between("date", first, last))
            .select(night("date").alias("date")).where(F.col("date").isNotNull())
            .groupBy("date").agg(F.count(F.lit(1)).alias("amount_of_listings"))
            .select("amount_of_listings", "date"))


def weekly_used_nights_stream(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Used and open nights per market and Monday-to-Sunday week (stream-static join)."""
    rows = (calendar.where(F.col("available").isin("t", "f"))
            .select("listing_id", night("date").alias("d"), "available").where(F.col("d").isNotNull())
            .join(listing_markets(listings), "listing_id"))
    week = F.date_sub(F.col("d"), F.weekday(F.col("d")))
    return (rows.groupBy("market", week.alias("week_start"))
            .agg(F.count(F.when(F.col("available") == "f", F.lit(1))).alias("used_nights"),
                 F.count(F.when(F.col("available") == "t", F.lit(1))).alias("open_nights")))


def avg_open_price_stream(calendar: DataFrame, listings: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Mean open-night price per day and market; every listings row of an id pairs."""
    dim = listing_attribute_copies(listings.where(F.col("market").isin(*markets)), "market")
    rows = (calendar.where(F.col("available") == "t")
            .select("listing_id", night("date").alias("date"), price_value("price").alias("v"))
            .where(F.col("date").isNotNull())
            .join(dim, "listing_id"))
    return (rows.groupBy("date", "market")
            .agg(F.try_divide(F.sum(F.col("v") * F.col("copies")).cast("double"),
                              F.sum(F.when(F.col("v").isNotNull(), F.col("copies")))).alias("avg_price_in_usd"))
            .select("date", "avg_price_in_usd", F.col("market").alias("city")))


def latest_night_state_stream(calendar: DataFrame) -> DataFrame:
    """Each report of a listing-night's availability and price, with the order of its arrival.

    "Latest" is arrival order: the newest file, then the later row in it,
    read from the file metadata of the stream source.
    """
    order = F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_name"),
                     F.col("_metadata.row_index"))
    return (calendar.select("listing_id", night("date").alias("date"), "available", "price",
                            F.lit(1).cast("bigint").alias("reports"), order.alias("arrival"))
            .where(F.col("date").isNotNull()))


def _run(spark, root, name, build):
    folder = run_folder(spark, name)
    stream = stream_files(spark, root, LISTING_CALENDAR, "listing_calendar.parquet")
    keep_current(build(stream), f"{folder}/result", f"{folder}/checkpoint")
    return read_written(spark, f"{folder}/result")


def stream_rising_used_listings_at(spark: SparkSession, root: str) -> DataFrame:
    """Used nights per day of the season, kept current over the calendar stream."""
    return _run(spark, root, "stream_rising_used_listings", rising_used_listings_stream)


def stream_weekly_used_nights_by_market_at(spark: SparkSession, root: str) -> DataFrame:
    """Used and open nights per market and Monday-to-Sunday week, over the calendar stream."""
    listings = read_table(spark, root, "listings")
    return _run(spark, root, "stream_weekly_used_nights", lambda s: weekly_used_nights_stream(s, listings))


def stream_avg_open_price_by_day_at(spark: SparkSession, root: str) -> DataFrame:
    """Mean open-night price per day for Boston and Seattle, over the calendar stream."""
    listings = read_table(spark, root, "listings")
    return _run(spark, root, "stream_avg_open_price", lambda s: avg_open_price_stream(s, listings))


def stream_calendar_latest_state_at(spark: SparkSession, root: str) -> DataFrame:
    """Latest state per listing-night; a batch stores only the nights it changes."""
    folder, keys = run_folder(spark, "stream_calendar_latest_state"), ["listing_id", "date"]
    stream = stream_files(spark, root, LISTING_CALENDAR, "listing_calendar.parquet")
    append_changes(latest_night_state_stream(stream), f"{folder}/result", f"{folder}/checkpoint", keys)
    return read_latest(spark, f"{folder}/result", keys)


# Reference SQL (DuckDB) of the final results.
STREAM_WEEKLY_USED_NIGHTS_BY_MARKET_SQL = """
WITH c AS (SELECT listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   THEN TRY_CAST(date AS DATE) END AS d, available FROM listing_calendar)
SELECT m.market, (c.d - CAST(isodow(c.d) - 1 AS INTEGER)) AS week_start,
       count(*) FILTER (WHERE c.available = 'f') AS used_nights,
       count(*) FILTER (WHERE c.available = 't') AS open_nights
FROM c JOIN (SELECT DISTINCT id AS listing_id, market FROM listings WHERE market IS NOT NULL) m
  ON m.listing_id = c.listing_id
WHERE c.d IS NOT NULL AND c.available IN ('t', 'f')
GROUP BY m.market, week_start
"""

STREAM_RISING_USED_LISTINGS_SQL = """
SELECT count(*) AS amount_of_listings, d AS date
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d,
             available FROM listing_calendar) c
WHERE available = 'f' AND d BETWEEN DATE '2016-09-06' AND DATE '2017-01-02'
GROUP BY d
"""
