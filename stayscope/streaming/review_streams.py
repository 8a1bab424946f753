"""Review jobs over the review stream: counts, dedup, scoring, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.operators.dimension import listing_markets
from stayscope.plans.lake import REVIEW_COLUMNS, lake_raw_reviews, scored_reviews, sentiment_tables
from stayscope.sources.storage import read_written, run_folder, write_table
from stayscope.sources.tables import REVIEWS, read_table
from stayscope.streaming.runner import append_once, keep_current, run_available, stream_files

SESSION_GAP_DAYS = 30


def review_rows_stream(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review rows per day and market (copies counted), NULL market kept."""
    return (reviews.join(listing_markets(listings, keep_null=True), "listing_id")
            .groupBy("date", "market").agg(F.count(F.lit(1)).alias("review_rows")))


def distinct_reviews_stream(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct review ids per day and market: streaming dedup, then a count."""
    return (reviews.join(listing_markets(listings, keep_null=True), "listing_id")
            .dropDuplicates(["id", "date", "market"])
            .groupBy("date", "market").agg(F.count(F.lit(1)).alias("reviews")))


def dedup_reviews_stream(reviews: DataFrame) -> DataFrame:
    """Each review id once; the dedup state holds every id seen, so late copies drop too."""
    return reviews.dropDuplicates(["id"])


def sessions(history: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Trips per guest: runs of reviews at most ``gap_days`` apart.

    Computed on one row per guest and distinct day, so the window per guest
    holds at most one row per day of the review period.
    """
    days = history.select("reviewer_id", "date").distinct()
    w = Window.partitionBy("reviewer_id").orderBy("date")
    starts = (days.withColumn("_new", F.coalesce(F.datediff("date", F.lag("date").over(w)) > gap_days,
                                                 F.lit(True)).cast("int"))
              .withColumn("_n", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    bounds = Window.partitionBy("reviewer_id", "_n")
    days_in = starts.withColumn("session_start", F.min("date").over(bounds)).select(
        "reviewer_id", "date", "session_start")
    return (history.join(days_in, ["reviewer_id", "date"])
            .groupBy("reviewer_id", "session_start")
            .agg(F.max("date").alias("session_end"), F.countDistinct("id").alias("reviews"),
                 F.countDistinct("listing_id").alias("listings")))


def keep_sessions(reviews: DataFrame, folder: str, buckets: int = 64) -> None:
    """Maintain the sessions table as reviews stream in.

    Each batch stores its distinct rows in the history under its batch id
    (a replayed batch overwrites its own part), then recomputes the sessions
    of the guest buckets it touched and replaces only those buckets.
    """
    spark = reviews.sparkSession
    history_path, sessions_path = f"{folder}/history", f"{folder}/sessions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("reviewer_id", "id", "date", "listing_id").distinct()
                .withColumn("bucket", F.pmod(F.xxhash64("reviewer_id"), F.lit(buckets))))
        write_table(rows, f"{history_path}/batch={batch_id}")
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        history = read_written(spark, history_path).where(F.col("bucket").isin(*touched))
        fresh = sessions(history.drop("batch")).withColumn(
            "bucket", F.pmod(F.xxhash64("reviewer_id"), F.lit(buckets)))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(sessions_path))

    run_available(reviews, f"{folder}/checkpoint", write_batch, mode="append")


def append_new_reviews(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame | None, folder: str) -> None:
    """Score the reviews the lake does not hold yet and append them to ``folder/lake``.

    A review is known if all its columns are equal, so a corrected text is new
    and a re-sent copy is not.  The lake keeps a digest of each review, and only
    digests are compared.  A batch is stored under its id and compared with
    earlier batches alone: replayed after a stop, it replaces its own part.
    """
    spark = reviews.sparkSession
    lake = f"{folder}/lake"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        digest = F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS), {"ignoreNullFields": "false"}), 256)
        rows = lake_raw_reviews(batch).withColumn("digest", digest).dropDuplicates(["digest"])
        if batch_id > 0:
            known = read_written(spark, lake).where(F.col("batch") < batch_id).select("digest")
            rows = rows.join(known, "digest", "left_anti")
        write_table(scored_reviews(rows, lexicon, modifiers), f"{lake}/batch={batch_id}")

    run_available(reviews, f"{folder}/checkpoint", write_batch, mode="append")


# Entry points: the raw reviews table as the stream source.

def _stream(spark, root):
    return stream_files(spark, root, REVIEWS, "reviews.parquet")


def stream_review_counts_by_market_day_at(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews and review rows per day and market, over the review stream."""
    folder = run_folder(spark, "stream_review_counts")
    listings = read_table(spark, root, "listings")
    keep_current(review_rows_stream(_stream(spark, root), listings), f"{folder}/rows", f"{folder}/ck_rows")
    keep_current(distinct_reviews_stream(_stream(spark, root), listings), f"{folder}/ids", f"{folder}/ck_ids")
    rows, ids = read_written(spark, f"{folder}/rows"), read_written(spark, f"{folder}/ids")
    joined = ids.join(rows, ids["date"].eqNullSafe(rows["date"]) & ids["market"].eqNullSafe(rows["market"]))
    return joined.select(ids["date"], ids["market"], "reviews", "review_rows")


def stream_dedup_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    """Each review id delivered once from the review stream, across restarts."""
    folder = run_folder(spark, "stream_dedup_reviews")
    append_once(dedup_reviews_stream(_stream(spark, root)), f"{folder}/out", f"{folder}/checkpoint")
    return read_written(spark, f"{folder}/out").select(*[f.name for f in REVIEWS.fields])


def stream_scored_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    """Arriving reviews labelled and appended to a scored lake, exactly once."""
    folder = run_folder(spark, "stream_scored_reviews")
    append_once(scored_reviews(lake_raw_reviews(_stream(spark, root)), *sentiment_tables(spark, root)),
                f"{folder}/lake", f"{folder}/checkpoint")
    return read_written(spark, f"{folder}/lake")


def stream_reviewer_sessions_at(spark: SparkSession, root: str) -> DataFrame:
    """Guest trips (reviews at most 30 days apart), kept current over the review stream."""
    folder = run_folder(spark, "stream_reviewer_sessions")
    keep_sessions(_stream(spark, root), folder)
    return read_written(spark, f"{folder}/sessions").drop("bucket")


def resume_lake_after_stop_at(spark: SparkSession, root: str) -> DataFrame:
    """Incremental lake: only reviews it does not hold yet are scored and appended, each once.

    The reviews arrive in two deliveries, older ones first; the job ends after each,
    and the second, which repeats the days around the middle, continues where it stopped.
    """
    folder = run_folder(spark, "incremental_lake")
    reviews = read_table(spark, root, "reviews")
    middle = reviews.agg(F.percentile_approx("date", 0.5)).first()[0]
    older = F.coalesce(F.col("date") <= F.lit(middle), F.lit(True))
    newer = F.date_add("date", 30) >= F.lit(middle)
    for part in (older, newer):
        reviews.where(part).write.mode("append").parquet(f"{folder}/arrived")
        append_new_reviews(stream_files(spark, f"{folder}/arrived", REVIEWS), *sentiment_tables(spark, root), folder)
    return read_written(spark, f"{folder}/lake").select(*REVIEW_COLUMNS, "sentiments")


# Reference SQL (DuckDB) of the final results.
STREAM_REVIEW_COUNTS_BY_MARKET_DAY_SQL = """
SELECT r.date, m.market, count(DISTINCT r.id) AS reviews, count(*) AS review_rows
FROM reviews r JOIN (SELECT DISTINCT id AS listing_id, market FROM listings) m ON m.listing_id = r.listing_id
GROUP BY r.date, m.market
"""

STREAM_REVIEWER_SESSIONS_SQL = """
WITH h AS (SELECT DISTINCT reviewer_id, id, date, listing_id FROM reviews),
d AS (SELECT DISTINCT reviewer_id, date FROM h),
s AS (SELECT reviewer_id, date,
             CASE WHEN lag(date) OVER (PARTITION BY reviewer_id ORDER BY date) IS NULL
                    OR date - lag(date) OVER (PARTITION BY reviewer_id ORDER BY date) > 30 THEN 1 ELSE 0 END AS new
      FROM d),
n AS (SELECT reviewer_id, date, sum(new) OVER (PARTITION BY reviewer_id ORDER BY date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM s),
b AS (SELECT reviewer_id, date, min(date) OVER (PARTITION BY reviewer_id, k) AS session_start FROM n)
SELECT h.reviewer_id, b.session_start, max(h.date) AS session_end, count(DISTINCT h.id) AS reviews,
       count(DISTINCT h.listing_id) AS listings
FROM h JOIN b ON b.reviewer_id = h.reviewer_id AND b.date = h.date
GROUP BY h.reviewer_id, b.session_start
"""
