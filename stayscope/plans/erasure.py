"""Erasing guests: no review of theirs stays in the lake, the warehouse or the sentiment mart."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.plans import jobs, lake
from stayscope.sources.storage import is_complete, read_written, remove_made, run_folder, write_table
from stayscope.sources.tables import read_table

INACTIVE_SINCE = dt.date(2014, 1, 1)


def _replace(spark: SparkSession, path: str, kept: DataFrame) -> None:
    """Replace a table by rows that were read from it; see ``_recover`` for a stop in between."""
    aside = f"{path}_kept"
    write_table(kept, aside)
    write_table(read_written(spark, aside), path)
    remove_made(spark, aside)


def _recover(spark: SparkSession, path: str) -> None:
    """Finish a replacement that stopped while the table was overwritten: the rows set aside are whole."""
    if not is_complete(spark, path) and is_complete(spark, f"{path}_kept"):
        write_table(read_written(spark, f"{path}_kept"), path)


def inactive_guests(reviews: DataFrame, since: dt.date = INACTIVE_SINCE) -> DataFrame:
    """Guests whose latest review is from before ``since``."""
    return (reviews.groupBy("reviewer_id").agg(F.max("date").alias("latest"))
            .where(F.col("latest") < F.lit(since)).select("reviewer_id"))


def erase_guests(spark: SparkSession, lake_root: str, warehouse_root: str,
                 guests: DataFrame | None = None) -> DataFrame:
    """Remove all reviews of ``guests`` (column ``reviewer_id``), renew the sentiment mart and report.

    Without ``guests``, those inactive since 2014 go.  Returns ``table_name, year,
    rows_removed, rows_left`` for every year of a review that a table held.  After
    a stop, the same call completes the erasure and reports what it still removed.
    Ids without reviews are ignored, and reviews without a guest id stay.
    """
    tables = {"lake_raw_reviews": f"{lake_root}/raw_reviews", "lake_scored_reviews": f"{lake_root}/scored_reviews",
              "reviews": f"{warehouse_root}/reviews"}
    for path in tables.values():
        _recover(spark, path)
    if guests is None:  # from all tables: after a stop, some may have lost these guests already
        guests = inactive_guests(reduce(DataFrame.unionByName, [
            read_written(spark, path).select("reviewer_id", "date") for path in tables.values()]))
    run = run_folder(spark, "erase_guests")
    write_table(guests.select("reviewer_id").dropna().distinct(), f"{run}/guests")
    erased = read_written(spark, f"{run}/guests")
    for name, path in tables.items():
        rows = read_written(spark, path)
        marked = rows.join(erased.withColumn("erased", F.lit(True)), "reviewer_id", "left")
        write_table(marked.groupBy(F.year("date").alias("year")).agg(
            F.count("erased").alias("rows_removed"), F.count_if(F.col("erased").isNull()).alias("rows_left")),
            f"{run}/report/table_name={name}")
        _replace(spark, path, rows.join(erased, "reviewer_id", "left_anti").select(*rows.columns))
    remove_made(spark, f"{run}/guests")
    write_table(lake.sentiment_analysis(read_written(spark, tables["reviews"]),
                                        read_written(spark, f"{warehouse_root}/listings")),
                f"{warehouse_root}/data_mart_sentiment_analysis")
    return read_written(spark, f"{run}/report").select("table_name", "year", "rows_removed", "rows_left")


def erase_guests_at(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake and the warehouse's reviews, then erase the guests inactive since 2014."""
    folder = run_folder(spark, "erasure")
    jobs.refresh_lake(spark, root, f"{folder}/lake")
    write_table(lake.warehouse_reviews(read_written(spark, f"{folder}/lake/scored_reviews")),
                f"{folder}/warehouse/reviews")
    write_table(read_table(spark, root, "listings").select("id", "market"), f"{folder}/warehouse/listings")
    return erase_guests(spark, f"{folder}/lake", f"{folder}/warehouse")
