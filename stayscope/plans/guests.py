"""What guests do over the years: who returns, how many there are, and which listings they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.operators.centrality import shared_group_centrality
from stayscope.operators.period_counts import counts_in_periods, day_range_sketches
from stayscope.operators.word_index import build_word_index, search_word_index
from stayscope.sources.storage import read_written, run_folder, write_table
from stayscope.sources.tables import read_table


def guest_return_cohorts(reviews: DataFrame) -> DataFrame:
    """Of the guests who first reviewed in ``first_year``, how many reviewed in each ``year``, and their share."""
    guests = (reviews.groupBy("reviewer_id").agg(F.collect_set(F.year("date")).alias("years"))
              .select(F.array_min("years").alias("first_year"), F.explode("years").alias("year")))
    counts = guests.groupBy("first_year", "year").agg(F.count(F.lit(1)).alias("guests"))
    cohort = F.max(F.when(F.col("year") == F.col("first_year"), F.col("guests"))).over(Window.partitionBy("first_year"))
    return counts.withColumn("share", F.col("guests") / cohort)


def trailing_periods(reviews: DataFrame, lengths=(30, 90, 365)) -> DataFrame:
    """``first_day, last_day``: for each day with a review, the periods of these many days that end on it."""
    days = reviews.select(F.col("date").alias("last_day")).distinct()
    return days.select(F.explode(F.array(*[F.date_sub("last_day", n - 1) for n in lengths])).alias("first_day"), "last_day")


def guests_in_periods(summary: DataFrame, periods: DataFrame) -> DataFrame:
    """Review rows and approximate number of guests of any periods, from the stored summary alone."""
    return counts_in_periods(summary, periods).toDF("first_day", "last_day", "review_rows", "guests_approx")


def listing_influence(reviews: DataFrame) -> DataFrame:
    """How central each listing is in the network of listings that share guests."""
    return shared_group_centrality(reviews, "listing_id", "reviewer_id")


# Entry points over a data root.

def guest_return_cohorts_at(spark: SparkSession, root: str) -> DataFrame:
    return guest_return_cohorts(read_table(spark, root, "reviews"))


def guests_in_any_period_at(spark: SparkSession, root: str) -> DataFrame:
    """Store the summary of guests per range of days, then answer every day's trailing periods from it."""
    reviews, summary = read_table(spark, root, "reviews"), f"{run_folder(spark, 'guest_days')}/summary"
    write_table(day_range_sketches(reviews, "date", "reviewer_id"), summary)
    return guests_in_periods(read_written(spark, summary), trailing_periods(reviews))


def listing_influence_at(spark: SparkSession, root: str) -> DataFrame:
    return listing_influence(read_table(spark, root, "reviews"))


def review_search_at(spark: SparkSession, root: str, phrase: str = "noisy street") -> DataFrame:
    """Store the word index of all comments, then find the twenty that best match the phrase."""
    folder = run_folder(spark, "review_index")
    build_word_index(read_table(spark, root, "reviews"), folder, "id", "comments")
    return search_word_index(spark, folder, phrase).withColumnRenamed("text", "comments")


GUEST_RETURN_COHORTS_SQL = """
WITH y AS (SELECT DISTINCT reviewer_id, CAST(year(date) AS INTEGER) AS year FROM reviews),
f AS (SELECT *, min(year) OVER (PARTITION BY reviewer_id) AS first_year FROM y)
SELECT first_year, year, count(*) AS guests,
       count(*) / (SELECT count(DISTINCT reviewer_id) FROM f g WHERE g.first_year = f.first_year) AS share
FROM f GROUP BY first_year, year
"""
