"""Declared schemas of the raw inputs and a reader for a folder of Parquet tables.

A data root holds one ``<table>.parquet`` per input.  Schemas are declared, not
inferred, so a scan prunes columns and pushes filters into Parquet from the
start, and a changed file fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scrape_id", T.LongType()),
    T.StructField("last_scraped", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("neighbourhood_group_cleansed", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("accommodates", T.LongType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("bedrooms", T.DoubleType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("bed_type", T.StringType()),
    T.StructField("amenities", T.ArrayType(T.StringType())),
    T.StructField("square_feet", T.DoubleType()),
    T.StructField("minimum_nights", T.LongType()),
    T.StructField("maximum_nights", T.LongType()),
    T.StructField("number_of_reviews", T.LongType()),
    T.StructField("review_scores_rating", T.DoubleType()),
])

LISTING_CALENDAR = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("available", T.StringType()),
    T.StructField("price", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("comments", T.StringType()),
])

WEATHER_SEATTLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("prcp", T.DoubleType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
    T.StructField("rain", T.StringType()),
])

WEATHER_BOSTON = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("high_temp_f", T.DoubleType()),
    T.StructField("avg_temp_f", T.DoubleType()),
    T.StructField("low_temp_f", T.DoubleType()),
    T.StructField("events", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

SENTIMENT_MODIFIERS = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "listings": LISTINGS,
    "listing_calendar": LISTING_CALENDAR,
    "reviews": REVIEWS,
    "weather_seattle": WEATHER_SEATTLE,
    "weather_boston": WEATHER_BOSTON,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "sentiment_modifiers": SENTIMENT_MODIFIERS,
}


def table_path(root: str, name: str) -> str:
    """Location of one input table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy access to the raw inputs under one data root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
