"""Raw inputs as per-city CSV exports, mapped onto the declared raw schemas.

A city export folder holds ``<City>/listings.csv``, ``<City>/calendar.csv``
and ``<City>/reviews.csv`` for every city, plus the two weather files:
``Seattle/seattleWeather_1948-2017.csv`` (``DATE, PRCP, TMAX, TMIN, RAIN``)
and ``Boston/Boston weather_clean.csv`` (``Year, Month, Day, High Temp (F),
Avg Temp (F), Low Temp (F), Events``).  Each city is read on its own, columns
are matched by name and the cities are stacked, so files whose columns come
in different orders, or that lack columns, line up.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.sources.csv import read_city_csvs, read_csv
from stayscope.sources.tables import (LISTING_CALENDAR, LISTINGS, REVIEWS, WEATHER_BOSTON, WEATHER_SEATTLE)

CITIES = ("Boston", "Seattle")

# Column names of the weather files, mapped to the raw schema's names.
SEATTLE_WEATHER_NAMES = {"DATE": "date", "PRCP": "prcp", "TMAX": "tmax", "TMIN": "tmin", "RAIN": "rain"}
BOSTON_WEATHER_NAMES = {"Year": "year", "Month": "month", "Day": "day", "High Temp (F)": "high_temp_f",
                        "Avg Temp (F)": "avg_temp_f", "Low Temp (F)": "low_temp_f", "Events": "events"}

# Missing-value texts in the listings and calendar exports.
MISSING_TEXTS = ("", "NA", "N/A", "NULL", "NaN", "n/a")


def _renamed(schema: T.StructType, names: dict) -> T.StructType:
    back = {v: k for k, v in names.items()}
    return T.StructType([T.StructField(back.get(f.name, f.name), f.dataType) for f in schema.fields])


def _listing_schema_for_csv() -> T.StructType:
    # Amenities arrive as one text field; they are kept out of the CSV schema.
    return T.StructType([f for f in LISTINGS.fields if f.name != "amenities"])


def read_city_exports(spark: SparkSession, root: str, cities: Iterable[str] = CITIES,
                      strict: bool = False) -> dict:
    """The six raw tables from a city export folder, as ``{name: DataFrame}``.

    ``sentiment_lexicon`` is not part of an export; pass it separately.
    """
    cities = list(cities)
    paths = {kind: [f"{root.rstrip('/')}/{c}/{kind}.csv" for c in cities]
             for kind in ("listings", "calendar", "reviews")}
    listings = (read_city_csvs(spark, paths["listings"], _listing_schema_for_csv(), missing=MISSING_TEXTS,
                               strict=strict)
                .withColumn("amenities", F.lit(None).cast("array<string>"))
                .select(*[f.name for f in LISTINGS.fields]))
    calendar = read_city_csvs(spark, paths["calendar"], LISTING_CALENDAR, missing=(), strict=strict)
    reviews = read_city_csvs(spark, paths["reviews"], REVIEWS, missing=(), strict=strict)
    seattle = read_csv(spark, f"{root.rstrip('/')}/Seattle/seattleWeather_1948-2017.csv",
                       _renamed(WEATHER_SEATTLE, SEATTLE_WEATHER_NAMES), missing=MISSING_TEXTS, strict=strict)
    boston = read_csv(spark, f"{root.rstrip('/')}/Boston/Boston weather_clean.csv",
                      _renamed(WEATHER_BOSTON, BOSTON_WEATHER_NAMES), missing=MISSING_TEXTS, strict=strict)
    return {
        "listings": listings,
        "listing_calendar": calendar,
        "reviews": reviews,
        "weather_seattle": seattle.withColumnsRenamed(SEATTLE_WEATHER_NAMES),
        "weather_boston": boston.withColumnsRenamed(BOSTON_WEATHER_NAMES),
    }


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A word list in the tab-separated layout ``token, mean valence, ...``; extra columns ignored."""
    raw = spark.read.option("sep", "\t").option("quote", "\u0000").csv(path)
    return raw.select(F.col("_c0").alias("token"), F.col("_c1").try_cast("double").alias("valence")).where(
        F.col("token").isNotNull() & F.col("valence").isNotNull())
