"""Warehouse base tables: listings, calendar (with its quarantine) and checks.

The warehouse keeps the source rows as they are - nothing is deduplicated or
re-cased - with one rule of the relational load: an empty text is stored as
NULL.  Calendar days become typed dates; rows whose day text is not a valid
day go to a quarantine table instead, so together the two hold every input
row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.config import WAREHOUSE_LISTING_COLUMNS
from stayscope.functions.dates import night
from stayscope.functions.money import price_value
from stayscope.functions.text import blank_strings_to_null, blank_to_null
from stayscope.sources.tables import read_table
from stayscope.plans.sql_fragments import NIGHT_SQL, PRICE_VALUE_SQL


def warehouse_listings(listings: DataFrame, carry=()) -> DataFrame:
    """The nineteen analysed listing columns, every row kept, empty text as NULL."""
    return blank_strings_to_null(listings.select(*carry, *WAREHOUSE_LISTING_COLUMNS))


def warehouse_calendar(calendar: DataFrame, carry=()) -> DataFrame:
    """Calendar rows with a valid day, typed; available and price kept as text."""
    return (calendar
            .select(*carry, "listing_id", night("date").alias("date"),
                    blank_to_null("available").alias("available"),
                    blank_to_null("price").alias("price"))
            .where(F.col("date").isNotNull()))


def calendar_quarantine(calendar: DataFrame) -> DataFrame:
    """Calendar rows whose day text is not a valid day, as given, with the reason."""
    return (calendar.where(night("date").isNull())
            .select("listing_id", "date", "available", "price",
                    F.lit("invalid_date").alias("reason")))


def listings_bad_prices(listings: DataFrame) -> DataFrame:
    """Listings rows whose non-NULL price text is no amount of money."""
    return (listings.where(F.col("price").isNotNull() & price_value("price").isNull())
            .select("id", "scrape_id", "price"))


def warehouse_listings_at(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_listings(read_table(spark, root, "listings"))


def warehouse_calendar_at(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_calendar(read_table(spark, root, "listing_calendar"))


def calendar_quarantine_at(spark: SparkSession, root: str) -> DataFrame:
    return calendar_quarantine(read_table(spark, root, "listing_calendar"))


def listings_bad_prices_at(spark: SparkSession, root: str) -> DataFrame:
    return listings_bad_prices(read_table(spark, root, "listings"))


# Reference SQL (DuckDB).
WAREHOUSE_LISTINGS_SQL = """
SELECT id, nullif(price, '') AS price,
       nullif(neighbourhood_group_cleansed, '') AS neighbourhood_group_cleansed,
       nullif(city, '') AS city, nullif(state, '') AS state, nullif(market, '') AS market,
       nullif(country, '') AS country, nullif(property_type, '') AS property_type,
       nullif(room_type, '') AS room_type, accommodates, bathrooms, bedrooms, beds,
       nullif(bed_type, '') AS bed_type, square_feet, minimum_nights, maximum_nights,
       number_of_reviews, review_scores_rating
FROM listings
"""

WAREHOUSE_CALENDAR_SQL = f"""
SELECT listing_id, night AS date, nullif(available, '') AS available, nullif(price, '') AS price
FROM (SELECT *, {NIGHT_SQL.format(c="date")} AS night FROM listing_calendar) c
WHERE night IS NOT NULL
"""

CALENDAR_QUARANTINE_SQL = f"""
SELECT listing_id, date, available, price, 'invalid_date' AS reason
FROM listing_calendar WHERE ({NIGHT_SQL.format(c="date")}) IS NULL
"""

LISTINGS_BAD_PRICES_SQL = f"""
SELECT id, scrape_id, price FROM listings
WHERE price IS NOT NULL AND ({PRICE_VALUE_SQL.format(c="price")}) IS NULL
"""


def with_source_row_index(df: DataFrame, name: str = "index") -> DataFrame:
    """Adds each row's 0-based position in its own source file, from Parquet metadata.

    The position is read per file by the scan itself, so numbering needs no
    window over the table and stays correct however the files are split.
    """
    return df.withColumn(name, F.col("_metadata.row_index"))


def weather_source_row_index(weather_seattle: DataFrame, weather_boston: DataFrame,
                             listings: DataFrame) -> DataFrame:
    """``source, index, id, date`` for every weather and listings row, numbered per source file."""
    from stayscope.plans.weather import boston_days
    seattle = with_source_row_index(weather_seattle).select(
        F.lit("weather_seattle").alias("source"), "index", F.lit(None).cast("bigint").alias("id"), "date")
    boston = boston_days(with_source_row_index(weather_boston)).select(
        F.lit("weather_boston").alias("source"), "index", F.lit(None).cast("bigint").alias("id"), "date")
    lst = with_source_row_index(listings).select(
        F.lit("listings").alias("source"), "index", "id", F.lit(None).cast("date").alias("date"))
    return seattle.unionByName(boston).unionByName(lst)


def weather_source_row_index_at(spark: SparkSession, root: str) -> DataFrame:
    return weather_source_row_index(read_table(spark, root, "weather_seattle"),
                                    read_table(spark, root, "weather_boston"),
                                    read_table(spark, root, "listings"))
