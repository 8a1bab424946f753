"""Conformed daily weather: one Celsius reading per city and day.

Seattle reports a daily high and low, Boston a daily mean with the day split
into year, month and day.  Both become ``date, avg_temp_in_celsius, city``
over 2016-01-01 through 2018-01-01, unrounded; repeated days stay, and a NULL
reading keeps its row with a NULL temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.config import WEATHER_FIRST, WEATHER_LAST
from stayscope.functions.dates import make_day
from stayscope.functions.weather import fahrenheit_to_celsius, midrange
from stayscope.sources.tables import read_table

WEATHER_COLUMNS = ("date", "avg_temp_in_celsius", "city")


def seattle_weather(weather_seattle: DataFrame, first=WEATHER_FIRST, last=WEATHER_LAST,
                    carry=()) -> DataFrame:
    """Seattle's midrange of high and low, in Celsius, within the window.

    ``carry`` names extra input columns to keep in front (such as ``index``).
    """
    return (weather_seattle
            .where(F.col("date").between(F.lit(first), F.lit(last)))
            .select(*carry, "date",
                    fahrenheit_to_celsius(midrange("tmax", "tmin")).alias("avg_temp_in_celsius"),
                    F.lit("Seattle").alias("city")))


def boston_days(weather_boston: DataFrame) -> DataFrame:
    """Boston rows with their day made from year, month and day (NULL if not a real day)."""
    return weather_boston.withColumn("date", make_day("year", "month", "day"))


def boston_weather(weather_boston: DataFrame, first=WEATHER_FIRST, last=WEATHER_LAST,
                   carry=()) -> DataFrame:
    """Boston's daily mean in Celsius within the window; impossible days are left out."""
    return (boston_days(weather_boston)
            .where(F.col("date").between(F.lit(first), F.lit(last)))
            .select(*carry, "date",
                    fahrenheit_to_celsius("avg_temp_f").alias("avg_temp_in_celsius"),
                    F.lit("Boston").alias("city")))


def boston_impossible_days(weather_boston: DataFrame) -> DataFrame:
    """Boston rows whose parts name no real day, with the reason, for quarantine."""
    return (boston_days(weather_boston).where(F.col("date").isNull())
            .drop("date").withColumn("reason", F.lit("invalid_date")))


def warehouse_weather(weather_seattle: DataFrame, weather_boston: DataFrame,
                      first=WEATHER_FIRST, last=WEATHER_LAST, carry=()) -> DataFrame:
    """Both cities stacked by column name; repeated days stay."""
    return boston_weather(weather_boston, first, last, carry).unionByName(
        seattle_weather(weather_seattle, first, last, carry))


def weather_missing_days(weather_seattle: DataFrame, weather_boston: DataFrame,
                         first=WEATHER_FIRST, last=WEATHER_LAST) -> DataFrame:
    """``city, date`` for every day of the window a city has no usable reading for."""
    covered = (
        weather_seattle.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
        .select(F.lit("Seattle").alias("city"), "date")
        .unionByName(boston_days(weather_boston)
                     .where(F.col("avg_temp_f").isNotNull() & F.col("date").isNotNull())
                     .select(F.lit("Boston").alias("city"), "date"))
        .distinct()
    )
    spark = weather_seattle.sparkSession
    spine = spark.range(1).select(
        F.explode(F.array(F.lit("Boston"), F.lit("Seattle"))).alias("city"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"),
    )
    return spine.join(covered, ["city", "date"], "left_anti")


def seattle_weather_at(spark: SparkSession, root: str) -> DataFrame:
    return seattle_weather(read_table(spark, root, "weather_seattle"))


def boston_weather_at(spark: SparkSession, root: str) -> DataFrame:
    return boston_weather(read_table(spark, root, "weather_boston"))


def warehouse_weather_at(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_weather(read_table(spark, root, "weather_seattle"),
                             read_table(spark, root, "weather_boston"))


def weather_missing_days_at(spark: SparkSession, root: str) -> DataFrame:
    return weather_missing_days(read_table(spark, root, "weather_seattle"),
                                read_table(spark, root, "weather_boston"))


# Reference SQL (DuckDB) for the conformed weather tables.
BOSTON_DAY_SQL = "TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)"

SEATTLE_WEATHER_SQL = """
SELECT date, ((tmax + tmin) / 2 - 32) * 5 / 9 AS avg_temp_in_celsius, 'Seattle' AS city
FROM weather_seattle
WHERE date BETWEEN DATE '2016-01-01' AND DATE '2018-01-01'
"""

BOSTON_WEATHER_SQL = f"""
SELECT d AS date, (avg_temp_f - 32) * 5 / 9 AS avg_temp_in_celsius, 'Boston' AS city
FROM (SELECT {BOSTON_DAY_SQL} AS d, avg_temp_f FROM weather_boston) b
WHERE d BETWEEN DATE '2016-01-01' AND DATE '2018-01-01'
"""

WAREHOUSE_WEATHER_SQL = f"{BOSTON_WEATHER_SQL} UNION ALL {SEATTLE_WEATHER_SQL}"

WEATHER_MISSING_DAYS_SQL = f"""
WITH spine AS (
  SELECT c.city, d.date
  FROM (VALUES ('Boston'), ('Seattle')) c(city),
       (SELECT unnest(generate_series(DATE '2016-01-01', DATE '2018-01-01', INTERVAL 1 DAY))::DATE AS date) d
), covered AS (
  SELECT 'Seattle' AS city, date FROM weather_seattle WHERE tmax IS NOT NULL AND tmin IS NOT NULL
  UNION
  SELECT 'Boston' AS city, {BOSTON_DAY_SQL} AS date FROM weather_boston WHERE avg_temp_f IS NOT NULL
)
SELECT s.city, s.date FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM covered v WHERE v.city = s.city AND v.date = s.date)
"""
