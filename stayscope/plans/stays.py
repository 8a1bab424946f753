"""Stays seen in the calendar: unbroken runs of taken nights, beside the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.config import STUDY_MARKETS
from stayscope.operators.dimension import calendar_rows, listing_markets
from stayscope.operators.intervals import day_runs, overlapping
from stayscope.plans.sql_fragments import NIGHT_SQL
from stayscope.plans.weather import WAREHOUSE_WEATHER_SQL, warehouse_weather
from stayscope.sources.tables import read_table


def taken_runs_in_cold_spells(calendar: DataFrame, listings: DataFrame, weather: DataFrame, markets=STUDY_MARKETS,
                              below: float = 0.0) -> DataFrame:
    """Every run of taken nights beside every spell of days colder than ``below`` that it overlaps.

    Runs and spells are given uncut; ``shared_nights`` counts the days they share.
    """
    runs = day_runs(calendar_rows(calendar, ["f"]), ["listing_id"])
    spells = day_runs(weather.where(F.col("avg_temp_in_celsius") < below), ["city"], name="spell")
    in_city = runs.join(listing_markets(listings, markets).withColumnRenamed("market", "city"), "listing_id")
    shared = F.date_diff(F.least("run_end", "spell_end"), F.greatest("run_start", "spell_start")) + 1
    return (overlapping(in_city, spells, ["city"], "run", "spell")
            .select("listing_id", "city", "run_start", "run_end", "spell_start", "spell_end", shared.alias("shared_nights")))


def taken_runs_in_cold_spells_at(spark: SparkSession, root: str) -> DataFrame:
    weather = warehouse_weather(read_table(spark, root, "weather_seattle"), read_table(spark, root, "weather_boston"))
    return taken_runs_in_cold_spells(read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"), weather)


TAKEN_RUNS_IN_COLD_SPELLS_SQL = f"""
WITH taken AS (SELECT DISTINCT listing_id, {NIGHT_SQL.format(c='date')} AS d FROM listing_calendar WHERE available = 'f'),
runs AS (SELECT listing_id, min(d) AS run_start, max(d) AS run_end
         FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY d) AS INTEGER) AS g
               FROM taken WHERE d IS NOT NULL) GROUP BY listing_id, g),
cold AS (SELECT DISTINCT city, date AS d FROM ({WAREHOUSE_WEATHER_SQL}) WHERE avg_temp_in_celsius < 0),
spells AS (SELECT city, min(d) AS spell_start, max(d) AS spell_end
           FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY city ORDER BY d) AS INTEGER) AS g FROM cold)
           GROUP BY city, g)
SELECT r.listing_id, s.city, r.run_start, r.run_end, s.spell_start, s.spell_end,
       CAST(least(run_end, spell_end) - greatest(run_start, spell_start) + 1 AS INTEGER) AS shared_nights
FROM runs r JOIN (SELECT DISTINCT id, market FROM listings) m ON m.id = r.listing_id
JOIN spells s ON s.city = m.market AND r.run_start <= s.spell_end AND s.spell_start <= r.run_end
"""
