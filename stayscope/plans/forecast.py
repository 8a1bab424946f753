"""Forecast of used nights per market, tested on earlier start days.

A market's last eight weeks give a straight line and, per weekday, how far the days
lie off it.  The line is followed at three quarters of its slope, since trends rarely
last, and weekdays count half, since eight days say little.  The days of one market are
few, so everything after the count per day is small.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.config import STUDY_MARKETS
from stayscope.operators.dimension import listing_markets, night_of
from stayscope.sources.tables import read_table

STARTS = (dt.date(2016, 11, 8), dt.date(2016, 12, 6), dt.date(2017, 1, 3))
HISTORY_DAYS, TREND_KEPT, WEEKDAY_KEPT = 56, 0.75, 0.5


def daily_used_nights(calendar: DataFrame, listings: DataFrame, markets: Sequence[str]) -> DataFrame:
    """``market, date, used_nights`` of every day with calendar rows; repeated rows count each time."""
    days = (calendar.select("listing_id", night_of(calendar).alias("date"), (F.col("available") == "f").alias("used"))
            .where(F.col("date").isNotNull()).groupBy("listing_id", "date").agg(F.count_if("used").alias("used")))
    return (days.join(listing_markets(listings, markets), "listing_id").groupBy("market", "date")
            .agg(F.sum("used").alias("used_nights")))


def demand_forecast(calendar: DataFrame, listings: DataFrame, starts: Sequence[dt.date] = STARTS, horizon: int = 28,
                    markets: Sequence[str] = STUDY_MARKETS) -> DataFrame:
    """Used nights and their forecast for ``horizon`` days from each start day.

    Only days before a start day enter its forecast.  Where they are over already,
    ``used_nights`` shows how good the forecast was; where the calendar has no row, it is NULL.
    """
    daily = daily_used_nights(calendar, listings, markets)
    asked = calendar.sparkSession.createDataFrame([(m, s) for m in markets for s in starts], "market string, start_day date")
    past = (daily.join(F.broadcast(asked), "market").withColumn("place", F.date_diff("date", "start_day"))
            .where(F.col("place").between(-HISTORY_DAYS, -1)))
    lines = past.groupBy("market", "start_day").agg(
        F.avg("used_nights").alias("mean"), F.avg("place").alias("middle"),
        F.coalesce(F.regr_slope("used_nights", "place"), F.lit(0.0)).alias("slope"))
    off_line = F.col("used_nights") - F.col("mean") - F.col("slope") * (F.col("place") - F.col("middle"))
    weekdays = (past.join(lines, ["market", "start_day"]).groupBy("market", "start_day", F.weekday("date").alias("weekday"))
                .agg(F.avg(off_line).alias("off")))
    ahead = (asked.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
             .withColumn("date", F.date_add("start_day", F.col("place"))).withColumn("weekday", F.weekday("date")))
    forecast = (F.col("mean") + F.col("slope") * (TREND_KEPT * F.col("place") - F.col("middle"))
                + WEEKDAY_KEPT * F.coalesce("off", F.lit(0.0)))
    return (ahead.join(lines, ["market", "start_day"], "left").join(weekdays, ["market", "start_day", "weekday"], "left")
            .join(daily, ["market", "date"], "left")
            .select("market", "start_day", "date", "used_nights",
                    F.greatest(F.coalesce(forecast, F.lit(0.0)), F.lit(0.0)).alias("forecast_nights")))


def demand_forecast_at(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(read_table(spark, root, "listing_calendar"), read_table(spark, root, "listings"))
