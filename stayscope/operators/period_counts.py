"""Distinct counts over any period of days, from a stored summary.

The summary holds a sketch of the distinct values (HLL) for every day, every two
days, every four and so on, each range starting at a multiple of its length.  Any
period is made up of few such ranges, at most two of each length, so the counts of
thousands of periods of any length need no second look at the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The longest range is 2**LEVELS days, some 2,800 years.
LEVELS = 20


def day_range_sketches(rows: DataFrame, day: str, value: str, lg_k: int = 14) -> DataFrame:
    """``level, place, rows, sketch``: rows and distinct values of each range ``[place, place + 1) * 2**level`` of days.

    A sketch of ``2**lg_k`` registers errs by about 0.8 % at the default, and
    counts small ranges exactly.
    """
    daily = rows.groupBy(F.unix_date(day).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(value, lg_k).alias("sketch"))
    levels = daily.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return (levels.groupBy("level", F.expr("shiftright(day, level)").alias("place"))
            .agg(F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch")))


def counts_in_periods(summary: DataFrame, periods: DataFrame) -> DataFrame:
    """``first_day, last_day, rows, values_approx`` for each distinct period, both days included; 0 where nothing lies."""
    distinct = periods.select("first_day", "last_day").distinct()
    # At each level, what is left of the period lies between low and high; an odd end is a range of its own.
    ends = distinct.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumns({
        "low": F.expr("-shiftright(-unix_date(first_day), level)"), "high": F.expr("shiftright(unix_date(last_day) + 1, level)")})
    places = F.expr("filter(array(IF(low & 1 = 1, low, NULL), IF(high & 1 = 1, high - 1, NULL)), p -> p IS NOT NULL)")
    parts = ends.where("low < high").select("first_day", "last_day", "level", F.explode(F.array_distinct(places)).alias("place"))
    found = (parts.join(summary, ["level", "place"]).groupBy("first_day", "last_day")
             .agg(F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("values_approx")))
    return distinct.join(found, ["first_day", "last_day"], "left").na.fill(0, ["rows", "values_approx"])
