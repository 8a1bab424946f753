"""Unbroken runs of days, and the runs of two tables that overlap."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, keys: Sequence[str], day: str = "date", name: str = "run") -> DataFrame:
    """``keys, <name>_start, <name>_end``: longest stretches of consecutive days per key.

    Repeated days count once, so the window of a key holds at most one row per day.
    """
    order = Window.partitionBy(*keys).orderBy(day)
    placed = days.select(*keys, day).distinct().withColumn("_before", F.date_sub(day, F.row_number().over(order)))
    return (placed.groupBy(*keys, "_before").agg(F.min(day).alias(f"{name}_start"), F.max(day).alias(f"{name}_end"))
            .drop("_before"))


def overlapping(left: DataFrame, right: DataFrame, keys: Sequence[str], left_name: str, right_name: str,
                bucket_days: int = 32) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose ``<name>_start`` to ``<name>_end`` share a day, both ends included.

    Time is cut into buckets and a row stands in each bucket it touches, so only rows
    of one bucket meet.  A pair that meets in several counts in its first one.
    """
    def placed(df: DataFrame, name: str) -> DataFrame:
        first, last = (F.floor(F.unix_date(f"{name}_{end}") / bucket_days) for end in ("start", "end"))
        return df.withColumn(f"_{name}_first", first).withColumn("_bucket", F.explode(F.sequence(first, last)))

    met = placed(left, left_name).join(placed(right, right_name), [*keys, "_bucket"])
    share_a_day = ((F.col(f"{left_name}_start") <= F.col(f"{right_name}_end"))
                   & (F.col(f"{right_name}_start") <= F.col(f"{left_name}_end")))
    first_met = F.col("_bucket") == F.greatest(f"_{left_name}_first", f"_{right_name}_first")
    return met.where(share_a_day & first_met).drop("_bucket", f"_{left_name}_first", f"_{right_name}_first")
