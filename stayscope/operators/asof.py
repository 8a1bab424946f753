"""As-of join: beside each fact, the state that held at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_join(facts: DataFrame, states: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """``facts`` with the columns of the latest state of the same ``key`` whose ``since`` is at or before ``at``.

    Without an earlier state, the first later one holds; without any, the columns
    are NULL.  ``states`` has one row per key and time.  A key's states travel as one
    array, so facts are joined by key alone and a key with very many facts can be
    split over tasks.  That suits states that change rarely: an array holds all
    of a key's.
    """
    values = [c for c in states.columns if c != key]
    history = states.where(F.col(since).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(since, *[c for c in values if c != since]))).alias("_states"))
    joined = facts.join(history, key, "left")
    earlier = F.filter("_states", lambda s: s[since] <= F.col(at))
    held = F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.try_element_at("_states", F.lit(1)))
    return joined.withColumn("_held", held).select(*facts.columns, *[F.col(f"_held.{c}").alias(c) for c in values])
