"""Top-k rows per group without sorting a whole group in one task.

A plain ``row_number`` over ``partitionBy(group)`` sends every row of a group
to one task.  ``top_k`` first keeps the best ``k`` rows within each
(group, hash bucket) - many small window partitions - and then ranks only
those survivors per group.  The global top ``k`` of a group is always among
the per-bucket top ``k`` rows, so the result is exact.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", buckets: int = 64, bucket_by: Sequence[str] | None = None) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (ties must be broken by ``order``)."""
    spread = list(bucket_by) if bucket_by else [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    survivors = (df.withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= k).drop("_local"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
