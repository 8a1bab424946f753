"""Spreading rows: small inputs over all cores, large ones over parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work.

    A small input can arrive as one Parquet split, which would run the work
    in one task.  When the plan has fewer partitions than the cluster has
    cores, rows are redistributed round-robin (Spark sorts before a
    round-robin repartition, so a retried task gets the same rows).  Large
    inputs already have many splits and pass through unchanged, as do streams.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal_by(df: DataFrame, rows: int, *keys: str, rows_each: int = 500_000) -> DataFrame:
    """``df``, of ``rows`` rows, with equal ``keys`` in one partition of about ``rows_each`` rows at most.

    Grouping by the keys then needs no further shuffle, and the memory of a task does not
    grow with the table.  The number of partitions is fixed, since rows that take few bytes
    in a shuffle would be put together again by their size.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_each))
    return df.repartition(parts, *keys)
