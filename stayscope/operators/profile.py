"""Profiling a table: each column's type and non-NULL count, and the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """``column_name, data_type, non_null, row_count``, one row per column.

    One aggregate pass computes every count (partial counts per task, merged
    once); the result is turned into rows with a stack of literals.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return (counts.select(F.inline(entries), F.col("_rows").alias("row_count"))
            .select("column_name", "data_type", "non_null", "row_count"))
