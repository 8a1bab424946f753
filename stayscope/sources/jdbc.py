"""Copies of warehouse tables into a relational database, and reads back.

The reporting copy replaces each table and stores empty text as NULL, the
way a relational bulk load does.  Writes go in batches from every task in
parallel; the number of write partitions is capped so a large table does not
open more connections than the database accepts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.text import blank_strings_to_null


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000, max_connections: int = 16) -> None:
    """Replace ``table`` with ``df`` over JDBC, empty text stored as NULL."""
    out = blank_strings_to_null(df)
    if out.rdd.getNumPartitions() > max_connections:
        out = out.coalesce(max_connections)
    (out.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a table over JDBC, split into ``partitions`` ranges of ``column`` when given."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def export_warehouse(tables: dict, url: str, properties: dict | None = None) -> None:
    """Copy every ``{name: DataFrame}`` into the database, replacing each table."""
    for name, df in tables.items():
        write_jdbc(df, url, name, properties)
