"""Intermediate tables of one run, and joins on them that skewed keys do not stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a join gathers in one task; a more frequent key is dealt in several parts.
TOGETHER = 4000


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as a table below ``folder``.

    The lineage ends there, so a lost executor costs one step, not the whole
    job.  A scan also has no partitioning of its own: a later join shuffles
    it plainly, and adaptive execution can then split a hot key.
    """
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def join_counted(rows: DataFrame, marks: DataFrame, keys: list[str], how: str = "inner",
                 together: int = TOGETHER) -> DataFrame:
    """``rows`` joined to ``marks``, one row per key whose column ``n`` counts the rows of that key.

    A key with more than ``together`` rows is dealt in parts of about that
    size, each with its own copy of the mark.  Only such keys are broadcast,
    at most one per ``together`` rows.  ``n`` is dropped; ``how`` is inner or
    left_semi.
    """
    parts = F.expr(f"(n - 1) div {together} + 1")
    common = marks.where(F.col("n") > together).select(*keys, parts.alias("_parts"))
    dealt = (rows.join(F.broadcast(common), keys, "left")
             .withColumn("_part", F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_parts"), F.lit(0))).drop("_parts"))
    each = marks.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("n")
    return dealt.join(each, [*keys, "_part"], how).drop("_part")
