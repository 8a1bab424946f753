"""Searches of a set of query vectors against every vector of a table, block by block.

Components become integers, so scores are exact and the same on every machine.
A table's vectors are dealt into blocks of about equal size, each stored as one
row with whatever lets a search skip most of its vectors.  Queries are dealt into
batches, and every block meets every batch once: no task ever holds more than
one block and one batch, however many vectors or queries there are.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
BATCH_ROWS = 1024


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, label_col: str | None = None) -> DataFrame:
    """``id, vector`` and, if asked for, ``label``: each component ``x`` as ``floor(scale * x)``.

    Rows without an id (or label), with a null vector, or with a null, infinite or
    NaN component are left out.  An id names one vector: repeated rows count once,
    and of different vectors under one id the greatest, component by component, holds.
    """
    whole = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole)
    value = [vector.alias("vector")]
    if label_col:
        kept = kept.where(F.col(label_col).isNotNull())
        value.append(F.col(label_col).cast("long").alias("label"))
    return (kept.select(F.col(id_col).cast("long").alias("id"), F.struct(*value).alias("value"))
            .groupBy("id").agg(F.max("value").alias("value")).select("id", "value.*"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of integer lists as rows of one matrix; shorter lists end in zeros, which add nothing to a product."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray) -> np.ndarray:
    """Integer inner products of the named rows of ``a`` and ``b``."""
    width = min(a.shape[1], b.shape[1])
    out = np.zeros(len(rows_a), np.int64)
    for at in range(0, len(rows_a), 1 << 14):
        some = slice(at, at + (1 << 14))
        np.einsum("ij,ij->i", a[rows_a[some], :width], b[rows_b[some], :width], out=out[some])
    return out


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    ranked = group[order]
    start = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - start < k]


def into_blocks(vectors: DataFrame, build: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """One row per block of ``vectors``: its number ``block`` and what ``build`` makes of its rows."""
    blocks = max(1, ceil(vectors.count() / BLOCK_ROWS))
    keyed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return keyed.groupBy("block").applyInArrow(build, f"block int, {schema}")


def search_blocks(blocks: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str) -> DataFrame:
    """What ``search(block, batch)`` finds for every stored block and every batch of ``queries``."""
    last = blocks.agg(F.max("block")).first()[0] or 0
    batches = max(1, ceil(queries.count() / BATCH_ROWS))
    left = blocks.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    right = (queries.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))))
    empty = search_result(schema)

    def run(block: pa.Table, batch: pa.Table) -> pa.Table:
        return search(block, batch) if block.num_rows and batch.num_rows else empty

    return left.groupBy("block", "batch").cogroup(right.groupBy("block", "batch")).applyInArrow(run, schema)


def search_result(schema: str, *columns: np.ndarray) -> pa.Table:
    """A table of the long columns that ``schema`` (``a long, b long``) names; empty without ``columns``."""
    names = [part.split()[0] for part in schema.split(",")]
    return pa.table([pa.array(c, pa.int64()) for c in columns or [[]] * len(names)], names)
