"""Exact search for the highest inner products, on a bit-sliced index.

The index keeps each component of a block's vectors without its lowest bits, and
stores them by bit: one bitmap holds one bit of one component for all vectors.  A
query adds these bitmaps up as binary numbers, every component as often as the
query's own component says, with the AND, OR and XOR of a full adder.  The sums
are bitmaps again, and the highest ones are found from the top bit down.

What the dropped bits can change is bounded by the lengths of the query and of the
dropped parts (Cauchy-Schwarz).  Vectors within that bound of the k-th highest sum
are scored exactly from their stored integers, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.tables import written
from stayscope.llm.vector_blocks import (first_of_each, integer_vectors, into_blocks, matrix, products, search_blocks,
                                         search_result)
from stayscope.sources.storage import run_folder

#: Lowest bits of a component that the index leaves out.
DROPPED_BITS = 3
#: Queries added up at a time; their bitmaps then stay within a core's cache.
TOGETHER = 256
INDEX = "ids binary, vectors binary, slices binary, width int, rest double"
FOUND = "query_id long, vec_id long, score long"


def bitmaps(codes: np.ndarray) -> np.ndarray:
    """``[component, bit, word]``: bit by bit, 64 vectors a word, of non-negative ``codes[vector, component]``."""
    width = int(codes.max(initial=0)).bit_length()
    padded = np.zeros((-(-len(codes) // 64) * 64, codes.shape[1]), np.int64)
    padded[:len(codes)] = codes
    bits = padded.T[:, None, :] >> np.arange(width)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)


def _build(table: pa.Table) -> pa.Table:
    vectors = matrix(table.column("vector"))
    codes = (vectors - vectors.min(axis=0)) >> DROPPED_BITS
    rest = (vectors - vectors.min(axis=0)) - (codes << DROPPED_BITS) - ((1 << DROPPED_BITS) - 1) / 2
    slices = bitmaps(codes)
    return pa.table({
        "block": table.column("block")[:1], "ids": [table.column("id").to_numpy().tobytes()],
        "vectors": [vectors.tobytes()], "slices": [slices.tobytes()], "width": pa.array([slices.shape[1]], pa.int32()),
        "rest": [float(np.sqrt((rest ** 2).sum(axis=1)).max())]})


def _add(columns: list[list[np.ndarray]], place: int, bits: np.ndarray) -> None:
    """Add ``bits`` at ``place`` to a sum that holds at most two bitmaps per place."""
    while True:
        while len(columns) <= place:
            columns.append([])
        columns[place].append(bits)
        if len(columns[place]) < 3:
            return
        a, b, c = columns[place]
        half = a ^ b
        columns[place] = [half ^ c]
        bits, place = (a & b) | (half & c), place + 1


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Sum of components times ``weights[query, component]``, as bitmaps ``[query, word]`` from the lowest bit.

    A negative weight adds the complement of the component instead, which shifts all
    sums of a query by the same amount and keeps them above zero.
    """
    columns: list[list[np.ndarray]] = []
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    for component in range(min(len(slices), weights.shape[1])):
        weight = weights[:, component, None]
        flip = np.where(weight < 0, every, np.uint64(0))
        size = np.abs(weight)
        masks = [(p, np.where(size >> p & 1, every, np.uint64(0))) for p in range(int(size.max()).bit_length())]
        for bit, words in enumerate(slices[component]):
            signed = words ^ flip
            for place, mask in masks:
                _add(columns, bit + place, signed & mask)
    place = 0
    while place < len(columns):
        if len(columns[place]) == 2:
            a, b = columns[place]
            columns[place] = [a ^ b]
            _add(columns, place + 1, a & b)
        place += 1
    return [column[0] if column else np.zeros((len(weights), slices.shape[2]), np.uint64) for column in columns]


def kth_highest(sums: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest sum of each query's vectors ``among``; 0 if there are fewer."""
    above, level = np.zeros_like(among), among
    value = np.zeros(len(among), np.int64)
    for place in range(len(sums) - 1, -1, -1):
        ones = level & sums[place]
        enough = np.bitwise_count(above | ones).sum(axis=1, dtype=np.int64) >= k
        value[enough] += 1 << place
        above = np.where(enough[:, None], above, above | ones)
        level = np.where(enough[:, None], ones, level & ~sums[place])
    return value


def at_least(sums: list[np.ndarray], among: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Bitmap of each query's vectors ``among`` whose sum is ``least`` or more."""
    above, level = np.zeros_like(among), among
    for place in range(len(sums) - 1, -1, -1):
        one = (least >> place & 1).astype(bool)[:, None]
        above = np.where(one, above, above | level & sums[place])
        level = np.where(one, level & sums[place], level & ~sums[place])
    return above | level


def _search(k: int):
    def run(block: pa.Table, batch: pa.Table) -> pa.Table:
        stored = block.to_pylist()[0]
        ids = np.frombuffer(stored["ids"], np.int64)
        vectors = np.frombuffer(stored["vectors"], np.int64).reshape(len(ids), -1)
        words = -(-len(ids) // 64)
        slices = np.frombuffer(stored["slices"], np.uint64).reshape(vectors.shape[1], stored["width"], words)
        query_ids, queries = batch.column("id").to_numpy(), matrix(batch.column("vector"))
        found = []
        for at in range(0, len(queries), TOGETHER):
            some = queries[at:at + TOGETHER]
            others = np.zeros((len(some), words * 64), np.uint8)
            others[:, :len(ids)] = ids != query_ids[at:at + TOGETHER, None]
            others = np.packbits(others, axis=1, bitorder="little").view(np.uint64)
            sums = weighted_sums(slices, some)
            length = np.sqrt((some.astype(float) ** 2).sum(axis=1))
            slack = np.ceil(2 * length * stored["rest"] / (1 << DROPPED_BITS) + 1e-6).astype(np.int64)
            near = at_least(sums, others, np.maximum(kth_highest(sums, others, k) - slack, 0))
            query, row = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
            score = products(some, vectors, query, row)
            best = first_of_each(query, score, ids[row], k)
            found.append((query_ids[at + query[best]], ids[row[best]], score[best]))
        return search_result(FOUND, *map(np.concatenate, zip(*found)))

    return run


def build_index(vectors: DataFrame, folder: str) -> DataFrame:
    """The bit-sliced index of ``vectors`` (``id, vector``), stored below ``folder``."""
    return written(into_blocks(vectors, _build, INDEX), folder, "index")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` indexed vectors with the highest inner product per query.

    Ties go to the smaller id.  A vector with the query's own id is no candidate.
    """
    found = search_blocks(index, queries, _search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def highest_products(rows: DataFrame, asked, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
                     scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of each row that the condition ``asked`` names, among all other rows.

    ``asked`` is a column over ``id``.  See :func:`integer_vectors` for the integers and
    for rows that take no part.  With fewer than ``k`` other rows, all are returned.
    """
    folder = run_folder(rows.sparkSession, "bit-sliced")
    vectors = written(integer_vectors(rows, id_col, vector_col, scale), folder, "vectors")
    return search_index(build_index(vectors, folder), vectors.where(asked), k)


def highest_products_at(spark, root: str) -> DataFrame:
    """Five nearest vectors, by integer inner product, of every fiftieth embedding."""
    return highest_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("id") % 50 == 0)
