"""Near duplicates by SimHash fingerprints, found with unequal pigeonhole thresholds.

A text's fingerprint has 64 bits; bit ``i`` is set when over half of the text's
word shingles set it in their hash.  Texts link when their fingerprints differ
in at most ``max_bits`` bits, and linked texts form groups.

Comparing all fingerprints is out of the question, so the bits are dealt into
partitions and each partition gets a threshold.  If the thresholds add up to
``max_bits - partitions + 1``, two fingerprints within ``max_bits`` agree up to
the threshold in at least one partition (a threshold of -1 skips the
partition).  Which partitions and thresholds are cheapest depends on the data:

* bits that tend to be equal together go into the same partition, so that the
  other partitions tell texts apart better;
* a sample of fingerprints estimates how many candidates each partition yields
  at each threshold, and dynamic programming picks the cheapest thresholds.

Any choice finds every link; the sample only decides the cost.  Equal
fingerprints are merged first, and a fingerprint has at most 2,080 others
within two bits, so a group of copies never becomes a quadratic number of
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.components import linked_components
from stayscope.llm.tables import written
from stayscope.sources.storage import run_folder

BITS = 64
#: Fingerprints sampled to estimate candidate counts; a fixed number, whatever the corpus size.
SAMPLE = 8000
#: A shuffled probe costs about as much as comparing this many candidates.
PROBE_COST = 10
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    import xxhash

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - words_per_shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in
                          zip(starts[:n].tolist(), ends[len(words) - n:].tolist())), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit integer) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bit positions into ``parts`` groups of near-equal size, correlated bits together."""
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    likeness = np.abs(centred.T @ centred) / np.outer(scale, scale)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        group = [min(free)]
        free.remove(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: likeness[b, group].mean())
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def best_thresholds(cost: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up that add up to ``total`` at the least cost; ``cost[i][t]`` is partition i's at t."""
    table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in table.items():
            for t in range(-1, len(costs)):
                found = (spent + (costs[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t not in step or found < step[used + t]:
                    step[used + t] = found
        table = step
    return table[total]


def probe_plan(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[list[int], int]]:
    """``(bit positions, threshold)`` of each partition to probe, for ``rows`` distinct fingerprints."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    few = bits[:500]
    best = None
    for parts in range(1, max_bits + 3):
        groups = correlated_parts(bits, parts)
        costs = []
        for group in groups:
            a, b = few[:, group], bits[:, group]
            apart = a.sum(1)[:, None] + b.sum(1)[None] - 2 * a @ b.T
            row = []
            for t in range(max_bits + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                close = max(0, int((apart <= t).sum()) - len(few)) / max(1, apart.size)
                candidates = rows * max(close, probes / 2 ** len(group))
                row.append(rows * (PROBE_COST * (probes + 1) + candidates))
            costs.append(row)
        cost, chosen = best_thresholds(costs, max_bits - parts + 1)
        if best is None or cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: every pair of different ``fingerprint`` values at most ``max_bits`` bits apart."""
    rows = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    if rows < 2:
        return distinct.limit(0).select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    links = None
    for k, (group, threshold) in enumerate(probe_plan(sample.view(np.uint64), rows, max_bits)):
        part = F.lit(_signed(sum(1 << b for b in group)))
        flips = [_signed(sum(1 << b for b in some)) for t in range(threshold + 1) for some in combinations(group, t)]
        value = F.col("fingerprint").bitwiseAND(part)
        kept = distinct.select(F.col("fingerprint").alias("a"), value.alias("part"))
        probes = distinct.select(F.col("fingerprint").alias("b"), value.alias("part"))
        if threshold:
            probes = probes.select("b", F.explode(F.transform(
                F.lit(flips), lambda m: F.col("part").bitwiseXOR(m))).alias("part"))
        close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
        found = kept.join(probes, (kept["part"] == probes["part"]) & (F.col("a") < F.col("b")) & close).select("a", "b")
        links = found if k == 0 else links.union(found)
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows stay repeated.  Rows without an id take part, but never name
    a group unless the whole group has no id.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    marks = written(with_fingerprint(docs, id_col, text_col, words_per_shingle), folder, "fingerprints")
    distinct = written(marks.groupBy("fingerprint").agg(F.min("id").alias("low")), folder, "distinct")
    links = near_fingerprints(distinct.select("fingerprint"), max_bits)
    roots = linked_components(links, folder).withColumnRenamed("node", "fingerprint")
    rooted = written(distinct.join(roots, "fingerprint", "left")
                     .withColumn("root", F.coalesce("root", "fingerprint")), folder, "rooted")
    lowest = written(rooted.groupBy("root").agg(F.min("low").alias("component_id")), folder, "lowest")
    named = written(rooted.join(lowest, "root").select("fingerprint", "component_id"), folder, "named")
    return marks.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Documents are told apart by id and text: a row given twice stays once, and different
    texts under one id, or without an id, are judged each for itself.  An id comes before none.
    """
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"),
                   F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    keyed = docs.withColumn("_document", key)
    kept = (near_duplicate_groups(keyed, "_document", text_col, words_per_shingle, max_bits)
            .select(F.col("component_id").alias("_document")).distinct())
    return keyed.dropDuplicates(["_document"]).join(kept, "_document", "left_semi").select(*docs.columns)


def simhash_groups_at(spark, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
