"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes (400 by default) that also
starts anywhere else, in the same or another document, is removed.

A suffix array over a whole corpus does not fit any machine, so the work is
split where equal strings are sure to meet:

1. Every window of ``length`` bytes chooses an anchor, the 64 bytes in it with
   the smallest hash.  Equal windows choose equal anchors.  Neighbouring
   windows with the same anchor make one segment, about one per 170 bytes, and
   only a segment's hashes are shuffled.
2. Segments whose anchor occurs once hold nothing repeated.  Segments that
   occur twice or more as a whole are repeated as a whole.
3. The rest shares an anchor but differs somewhere.  One copy of each distinct
   segment brings its text, and :class:`SuffixOrder` sorts the suffixes of all
   segments with the same anchor and finds the windows with an equal neighbour.
4. An anchor with more than ``group_limit`` distinct segments (a passage that
   much of the corpus shares) is not gathered.  Its windows are counted by
   their own hash instead, which Spark pre-aggregates and spreads.

Documents are told apart by id and text hash: repeated rows are documents of
their own, so a long text given twice is removed from both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.suffix_order import SuffixOrder
from stayscope.llm.tables import join_counted, written
from stayscope.llm.text_arrays import (INVERSE, VALUES, mix, powers, prefix_sums, row_chunks, stretch_hash,
                                       text_bytes)
from stayscope.sources.storage import run_folder

ANCHOR_BYTES = 64
GROUP_LIMIT = 4000
SORT_BYTES = 1 << 20
LOW_HALF = np.uint64(0xFFFFFFFF)
OTHER_VALUES = VALUES[::-1] ^ np.uint64(0x5DEECE66D << 8)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments_of(offsets: np.ndarray, data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """``row, start, windows, key, content`` of every segment of the texts in ``data``.

    ``start`` is the byte in the row's text where the first of the segment's
    ``windows`` begins; ``key`` hashes its anchor, ``content`` all its bytes.
    """
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    sums = prefix_sums(VALUES[data])
    at = np.arange(len(data) - anchor + 1)
    grams = mix((sums[anchor:] - sums[:-anchor]) * powers(len(at), INVERSE))
    ranked = (grams & ~LOW_HALF) | at.astype(np.uint64)
    chosen = (_window_minimum(ranked, length - anchor + 1) & LOW_HALF).astype(np.int64)
    ends = offsets[1:] - length + 1  # past each row's last window
    long = ends > offsets[:-1]
    cuts = np.unique(np.concatenate([np.flatnonzero(chosen[1:] != chosen[:-1]) + 1, offsets[:-1][long], ends[long]]))
    cuts = cuts[cuts < len(chosen)]
    after = np.append(cuts[1:], len(chosen))
    row = np.searchsorted(offsets, cuts, "right") - 1
    inside = cuts < ends[row]
    first, last, row = cuts[inside], after[inside], row[inside]
    other = prefix_sums(OTHER_VALUES[data])
    return (row, first - offsets[row], last - first, grams[chosen[first]].view(np.int64),
            stretch_hash(other, first, last + length - 1).view(np.int64))


def _segments(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Segments of ``texts`` (columns ``owner``, ``base``, ``body``); ``start`` counts from ``base``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column("body"))
            owner, base = batch.column("owner"), batch.column("base").to_numpy(zero_copy_only=False)
            for first, last in row_chunks(offsets):
                part = offsets[first:last + 1]
                row, start, windows, key, content = segments_of(
                    part - part[0], data[part[0]:part[-1]], length, anchor)
                if len(row):
                    row = row + first
                    yield pa.RecordBatch.from_arrays(
                        [owner.take(pa.array(row)), pa.array(start + base[row]), pa.array(windows),
                         pa.array(key), pa.array(content)], ["owner", "start", "windows", "key", "content"])

    kind = texts.schema["owner"].dataType.simpleString()
    return texts.select("owner", "base", "body").mapInArrow(
        split, f"owner {kind}, start long, windows long, key long, content long")


def _stretches(mask: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``[first, last)`` of set positions that stay within one row."""
    edge = np.append(True, row[1:] != row[:-1])
    first = np.flatnonzero(mask & (edge | ~np.append(False, mask[:-1])))
    last = np.flatnonzero(mask & (np.append(edge[1:], True) | ~np.append(mask[1:], False))) + 1
    return first, last


def _sort_groups(length: int):
    """Repeated stretches within the distinct segments of each anchor; rows come sorted by ``key``."""
    names = ["owner", "start", "end"]

    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        offsets, data = text_bytes(table.column("body").combine_chunks() if table.num_rows else pa.array([], pa.binary()))
        data = data[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        count = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        found = SuffixOrder(data, length).repeated(offsets[row] + inner)
        first, last = _stretches(found, row)
        rows = row[first]
        single = table.column("copies").to_numpy()[rows] == 1
        rows, first, last = rows[single], first[single], last[single]
        start = table.column("start").to_numpy()[rows]
        owner = table.column("owner").combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [owner.take(pa.array(rows)), pa.array(start + inner[first]),
             pa.array(start + inner[last - 1] + length)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            key = batch.column("key").to_numpy()
            sizes = text_bytes(batch.column("body"))[0]
            done = 0
            for cut in np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)) if len(key) else ():
                if done == 0 and held and held[-1].column("key")[-1].as_py() != key[0] and size > SORT_BYTES:
                    yield from solve(pa.Table.from_batches(held))
                    held, size = [], 0
                if size + sizes[cut] - sizes[done] > SORT_BYTES and cut < len(key):
                    held.append(batch.slice(done, cut - done))
                    yield from solve(pa.Table.from_batches(held))
                    held, size, done = [], 0, cut
            if done < len(key):
                held.append(batch.slice(done))
                size += sizes[-1] - sizes[done]
        if held:
            yield from solve(pa.Table.from_batches(held))

    return run


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                       group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``owner, stretches``: byte ranges ``[start, end)`` of each document that occur elsewhere too.

    ``owner`` is a struct of the id and a hash of the text.  Ranges may
    overlap.  Documents without a repeated string have no row.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-text")
    texts = docs.select(owner_of(id_col, text_col).alias("owner"), F.lit(0).cast("long").alias("base"),
                        F.col(text_col).cast("binary").alias("body"))
    _segments(texts, length, min(ANCHOR_BYTES, length)).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")

    anchors = (segments.groupBy("key")
               .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
               .where("n > 1").select("key", "n", (F.col("low") == F.col("high")).alias("alike")))
    anchors = written(anchors, folder, "anchors")
    join_counted(segments, anchors, ["key"]).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    whole = shared.where("alike").select("owner", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    mixed = shared.where("not alike")
    (mixed.groupBy("key", "content")
     .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("owner", "start", "windows")).alias("one"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    copied = (join_counted(mixed, distinct.where("copies > 1").select("key", "content", F.col("copies").alias("n")),
                           ["key", "content"], "left_semi")
              .select("owner", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")))

    groups = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("n")).withColumn("crowded", F.col("n") > group_limit)
    with_text = (join_counted(distinct, groups, ["key"])
                 .select("key", "copies", "crowded", "one.*")
                 .join(texts, "owner")
                 .select("key", "copies", "crowded", "owner", "start",
                         F.expr(f"substring(body, int(start) + 1, int(windows) + {length - 1})").alias("body")))
    with_text.write.parquet(f"{folder}/texts")
    with_text = spark.read.parquet(f"{folder}/texts")
    grouped = with_text.where("not crowded").repartition("key").sortWithinPartitions("key")
    kind = texts.schema["owner"].dataType.simpleString()
    sorted_out = grouped.mapInArrow(_sort_groups(length), f"owner {kind}, start long, end long")

    windows = _segments(with_text.where("crowded").withColumn("base", F.col("start")), length, length)
    seen_twice = windows.groupBy("key", "content").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = (join_counted(windows, seen_twice, ["key", "content"], "left_semi")
               .select("owner", "start", (F.col("start") + length).alias("end")))
    return (whole.unionByName(copied).unionByName(sorted_out).unionByName(counted)
            .groupBy("owner").agg(F.collect_set(F.struct("start", "end")).alias("stretches")))


def owner_of(id_col: str, text_col: str):
    """What tells documents apart: the id, and the text's hash for repeated or missing ids."""
    return F.struct(F.xxhash64(F.col(id_col)).alias("id"), F.hash(F.col(text_col)).alias("mark"))


def _cut(kept_names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column("_body"))
            kept, spans = [], []
            for row, ranges in enumerate(batch.column("_stretches").to_pylist()):
                body = data[offsets[row]:offsets[row + 1]].tobytes()
                merged: list[list[int]] = []
                for r in sorted((r["start"], r["end"]) for r in ranges or ()):
                    if merged and r[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], r[1])
                    else:
                        merged.append(list(r))
                at, parts = 0, []
                for start, end in merged:
                    parts.append(body[at:start])
                    at = end
                kept.append(b"".join([*parts, body[at:]]))
                spans.append([{"start": a, "end": b} for a, b in merged])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept_names), pa.array(np.diff(offsets)), pa.array(spans, kind),
                 pa.array(kept, pa.binary())], [*kept_names, "n_bytes", "removed", "kept"])

    return run


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                         group_limit: int = GROUP_LIMIT) -> DataFrame:
    """One row per document: its id, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes.

    A null text counts as empty.  Texts shorter than ``length`` are kept
    whole.  ``kept`` is binary, since a span may end inside a character.
    Other columns of ``docs``, whatever their names, are not read.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = repeated_stretches(docs, "_id", "_text", length, group_limit)
    joined = (docs.select("_id", owner_of("_id", "_text").alias("owner"), F.lit(0).cast("long").alias("base"),
                          F.col("_text").cast("binary").alias("body"))
              .join(found, "owner", "left")
              .select("_id", F.col("body").alias("_body"), F.col("stretches").alias("_stretches")))
    kind = docs.schema["_id"].dataType.simpleString()
    return joined.mapInArrow(_cut(["_id"]), f"_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, "
                             "kept binary").withColumnRenamed("_id", id_col)


def repeated_text_at(spark, root: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = remove_repeated_text(docs, length=400)
    return out.select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
