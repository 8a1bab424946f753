"""Benchmark passages inside training documents.

A benchmark item's normalised words are cut into windows of ``window`` words
(ten by default); a shorter item is one window.  The windows' hashes are
broadcast, every document's own windows are looked up in them, and a hit counts
only when the words themselves are equal.  The documents are read once and
never shuffled.

The benchmark is broadcast in blocks of at most ``block_bytes`` of text, one
pass over the documents each; ordinary benchmarks are a single block.

Words are runs of letters and digits: A-Z is lower-cased, and every character
outside ASCII counts as part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayscope.llm.tables import written
from stayscope.llm.text_arrays import VALUES, prefix_sums, row_chunks, stretch_hash, text_bytes
from stayscope.sources.storage import run_folder

BLOCK_BYTES = 16 << 20
#: Per byte: 0 for a separator, else the byte in lower case.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                       for b in range(256)], np.uint8)
LEAKS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


class Words:
    """Words of the texts in ``data``, whose rows begin at ``offsets``: bounds, rows and hashes."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.data = WORD_BYTES[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self.data > 0
        row_start = np.zeros(len(data) + 1, bool)
        row_start[offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | row_start))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | row_start))
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.first = np.searchsorted(self.row, np.arange(len(offsets)))  # each row's first word
        self.sums = prefix_sums(stretch_hash(prefix_sums(VALUES[self.data]), self.start, self.end))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within a row."""
        at = np.arange(max(0, len(self.start) - size + 1))
        at = at[self.row[at] == self.row[at + size - 1]]
        return at, stretch_hash(self.sums, at, at + size)

    def text(self, first: int, size: int) -> bytes:
        return b" ".join(self.data[a:b].tobytes() for a, b in
                         zip(self.start[first:first + size], self.end[first:first + size]))


class Passages:
    """Windows of a block of benchmark items, by size and hash."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.items: dict[tuple[int, bytes], set[str | None]] = {}
        hashes: dict[int, set[int]] = {}
        for name, text in items:
            raw = np.frombuffer(text.encode(), np.uint8)
            words = Words(np.array([0, len(raw)]), raw)
            size = min(window, len(words.start))
            if size:
                for at, code in zip(*words.windows(size)):
                    self.items.setdefault((size, words.text(at, size)), set()).add(name)
                    hashes.setdefault(size, set()).add(int(code))
        self.hashes = {size: np.sort(np.array(list(codes), np.uint64)) for size, codes in hashes.items()}
        self.maybe = {size: np.zeros(1 << 20, bool) for size in hashes}
        for size, codes in self.hashes.items():
            self.maybe[size][codes >> np.uint64(44)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """``first word, size, items`` of every window of ``words`` that an item has too."""
        for size, known in self.hashes.items():
            at, codes = words.windows(size)
            maybe = self.maybe[size][codes >> np.uint64(44)]
            at, codes = at[maybe], codes[maybe]
            place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            for first in at[known[place] == codes].tolist():
                if found := self.items.get((size, words.text(first, size))):
                    yield first, size, found


def _scan(rows: DataFrame, text_col: str, items: list[tuple[str | None, str]], window: int) -> DataFrame:
    """Add the hits of one block of items to the ``leaks`` of ``rows`` (a ``row`` struct and ``leaks``)."""
    block = rows.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(block.value, window)
        for batch in batches:
            offsets, data = text_bytes(batch.column("row").field(text_col))
            before = batch.column("leaks").to_pylist()
            leaks = []
            for first, last in row_chunks(offsets):
                part = offsets[first:last + 1]
                words = Words(part - part[0], data[part[0]:part[-1]])
                hit = np.zeros(len(words.start), bool)
                items: dict[int, set[str]] = {}
                for at, size, names in passages.hits(words):
                    hit[at:at + size] = True
                    items.setdefault(int(words.row[at]), set()).update(n for n in names if n is not None)
                for row in range(last - first):
                    old = before[first + row]
                    a, b = words.first[row], words.first[row + 1]
                    if hit[a:b].any() or old["spans"]:
                        start, end = words.start[a:b] - (part[row] - part[0]), words.end[a:b] - (part[row] - part[0])
                        own = hit[a:b].copy()
                        for span in old["spans"]:
                            own |= (start >= span["start"]) & (end <= span["end"])
                        edge = np.diff(np.concatenate([[0], own.astype(np.int8), [0]]))
                        spans = [{"start": int(start[i]), "end": int(end[j - 1])} for i, j in
                                 zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]
                        leaks.append({"n_words": int(b - a), "n_hit": int(own.sum()), "spans": spans,
                                      "items": sorted({*old["items"], *items.get(row, ())})})
                    else:
                        leaks.append({"n_words": int(b - a), "n_hit": 0, "items": [], "spans": []})
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(leaks, batch.schema.field("leaks").type)], ["row", "leaks"])

    return rows.mapInArrow(run, rows.schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``leaks``: words, words hit, the items found and the byte spans hit.

    A column ``leaks`` that ``docs`` already has is replaced.  Null texts have
    no words.  A benchmark item without an id is searched but not named; items
    that share an id count once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("body")).where(
        "body is not null")
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = size // block_bytes + 1
    docs = docs.drop("leaks")
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                       F.array().cast(LEAKS["items"].dataType).alias("items"),
                       F.array().cast(LEAKS["spans"].dataType).alias("spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), nothing.alias("leaks"))
    folder = run_folder(spark, "leaks") if blocks > 1 else ""
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == k).collect()
        rows = _scan(rows, text_col, [(r.name, r.body) for r in part], window)
        if k + 1 < blocks:
            rows = written(rows, folder, f"block-{k}")
    return rows.select("row.*", "leaks")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return find_leaks(docs, benchmark, **options).where("leaks.n_hit = 0").select(*docs.columns)


def cut_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the passages of the benchmark cut out of their texts."""
    found = find_leaks(docs, benchmark, text_col, **options)
    raw = F.encode(F.col(text_col), "UTF-8")
    kept = F.aggregate(
        "leaks.spans", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.concat(done["text"], F.decode(F.substring(raw, (done["at"] + 1).cast("int"),
                                                        (s["start"] - done["at"]).cast("int")), "UTF-8")).alias("text"),
            s["end"].alias("at")),
        lambda done: F.concat(done["text"], F.decode(F.substring(
            raw, (done["at"] + 1).cast("int"), F.octet_length(text_col)), "UTF-8")))
    return found.withColumn(text_col, F.when(F.size("leaks.spans") > 0, kept).otherwise(F.col(text_col))).select(
        *docs.columns)


def benchmark_leaks_at(spark, root: str) -> DataFrame:
    """Words of every document that a benchmark passage covers, and whose passages they are."""
    found = find_leaks(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                       spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"))
