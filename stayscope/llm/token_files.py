"""Token ids of documents as ORC files in document order.

ORC stores the ids with integer run-length encoding, and keeps row indexes and
a Bloom filter of the document ids, so a reader of a few documents skips most
stripes and a reader of everything takes stripes in parallel.

Texts are sorted by document id first and encoded where they are written, so
token ids are never shuffled.  Each file also knows where its documents start;
the start of a file is the sum of the files before it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.sources.storage import run_folder

END_ID = 2
#: Distinct pieces an encoder remembers before it starts afresh.
MEMORY = 1_500_000
#: Unicode white space. A byte-level vocabulary never joins what stands before a run of it with the run.
WHITE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters of Western languages, and the punctuation that no token joins to a letter before it (all but the apostrophe).
LETTERS, MARKS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff", r"!-&(-/:-@\[-`{-~"
PIECES = re.compile(
    f"[{WHITE}]*+[{LETTERS}]++(?=[{WHITE}{MARKS}]|\\Z)|[{WHITE}]*+[^{WHITE}]++|[{WHITE}]+")
#: Special tokens that no piece boundary can cut.
WHOLE = re.compile(f"[{MARKS}][^{WHITE}]*")


class Encoder:
    """Token ids of texts by a tokenizer file of the ``tokenizers`` library.

    A byte-level tokenizer encodes each word on its own, so every distinct word
    is encoded once and looked up afterwards.  Other tokenizers get whole texts.
    A special token written in a text gets its own id, as the library gives it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.by_piece = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None and (
            not self.tokenizer.pre_tokenizer.add_prefix_space) and all(
            WHOLE.fullmatch(t.content) and not (t.lstrip or t.rstrip or t.single_word)
            for t in self.tokenizer.get_added_tokens_decoder().values())
        self.forget()

    def forget(self) -> None:
        self.ids, self.first, self.count = array("i"), array("q"), array("q")
        self.codes = _Codes(self)

    def learn(self, piece: str) -> int:
        found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self.first.append(len(self.ids))
        self.count.append(len(found))
        self.ids.extend(found)
        return len(self.first) - 1

    def encode(self, text: str) -> np.ndarray:
        if not self.by_piece:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        if len(self.codes) > MEMORY:
            self.forget()
        pieces = PIECES.findall(text)
        codes = np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces))
        if not len(codes):
            return np.zeros(0, np.int32)
        first, count = np.frombuffer(self.first, np.int64)[codes], np.frombuffer(self.count, np.int64)[codes]
        ends = np.cumsum(count)
        return np.frombuffer(self.ids, np.int32)[np.repeat(first - ends + count, count) + np.arange(ends[-1])]


class _Codes(dict):
    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> int:
        code = self[piece] = self.encoder.learn(piece)
        return code


@lru_cache(maxsize=2)
def encoder_of(path: str) -> Encoder:
    """The worker process's own encoder; it serves many tasks and keeps what it has learnt."""
    return Encoder(path)


def _encode(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at = encoder_of(tokenizer_json), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = [np.append(encoder.encode(t.as_py() or ""), np.int32(end_id)) for t in part.column("text")]
                ends = np.cumsum([0, *map(len, rows)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(at + ends[:-1]), ids],
                                                 ["doc_id", "file_start", "ids"])
                at += int(ends[-1])
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` to ORC files below ``path``, which must not exist, in ascending id order.

    Every document ends with ``end_id``; a null text is that id alone.
    Repeated ids are ordered by their text's hash, null ids come first.  The
    tokenizer file must be readable on every executor.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    placed = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    (placed.mapInArrow(_encode(tokenizer_json, end_id), f"doc_id {kind}, file_start long, ids array<int>")
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", "2000").option("maxRecordsPerFile", 0).orc(path))


def read_tokens(spark, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document below ``path``; ``start`` counts all ids before it."""
    rows = spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))
    sizes = rows.groupBy("file").agg(F.max(F.col("file_start") + F.size("ids")).alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(starts), "file").select("doc_id", (F.col("base") + F.col("file_start")).alias("start"), "ids")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)),
             pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digest(tokens: DataFrame) -> DataFrame:
    """Per document of :func:`read_tokens`: its start, its number of ids and their CRC-32."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(_digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def encode_to_files(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write ``docs`` as token files into the shared folder, and return what reading them back gives per document."""
    path = f"{run_folder(docs.sparkSession, 'tokens')}/ids"
    write_tokens(docs, path, tokenizer_json)
    return token_digest(read_tokens(docs.sparkSession, path))


def token_files_at(spark, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written files."""
    return encode_to_files(spark.read.parquet(f"{root}/documents.parquet"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
