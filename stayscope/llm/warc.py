"""WARC archives of crawled pages, and capture histories merged from their indexes.

Every write task fills one archive of gzip members.  A payload that several
pages share is stored once, under the largest page id; the other pages get
revisit records that refer to it.  Reading an archive back gives one run of
captures, sorted by URL key and time.  The runs are dealt out by ranges of that
key, and each range merges its pieces of all runs with a loser tree, which costs
one comparison per level for each capture.  The ranges follow one another, so
the result is in global order, and a busy URL is split by time and id.

Archives go below the session's shared folder through ``pyarrow.fs``, so that
folder may lie on any file system Arrow can open.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.tables import written
from stayscope.sources.storage import run_folder

BLOCK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to string, archive string, record_offset long")


def open_folder(path: str):
    """``file system, path`` for a folder given as a path or URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))


def url_key(url: str) -> str:
    """Sort key of an address: the host's labels from the right, then path and query."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + parts.path.lower() + (f"?{parts.query.lower()}" if parts.query else "")


def record(page: str, url: str | None, payload: bytes, refers_to: str | None, captured_at: str) -> bytes:
    """One record: a response with its payload, or a revisit with the response's HTTP headers alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{quote(page)}>", f"WARC-Date: {captured_at}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=chr(37) + '!#$&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{quote(refers_to)}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(raw: bytes) -> dict[str, Any]:
    """The headers of a record, and the length and digest of the full payload it stands for."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: unquote(fields[name][len("<urn:page:"):-1]) if name in fields else None
    if fields["WARC-Type"] == "response" and (
            len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return {"url_key": url_key(fields.get("WARC-Target-URI", "")), "captured_at": fields["WARC-Date"],
            "page_id": page("WARC-Record-ID"), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def members(stream) -> Iterator[tuple[int, bytes]]:
    """``offset, content`` of every gzip member of an open archive, a block of the file at a time."""
    offset, held = 0, b""
    while held or (held := stream.read(BLOCK)):
        unpack, parts, size = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not held and not (held := stream.read(BLOCK)):
                raise ValueError("an archive ends inside a record")
            parts.append(unpack.decompress(held))
            size += len(held) - len(unpack.unused_data)
            held = unpack.unused_data
        yield offset, b"".join(parts)
        offset += size


class LoserTree:
    """Merges sorted runs: each node keeps the loser of its match, so a new item replays one path."""

    def __init__(self, runs: list[Iterator], key):
        self.runs, self.key = runs, key
        self.heads = [self._next(k) for k in range(len(runs))]
        self.losers = [-1] * max(1, len(runs))
        for k in range(len(runs)):
            self._replay(k)

    def _next(self, k: int):
        item = next(self.runs[k], None)
        return None if item is None else (self.key(item), k, item)

    def _beats(self, a: int, b: int) -> bool:
        if a < 0 or b < 0:  # an empty place wins while the tree is filled
            return a < 0
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return self.heads[a][:2] < self.heads[b][:2]

    def _replay(self, k: int) -> None:
        node, winner = (k + len(self.runs)) // 2, k
        while node > 0:
            if self._beats(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.runs and (head := self.heads[self.losers[0]]) is not None:
            yield head[2]
            k = self.losers[0]
            self.heads[k] = self._next(k)
            self._replay(k)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured_at: str = "2016-09-05T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder``; returns the archives' names and record counts.

    Equal payloads of at least ``least_bytes`` are stored once.  A null payload is
    empty.  Rows that repeat the id of a stored payload are all responses, and a
    row without an id never is one that others refer to.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.encode(body, "UTF-8").alias("body"))
    rows = rows.withColumn("mark", F.sha1("body"))
    shared = written(rows.where(F.octet_length("body") >= least_bytes).groupBy("mark")
                     .agg(F.max("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("mark", "first"), folder, "shared")
    refers = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(shared, "mark", "left").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", "body",
        refers.cast("string").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(f"{path}/archives")
        name, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None  # a repeated attempt has a name of its own
        for batch in batches:
            for row in range(batch.num_rows):
                out = out or store.open_output_stream(f"{path}/archives/{name}", compression=None)
                page, url, body, refers_to = (column[row].as_py() for column in batch.columns)
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(pack.compress(record(page, url, body, refers_to, captured_at)) + pack.flush())
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return written(rows.mapInArrow(run, "archive string, records long"), folder, "manifest")


def capture_histories(archives: DataFrame, folder: str) -> DataFrame:
    """Read ``archives`` back and merge their captures into one history ordered by URL key, time and id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_stream(f"{path}/archives/{name}", compression=None) as stream:
                    run = [read_record(raw) | {"archive": name, "record_offset": at} for at, raw in members(stream)]
                run.sort(key=_order)
                yield pa.RecordBatch.from_pylist(run, schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for capture in batch.to_pylist():
                runs.setdefault(capture["archive"], []).append(capture)
        for run in runs.values():  # a run's rows arrive in order unless the shuffle spilled
            run.sort(key=_order)
        merged = []
        for capture in LoserTree([iter(runs[name]) for name in sorted(runs)], _order):
            merged.append(capture)
            if len(merged) == 5000:
                yield pa.RecordBatch.from_pylist(merged, schema)
                merged = []
        yield pa.RecordBatch.from_pylist(merged, schema)

    schema = pa.schema([(part.split()[0], pa.int64() if part.endswith("long") else pa.string())
                        for part in CAPTURE.split(", ")])
    count = max(1, archives.count())
    runs = written(archives.select("archive").repartition(count).mapInArrow(read, CAPTURE), folder, "runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)


def _order(capture: dict) -> tuple[str, str, str]:
    return capture["url_key"], capture["captured_at"], capture["page_id"]


def archive_pages(pages: DataFrame, id_col: str = "page_id", **options) -> DataFrame:
    """Write ``pages`` as archives, read them back, and return their capture history; ids have their own type again."""
    folder = run_folder(pages.sparkSession, "warc")
    history = capture_histories(write_archives(pages, folder, id_col, **options), folder)
    kind = pages.schema[id_col].dataType
    typed = lambda name: F.when(F.col(name) != "", F.col(name)).cast(kind).alias(id_col if name == "page_id" else name)
    return history.select(typed("page_id"), "payload_bytes", "payload_digest", "record_type", typed("refers_to"),
                          "url_key", "captured_at", "archive", "record_offset")


def page_archives_at(spark, root: str) -> DataFrame:
    """What the archives of all pages say about each page, in capture order."""
    return archive_pages(spark.read.parquet(f"{root}/pages.parquet"))
