"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in two places into a prefix, a middle and a suffix, and the middle
moves to the end behind marks.  Cuts fall between characters, but texts are stored as
UTF-8 bytes.  Instead of decoding them, :class:`Characters` notes only the characters
of more than one byte: where they stand and how many bytes they are over.  Between
them, counting characters is counting bytes.

Where a document is cut, and whether at all, follows from its id, so a rerun or
another machine gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.text_arrays import row_chunks, text_bytes

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class Characters:
    """Converts places in UTF-8 ``data`` between bytes and characters, from its few longer characters."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.over = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0)))
        self.characters = self.bytes - self.over[:-1]

    def before(self, place: np.ndarray) -> np.ndarray:
        """Characters before each byte ``place``."""
        return place - self.over[np.searchsorted(self.bytes, place)]

    def byte(self, place: np.ndarray) -> np.ndarray:
        """The byte at which each character ``place`` begins."""
        return place + self.over[np.searchsorted(self.characters, place)]


def _numbers(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 from a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _rearrange(marks: tuple[str, str, str]):
    before, after, between = (m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            cuts = np.stack([batch.column(c).to_numpy() for c in ("one", "other")])
            for first, last in row_chunks(offsets, 1 << 24):
                part, where = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                characters = Characters(part)
                start = characters.before(where)
                n = np.diff(start)
                low, high = np.sort(cuts[:, first:last] % (n + 1), axis=0)
                forms = batch.column("form")[first:last]
                texts = []
                for form, a, b, c, d in zip(forms.to_pylist(), where[:-1], characters.byte(start[:-1] + low),
                                            characters.byte(start[:-1] + high), where[1:]):
                    prefix, middle, suffix = part[a:b].tobytes(), part[b:c].tobytes(), part[c:d].tobytes()
                    if form == "plain":
                        texts.append(prefix + middle + suffix)
                    elif form == "spm":
                        texts.append(b"".join((after, suffix, before, prefix, between, middle)))
                    else:
                        texts.append(b"".join((before, prefix, after, suffix, between, middle)))
                plain = np.array(forms.to_pylist()) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[first:last], pa.array(n), forms, pa.array(low, mask=plain),
                     pa.array(high - low, mask=plain), pa.array(texts, pa.string())],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90,
                   suffix_first_percent: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Every row's id, length ``n`` in characters, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, and of these ``suffix_first_percent`` with
    the suffix in front (form ``spm``), the others with the prefix in front (``psm``).
    The rest stay as they are (``plain``, without cuts), as do empty texts and texts that
    hold one of the ``marks``, which could not be told from the marks set here.  A null
    text is empty.  Rows with equal ids are cut by the same numbers, rows without an id
    by those of an empty id.  Other columns are not read.
    """
    one, other, chosen, order = _numbers(id_col, seed)
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(text, F.lit(mark))
    form = (F.when((text == "") | marked | (chosen % 100 >= percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), one.alias("one"), other.alias("other"),
                       form.alias("form"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_rearrange(marks), f"id {kind}, n long, form string, prefix_chars long, middle_chars long, "
                           "output string").withColumnRenamed("id", id_col)


def restored(output: str, form: str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text before it was rearranged, from the columns ``output`` and ``form``."""
    before, after, between = (rf"\Q{m}\E" for m in marks)
    prefix_first = F.regexp_replace(output, F.lit(f"(?s)^{before}(.*?){after}(.*?){between}(.*)$"), F.lit("$1$3$2"))
    suffix_first = F.regexp_replace(output, F.lit(f"(?s)^{after}(.*?){before}(.*?){between}(.*)$"), F.lit("$2$3$1"))
    return F.when(F.col(form) == "psm", prefix_first).when(F.col(form) == "spm", suffix_first).otherwise(F.col(output))


def fill_in_middle_at(spark, root: str) -> DataFrame:
    """How every document is rearranged, and checksums of the new text and of the text restored from it."""
    out = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                      digest(restored("output", "form")).alias("restored_sha256"))
