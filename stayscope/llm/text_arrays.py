"""Text columns of Arrow batches as byte arrays, with polynomial hashes of any stretch.

Operators that compare stretches of text (windows, words, n-grams) read a
batch's UTF-8 bytes as one array and hash every stretch from prefix sums, so
no Python string is made for text that turns out to be unique.

The hash of a stretch is ``sum(value[byte] * BASE**i)`` modulo 2**64 with a
random value per byte.  Equal stretches always hash alike; callers verify the
bytes wherever a false match could change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time: the work arrays then stay within a core's cache. A longer text is hashed alone.
CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
VALUES = np.random.default_rng(20160905).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``offsets, data``: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), values


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows ``[first, last)`` of at most ``limit`` bytes, or a single longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64."""
    return _powers(max(CHUNK_BYTES + 1, 1 << max(0, n - 1).bit_length()), base)[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the weak low bits of a polynomial hash over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`stretch_hash` hashes any stretch of ``values`` (64-bit)."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), BASE), out=out[1:])
    return out


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)``; equal stretches hash alike wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums), INVERSE)[start])
