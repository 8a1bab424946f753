"""Suffix order of a byte array by hashed comparisons.

Two suffixes are compared without reading them byte by byte: prefix
polynomial hashes tell whether they share their first ``n`` bytes, and a binary
search over ``n`` finds their common extension, so a comparison takes a
logarithmic number of steps.  A merge sort uses that comparison; every merge
round runs over all pairs of sorted runs at once.
"""

from __future__ import annotations

import numpy as np

from stayscope.llm.text_arrays import VALUES, prefix_sums, stretch_hash

HEAD = 8


class SuffixOrder:
    """Sorts the suffixes of ``data`` at ``starts``, each read to ``depth`` bytes (at least 8)."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth = data, depth
        self.sums = prefix_sums(VALUES[data])

    def same(self, a: np.ndarray, b: np.ndarray, length) -> np.ndarray:
        """Whether the suffixes at ``a`` and ``b`` share their first ``length`` bytes, by hash."""
        return stretch_hash(self.sums, a, a + length) == stretch_hash(self.sums, b, b + length)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of each pair of suffixes, ``depth`` at most."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.depth, np.int64)
        same = self.same(a, b, self.depth)
        low[same] = self.depth
        todo = np.flatnonzero(~same)
        while len(todo):
            middle = (low[todo] + high[todo]) // 2
            hit = self.same(a[todo], b[todo], middle)
            low[todo[hit]], high[todo[~hit]] = middle[hit], middle[~hit]
            todo = todo[high[todo] - low[todo] > 1]
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before suffix ``b``; equal suffixes give ``or_equal``."""
        length = self.common(a, b)
        equal = length >= self.depth
        at = np.minimum(length, self.depth - 1)
        return np.where(equal, or_equal, self.data[a + at] < self.data[b + at])

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """``starts`` in suffix order; equal suffixes keep their order."""
        heads = np.ndarray((len(self.data) - HEAD + 1,), ">u8", np.ascontiguousarray(self.data), strides=(1,))
        heads = heads[starts].astype(np.uint64)
        order = np.argsort(heads, kind="stable")
        heads, out = heads[order], starts[order]
        new = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) if len(heads) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(new, len(out)))
        width = 1
        while (left := sizes > width).any():
            new, sizes = new[left], sizes[left]
            self._merge(out, new, sizes, width)
            width *= 2
        return out

    def _merge(self, out: np.ndarray, new: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge neighbouring runs of ``width`` within each group ``[new, new + sizes)`` of ``out``."""
        first = np.repeat(new, sizes)
        end = np.repeat(new + sizes, sizes)
        rank = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        run = rank // width
        right = run % 2 == 1
        low = np.minimum(first + (run + np.where(right, -1, 1)) * width, end)
        high = np.minimum(low + width, end)
        base, item = low.copy(), out[first + rank]
        todo = np.flatnonzero(low < high)
        while len(todo):  # rank of each item in the neighbouring run
            middle = (low[todo] + high[todo]) // 2
            less = self.before(out[middle], item[todo], right[todo])
            low[todo[less]], high[todo[~less]] = middle[less] + 1, middle[~less]
            todo = todo[low[todo] < high[todo]]
        out[first + (run - right) * width + rank % width + low - base] = item

    def repeated(self, starts: np.ndarray) -> np.ndarray:
        """Mask of ``starts`` whose first ``depth`` bytes also begin at another start; bytes are compared."""
        order = np.argsort(starts, kind="stable")
        ranked = self.sort(starts[order])
        equal = np.zeros(len(ranked), bool)
        pairs = np.flatnonzero(self.same(ranked[:-1], ranked[1:], self.depth)) if len(ranked) > 1 else equal[:0]
        if len(pairs):
            windows = np.lib.stride_tricks.sliding_window_view(self.data, self.depth)
            for at in range(0, len(pairs), 4096):
                some = pairs[at:at + 4096]
                some = some[(windows[ranked[some]] == windows[ranked[some + 1]]).all(axis=1)]
                equal[some] = equal[some + 1] = True
        found = np.zeros(len(starts), bool)
        found[order[np.searchsorted(starts[order], ranked)]] = equal
        return found
