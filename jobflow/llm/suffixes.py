"""Suffix sorting by hash comparison.

Two suffixes are compared by the length of their common start, which a binary
search over prefix hashes finds in a logarithmic number of steps. A bottom-up
mergesort applies one such comparison to all pairs of runs at once.
"""

from __future__ import annotations

import numpy as np

from jobflow.llm.words import BYTE_VALUES, powers, prefix_sums

#: Rows of bytes that are compared at once to verify equal hashes.
VERIFY_ROWS = 1 << 16


class Suffixes:
    """Suffixes of `raw` at `starts`, each cut to `depth` bytes."""

    def __init__(self, raw: np.ndarray, starts: np.ndarray, depth: int):
        self.raw, self.starts, self.depth = raw, starts, depth
        self.sums = prefix_sums(BYTE_VALUES[raw])
        self.inverse = powers(len(self.sums), inverse=True)
        self.whole = self.part(starts, depth)

    def part(self, at: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.inverse[at]

    def before(self, i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts before suffix j, or where asked is equal to it."""
        out = or_equal & (self.whole[i] == self.whole[j])
        open_ = np.flatnonzero(self.whole[i] != self.whole[j])
        a, b = self.starts[i[open_]], self.starts[j[open_]]
        common, step = np.zeros(len(a), np.int64), 1 << (self.depth.bit_length() - 1)
        while step:
            fits = np.flatnonzero(common + step <= self.depth)
            at = common[fits]
            same = self.part(a[fits] + at, step) == self.part(b[fits] + at, step)
            common[fits[same]] += step
            step >>= 1
        common = np.minimum(common, self.depth - 1)
        out[open_] = self.raw[a + common] < self.raw[b + common]
        return out

    def sort(self) -> np.ndarray:
        """Indices of the suffixes in byte order."""
        head = np.lib.stride_tricks.sliding_window_view(self.raw, 8)[self.starts].view(">u8")[:, 0].astype(np.uint64)
        order = np.argsort(head, kind="stable")
        head = head[order]
        first = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]])) if len(head) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(head)))
        start, end = np.repeat(first, size), np.repeat(first + size, size)
        slots, width = np.arange(len(head)), 1
        while (slots := slots[end[slots] - start[slots] > width]).size:
            begin, local = start[slots], slots - start[slots]
            run = local // width
            other = begin + (run ^ 1) * width
            low, high = other.copy(), np.maximum(np.minimum(other + width, end[slots]), other)
            right = (run & 1).astype(bool)
            own = order[slots]
            while (seek := np.flatnonzero(low < high)).size:
                middle = (low[seek] + high[seek]) >> 1
                less = self.before(order[middle], own[seek], right[seek])
                low[seek[less]] = middle[less] + 1
                high[seek[~less]] = middle[~less]
            order[begin + (run >> 1) * 2 * width + local - run * width + low - other] = own
            width *= 2
        return order

    def repeated(self) -> np.ndarray:
        """Which suffixes have a twin with the same `depth` bytes. Neighbours in
        suffix order with equal hashes are compared byte by byte; if one pair
        differs, all are sorted by their bytes instead."""
        order = self.sort()
        twins = np.flatnonzero(self.whole[order[1:]] == self.whole[order[:-1]])
        rows = np.lib.stride_tricks.sliding_window_view(self.raw, self.depth) if len(self.raw) >= self.depth else None
        for at in range(0, len(twins), VERIFY_ROWS):
            some = twins[at : at + VERIFY_ROWS]
            if (rows[self.starts[order[some]]] != rows[self.starts[order[some + 1]]]).any():
                texts = [self.raw[s : s + self.depth].tobytes() for s in self.starts]
                order = np.array(sorted(range(len(texts)), key=texts.__getitem__))
                twins = np.array([k for k in range(len(order) - 1) if texts[order[k]] == texts[order[k + 1]]], np.int64)
                break
        out = np.zeros(len(self.starts), bool)
        out[order[twins]] = out[order[twins + 1]] = True
        return out
