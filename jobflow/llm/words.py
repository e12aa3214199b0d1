"""Vectorised word splitting and polynomial hashing over batches of texts.

Texts come from Arrow as bytes and are worked on some megabytes at a time, so a
task's memory follows its longest text, not its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together; a longer text goes alone.
CHUNK_BYTES = 1 << 21

#: ASCII white space: 0x09 to 0x0D and 0x20.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_rng = np.random.default_rng(20)
#: A random odd 64-bit value for each byte, and the same with A-Z as a-z.
BYTE_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_powers = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of BASE, or of its inverse, modulo 2**64."""
    have = _powers.get(inverse)
    if have is None or len(have) < n:
        step = np.uint64(pow(BASE, -1, 2**64) if inverse else BASE)
        have = np.full(max(n, CHUNK_BYTES + 1), step, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[inverse] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits; one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums: slices of them give the hash of any slice."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal slices hash alike."""
    return (sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of `width` neighbouring values."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    n = len(values) - width + 1
    return mix((sums[width:] - sums[:n]) * powers(n, inverse=True))


@dataclass
class Words:
    """The words of some texts. `raw` holds the texts, each followed by a space
    byte; `first[i]:first[i + 1]` are the words of text i."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def word(self, i: int) -> bytes:
        return self.raw[self.starts[i] : self.ends[i]].tobytes()


def split_words(texts: list[bytes], fold_case: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """Words `[^\\x20\\x09-\\x0D]+` of each text, or what lies between other
    `breaks`, with a 64-bit hash of each."""
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = np.ones(len(raw) + 1, bool)
    np.take(breaks, raw, out=space[1:])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = mix(slice_hashes(prefix_sums((FOLDED_VALUES if fold_case else BYTE_VALUES)[raw]), starts, ends))
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    return Words(raw, starts, ends, hashes, np.searchsorted(starts, bounds))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches, each with its texts as UTF-8 bytes (null: empty),
    of CHUNK_BYTES at most unless one text alone is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        binary = pa.large_binary() if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else pa.binary()
        texts = texts.cast(binary)
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0)).astype(np.int64) + 1
        total, at = np.cumsum(sizes), 0
        while at < len(texts):
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + CHUNK_BYTES, "right")))
            yield batch.slice(at, end - at), [t or b"" for t in texts.slice(at, end - at).to_pylist()]
            at = end


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a sorted table, and whether the key is there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, one after another."""
    total = np.cumsum(lengths)
    if not len(total):
        return np.zeros(0, np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n items lie in a window of `width` items at one of the starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n), -1)
    return np.cumsum(change[:-1]) > 0
