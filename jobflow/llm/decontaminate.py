"""Find benchmark items in texts, also where they were edited.

CGK walks turn edit distance into Hamming distance: two strings are read with the
same random moves, so they fall into step again soon after an edit. Samples of a
few places of the walk serve as hash keys, and windows about as long as an item that
share a key with it in any of many repeats are compared exactly.

The moves of a walk repeat every eight steps. Where eight steps lead is worked out
once for each byte of a text, and walks from all windows follow these jumps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.llm.repeats import run_starts
from jobflow.llm.words import BYTE_VALUES, powers, prefix_sums, ranges, text_chunks

#: Share of an item that may be edited.
EDITS = 0.1
#: Steps after which the moves of a walk repeat.
PERIOD = 8
#: Places of a walk in one key, and keys of each walk.
SAMPLED, REPEATS = 2, 20
#: Items with fewer bytes have no edits to spare and are looked for as they are.
SHORTEST = 10
#: Items that are looked for in one pass over the texts, and bytes walked together.
ITEM_BLOCK, WALKED = 5_000, 1 << 18


def lower(text: bytes) -> bytes:
    return text.decode("utf-8", "replace").lower().encode("utf-8", "surrogatepass")


def window_length(item: int) -> int:
    """Bytes of the windows in which an item is looked for: a power of two, so that items
    of similar length share their walks."""
    return 1 << int(np.log2(item * 0.8))


def repeats_of(window: int) -> tuple[int, int]:
    """Bytes read at each place, and walks. Short windows hold less, so they are read in
    smaller parts and more often."""
    return (6, 1) if window >= 64 else (3, 3)


def jumps(raw: np.ndarray, walk: int) -> np.ndarray:
    """Where PERIOD steps of a walk lead from each byte. A step moves on by one or not at
    all, as the step and the byte there decide; each byte value moves in half of them."""
    rng = np.random.default_rng([11, walk])
    moves = np.array([rng.permutation(PERIOD) % 2 for _ in range(256)]).T
    at, padded = np.arange(len(raw)), np.concatenate([raw, np.zeros(PERIOD, np.uint8)])
    for move in moves:
        at += move[padded.take(at)]
    return np.minimum(at, len(raw) - 1, out=at)


def sampled_keys(parts: np.ndarray, jump: np.ndarray, starts: np.ndarray, window: int, walk: int) -> np.ndarray:
    """The keys, (repeat, start), of the walks from all starts: hashes of what each reads
    at SAMPLED random places inside the window."""
    places = max(3, window * 2 // (PERIOD * 5) * 2)
    rng = np.random.default_rng([window, walk])
    chosen = np.sort([rng.choice(places, SAMPLED, replace=False) for _ in range(REPEATS)], 1)
    at, read = starts, []
    for _ in range(chosen.max() + 1):
        read.append(parts.take(at, mode="clip"))
        at = jump.take(at)
    keys = np.zeros((REPEATS, len(starts)), np.uint64)
    for k, sample in enumerate(chosen):
        keys[k] = walk * REPEATS + k
        for place in sample:
            keys[k] += read[place]
            keys[k] *= np.uint64(0x9E3779B97F4A7C15)
    return keys


def edit_distance(item: bytes, region: bytes) -> tuple[int, int]:
    """Fewest edits that turn the item into a part of the region, and that part's
    end. A column of the usual table is two integers, with a bit for each row that
    is one more or one less than the row above (Myers 1999)."""
    places: dict[int, int] = {}
    for i, value in enumerate(item):
        places[value] = places.get(value, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, edits, best = full, 0, len(item), (len(item), 0)
    for end, value in enumerate(region, 1):
        same = places.get(value, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | full & ~(across | more), more & across
        edits += bool(up & top) - bool(down & top)
        up, down, same = up << 1 & full, down << 1 & full, same | less
        more, less = down | full & ~(same | up), up & same
        if edits < best[0]:
            best = edits, end
    return best


class Keys:
    """Keys of the windows of items that share a window length, in order."""

    def __init__(self, window: int, numbers: list[int], texts: list[bytes]):
        self.window = window
        self.part, self.walks = repeats_of(window)
        raw = np.frombuffer(b"".join(t + bytes(2 * window) for t in texts), np.uint8)
        lengths = np.array([len(t) for t in texts])
        first = np.cumsum(lengths + 2 * window) - lengths - 2 * window
        # A window may reach beyond its item by half: keys from its first half still count.
        counts = lengths - window // 2
        starts = ranges(first, counts)
        parts = piece_hashes(raw, self.part)
        keys = np.concatenate([sampled_keys(parts, jumps(raw, w), starts, window, w) for w in range(self.walks)])
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys = keys.ravel()[order]
        self.item = np.repeat(numbers, counts)[order % len(starts)]
        self.place = (starts - np.repeat(first, counts))[order % len(starts)]
        self.shift = np.uint64(64 - min(24, int(np.log2(len(order))) + 5))
        self.likely = np.zeros(1 << 64 - int(self.shift), bool)
        self.likely[self.keys >> self.shift] = True

    def candidates(self, raw: np.ndarray, jump: list[np.ndarray], parts: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(item, where it would start) for all windows from before `end` that share a key."""
        starts = np.arange(0, end, max(1, self.window // 8))
        for walk in range(self.walks):
            for keys in sampled_keys(parts, jump[walk], starts, self.window, walk):
                at = np.flatnonzero(self.likely.take((keys >> self.shift).view(np.int64)))
                low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
                same = ranges(low, high - low)
                yield self.item[same], np.repeat(starts[at], high - low) - self.place[same]


class Items:
    """Benchmark items with the keys of their windows."""

    def __init__(self, ids: list[int], texts: list[str]):
        kept = [(i, t.lower().strip().encode("utf-8", "surrogatepass")) for i, t in zip(ids, texts)]
        kept = [(i, t) for i, t in kept if t]
        self.ids, self.texts = [i for i, _ in kept], [t for _, t in kept]
        self.edits = np.array([int(EDITS * len(t)) for t in self.texts], np.int64)
        edge = rb"[0-9a-z\x80-\xff]"
        self.short = {k: re.compile(rb"(?<!%b)%b(?!%b)" % (edge, re.escape(t), edge)) for k, t in enumerate(self.texts) if len(t) < SHORTEST}
        groups: dict[int, list[int]] = {}
        for k, text in enumerate(self.texts):
            if k not in self.short:
                groups.setdefault(window_length(len(text)), []).append(k)
        self.keys = [Keys(window, own, [self.texts[k] for k in own]) for window, own in groups.items()]

    def windows(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, start) of the places that share a key with an item, near ones once."""
        reach, found = 2 * max(k.window for k in self.keys), []
        for begin in range(0, len(raw), WALKED):
            block = np.concatenate([raw[begin : begin + WALKED + reach], np.zeros(PERIOD, np.uint8)])
            jump = [jumps(block, w) for w in range(max(k.walks for k in self.keys))]
            parts = {size: piece_hashes(block, size) for size in {k.part for k in self.keys}}
            for keys in self.keys:
                for item, start in keys.candidates(block, jump, parts[keys.part], min(WALKED, len(raw) - begin)):
                    found.append((item, start + begin))
        item, start = map(np.concatenate, zip(*found))
        near = item * np.int64(1 << 40) + (start + (1 << 20)) // (self.edits[item] + 1)
        order = np.argsort(near, kind="stable")
        order = order[run_starts(near[order])]
        return item[order], start[order]

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of each item in each text, at one place."""
        texts = [lower(t) for t in texts]
        found = {}
        for k, pattern in self.short.items():
            for i, text in enumerate(texts):
                if match := pattern.search(text):
                    found[i, k] = 0, *match.span()
        if self.keys:
            joined = b"\0".join([*texts, b""])
            bounds = np.cumsum([len(t) + 1 for t in texts])
            for i, start in zip(*(a.tolist() for a in self.windows(np.frombuffer(joined, np.uint8)))):
                self.compare(joined, bounds, i, start, found)
        return [(text, i, s, e, d) for (text, i), (d, s, e) in found.items()]

    def compare(self, joined: bytes, bounds: np.ndarray, i: int, start: int, found: dict) -> None:
        item, edits = self.texts[i], int(self.edits[i])
        text = int(np.searchsorted(bounds, start + len(item) // 2, "right"))
        if text == len(bounds) or (text, i) in found:
            return
        left = int(bounds[text - 1]) if text else 0
        low, high = max(left, start - 2 * edits), min(int(bounds[text]) - 1, start + len(item) + 2 * edits)
        exact = joined.find(item, low, high)
        if exact >= 0:
            found[text, i] = 0, exact - left, exact - left + len(item)
            return
        region = joined[low:high]
        # Of edits + 2 pieces, two at least are intact; this rules most chance matches out.
        width = len(item) // (edits + 2)
        if sum(item[at : at + width] in region for at in range(0, width * (edits + 2), width)) < 2:
            return
        distance, end = edit_distance(item, region)
        if distance <= edits:
            begin = end - edit_distance(item[::-1], region[:end][::-1])[1]
            found[text, i] = distance, low - left + begin, low - left + end


def piece_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each position on, its top bits well mixed."""
    sums, n = prefix_sums(BYTE_VALUES[raw]), len(raw) - size + 1
    hashes = (sums[size:] - sums[:n]) * powers(n, inverse=True)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


@lru_cache(maxsize=2)
def indexed(ids: tuple[int, ...], texts: tuple[str, ...]) -> Items:
    """The items with their keys, worked out once in each worker."""
    return Items(ids, texts)


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, ...], tuple[str, ...]]]:
    """Ids and texts of the items, ITEM_BLOCK at a time at most on average."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield tuple(r["item_id"] for r in rows), tuple(r["text"] for r in rows)


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, edits, start and end of each benchmark item that a text
    holds with edits of at most a tenth of its bytes. Texts and items are
    lower-cased first; places count bytes of the lower-cased text.

    Whole texts are searched; documents without an item give no row. Keys are random, so
    an item with as many edits as allowed may be missed: hardly ever from 16 bytes on,
    and one in ten at 10 bytes. Items under SHORTEST bytes count where they stand as
    words of their own. Null and blank items are left out; null texts hold nothing.
    Repeated rows are each reported. Other columns are ignored.
    """
    found = None
    for block in item_blocks(benchmark):

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = indexed(*block)
            for batch, texts in text_chunks(batches):
                if rows := items.find(texts):
                    ids = batch.column("doc_id").to_pylist()
                    columns = zip(*((ids[t], items.ids[i], d, s, e) for t, i, s, e, d in rows))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits", "start", "end"])

        own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, item_id long, edits long, start long, end long")
        found = own if found is None else found.unionByName(own)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, as `find_items` finds them, unchanged.

    Null and empty texts stay, repeated rows are judged alike, and all columns are kept."""
    for block in item_blocks(benchmark):

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = indexed(*block)
            for batch, texts in text_chunks(batches):
                clean = np.ones(len(texts), bool)
                clean[[row[0] for row in items.find(texts)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
