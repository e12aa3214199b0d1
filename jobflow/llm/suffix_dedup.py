"""Remove every byte string of a given length that occurs more than once.

A string's smallest gram hash (its seed) is the same wherever the string occurs,
so only stretches around repeated seeds can hold repeats. Spark finds those
seeds, and each repeated seed's stretches meet in one task. There, a suffix sort
puts equal strings side by side. Copies of a whole stretch count as one text, and
those in one block of documents are settled there, so large groups of copies need
little sorting.

A seed in a common passage can have more distinct stretches than one task can
sort. The strings of such a seed are dealt to all tasks by their own hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.llm.notes import NOTES_DDL, keyed_texts, pack_notes, shuffle_partitions, with_notes, without_no_id
from jobflow.llm.repeats import repeated_hashes, run_starts
from jobflow.llm.suffixes import Suffixes
from jobflow.llm.words import BYTE_VALUES, mix, powers, prefix_sums, ranges, slice_hashes, text_chunks
from jobflow.session import new_workspace

#: Bytes of stretches that a task gathers before it sends them on.
BLOCK_BYTES = 24_000_000
#: Bytes of stretches after which a suffix sort takes no further seed.
SORT_BYTES = 2_000_000
#: Bytes of one seed's stretches that may meet in one suffix sort.
SEED_BYTES = 8_000_000
#: A second value for each byte, for a second hash of a string.
OTHER_VALUES = mix(BYTE_VALUES) | np.uint64(1)

#: Rows without a text hold runs that are known to repeat.
STRETCHES = pa.schema([("part", pa.int32()), ("seed", pa.int64()), ("text", pa.binary()), ("places", pa.binary())])
#: Where a stretch lies: document, hash of its whole text, first byte.
PLACE = np.dtype([("doc_id", np.int64), ("tag", np.uint64), ("start", np.int64)])
#: Neighbouring strings of a document that all repeat.
RUN = np.dtype([*PLACE.descr, ("end", np.int64)])


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every run of `width` neighbours."""
    have = 1
    while have * 2 <= width:
        values = best(values[:-have], values[have:])
        have *= 2
    return best(values[: len(values) - (width - have)], values[width - have :]) if have < width else values


class Grams:
    """Seeds of all strings of `length` bytes in some texts."""

    def __init__(self, texts: list[bytes], length: int):
        gram = max(1, length // 5)
        span = length - gram + 1
        sizes = np.array([len(t) for t in texts], np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.raw = np.frombuffer(b"".join([x for t in texts for x in (t, b"\0")]), np.uint8)
        self.counts = np.maximum(sizes - length + 1, 0)
        self.sums = prefix_sums(BYTE_VALUES[self.raw])
        n = len(self.raw) - gram + 1
        if n < span:
            self.grams = self.seeds = np.zeros(0, np.uint64)
            return
        self.grams = mix((self.sums[gram:] - self.sums[:n]) * powers(n, inverse=True))
        self.span = span
        self.seeds = sliding(self.grams, span, np.minimum)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the grams that are the seed of a string, and their number by text."""
        if not self.counts.any():
            return np.zeros(0, np.uint64), np.zeros(len(self.counts), np.int64)
        edge = np.zeros(self.span - 1, np.uint64)
        seeds = np.zeros(len(self.seeds), np.uint64)
        inside = ranges(self.first[:-1], self.counts)
        seeds[inside] = self.seeds[inside]
        highest = sliding(np.concatenate([edge, seeds, edge]), self.span, np.maximum)
        at = np.flatnonzero(highest == self.grams)
        return self.grams[at], np.diff(np.searchsorted(at, self.first))


def join_runs(runs: np.ndarray) -> np.ndarray:
    """The runs with those that touch made one."""
    runs = runs[np.lexsort((runs["start"], runs["tag"], runs["doc_id"]))]
    touch = (runs[["doc_id", "tag"]][1:] == runs[["doc_id", "tag"]][:-1]) & (runs["start"][1:] <= runs["end"][:-1])
    first = np.flatnonzero(np.concatenate([[True], ~touch]))
    out = runs[first]
    out["end"] = runs["end"][np.append(first[1:], len(runs)) - 1]
    return out


def stretches(length: int, parts: int):
    """Around each repeated seed, the text of all strings that have it. Texts that a
    block holds twice are settled: they go on without their places."""

    def send(held: dict) -> pa.RecordBatch:
        rows, settled = [], []
        for (seed, text), places in held.items():
            if len(places) > 1:
                settled += [(*place, place[2] + len(text) - length + 1) for place in places]
                places = []
            rows.append({"part": (seed & 0xFFFFFFFF) * parts >> 32, "seed": seed, "text": text, "places": np.array(places, PLACE).tobytes()})
        if settled:
            runs = join_runs(np.array(settled, RUN))
            rows.append({"part": (int(runs["tag"][0]) >> 32) * parts >> 32, "seed": None, "text": None, "places": runs.tobytes()})
        return pa.RecordBatch.from_arrays(
            [pa.array([r[f.name] for r in rows], f.type) for f in STRETCHES], schema=STRETCHES
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch, texts in text_chunks(batches):
            notes, grams = batch.column("notes").to_pylist(), Grams(texts, length)
            tags = slice_hashes(grams.sums, grams.first[:-1], grams.first[1:])
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                seeds = grams.seeds[grams.first[i] : grams.first[i] + grams.counts[i]]
                starts = run_starts(seeds)
                ends = np.append(starts[1:], len(seeds))
                chosen = np.isin(seeds[starts], np.frombuffer(notes[i], np.uint64))
                for seed, a, b in zip(seeds[starts[chosen]].view(np.int64).tolist(), starts[chosen].tolist(), ends[chosen].tolist()):
                    text = texts[i][a : b + length - 1]
                    places = held[seed, text]
                    size += 24 if places else 24 + len(text)
                    places.append((doc_id, tags[i], a))
            if size >= BLOCK_BYTES:
                yield send(held)
                held, size = defaultdict(list), 0
        if held:
            yield send(held)

    return run


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of `length` bytes occur twice in all."""
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    found = Suffixes(np.frombuffer(b"".join(texts), np.uint8), ranges(first, counts), length).repeated()
    return np.split(found, np.cumsum(counts)[:-1])


def true_runs(flags: np.ndarray) -> np.ndarray:
    """(start, end) of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2)


def note_runs(found: dict[tuple[int, int], list[np.ndarray]], parts: int) -> pa.RecordBatch:
    """Notes for each (document, tag): the number of 8-byte values that follow, the
    tag, and the ranges where repeats start."""
    bodies = []
    for (_, tag), runs in found.items():
        runs = np.concatenate(runs).astype(np.int64)
        bodies.append(np.array([runs.size + 1, tag], np.uint64).tobytes() + runs.tobytes())
    return pack_notes(np.array([k[0] for k in found], np.int64), bodies, parts)


def find_repeats(length: int, parts: int):
    """Notes of the repeats among the stretches of each seed, by a suffix sort."""

    def settle(groups: list[dict[bytes, list]]) -> Iterator[pa.RecordBatch]:
        texts = [t for g in groups for t in g]
        found = repeated_starts(texts, length)
        notes = defaultdict(list)
        for (text, places), flags in zip((x for g in groups for x in g.items()), found):
            # Each block sends a text once, so a text that came twice repeats as a whole.
            runs = np.array([[0, len(flags)]]) if len(places) > 1 else true_runs(flags)
            if len(runs):
                for doc_id, tag, start in np.concatenate(places).tolist():
                    notes[doc_id, tag].append(runs + start)
        yield note_runs(notes, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = defaultdict(lambda: defaultdict(list))
        for batch in batches:
            for seed, text, places in zip(*(batch.column(c).to_pylist() for c in ("seed", "text", "places"))):
                if text is None:
                    runs = np.frombuffer(places, RUN)
                    bodies = np.stack([np.full(len(runs), 3), runs["tag"].view(np.int64), runs["start"], runs["end"]], 1)
                    yield pack_notes(runs["doc_id"].copy(), [b.tobytes() for b in bodies], parts)
                else:
                    seeds[seed][text].append(np.frombuffer(places, PLACE))
        groups, size = [], 0
        for group in seeds.values():
            groups.append(group)
            size += sum(map(len, group))
            if size >= SORT_BYTES:
                yield from settle(groups)
                groups, size = [], 0
        if groups:
            yield from settle(groups)

    return run


def string_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each string of `length` bytes, and their number by text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(sizes - length + 1, 0)
    raw, at = np.frombuffer(b"".join(texts), np.uint8), ranges(np.cumsum(sizes) - sizes, counts)
    both = [mix(slice_hashes(prefix_sums(values[raw]), at, at + length)) for values in (BYTE_VALUES, OTHER_VALUES)]
    return np.stack(both, 1).ravel(), 2 * counts


def note_strings(length: int, parts: int):
    """Notes of the strings in each stretch of which both hashes repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            hashes, counts = string_hashes(texts, length)
            found = defaultdict(list)
            for own, notes, places in zip(np.split(hashes, np.cumsum(counts)[:-1]), batch.column("notes").to_pylist(), batch.column("places").to_pylist()):
                runs = true_runs(np.isin(own, np.frombuffer(notes, np.uint64)).reshape(-1, 2).all(1)) if places else ()
                if len(runs):
                    for doc_id, tag, start in np.frombuffer(places, PLACE).tolist():
                        found[doc_id, tag].append(runs + start)
            yield note_runs(found, parts)

    return run


def settle_stretches(packed: DataFrame, length: int) -> DataFrame:
    """Notes of all repeats among the stretches. They are stored first, to see which
    seeds have too many for one task."""
    spark = packed.sparkSession
    parts, path = shuffle_partitions(spark), f"{new_workspace(spark, 'suffix-dedup')}/stretches"
    packed.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.where("seed is not null").groupBy("seed").agg(F.sum(F.length("text")).alias("size"))
    crowded = sizes.where(F.col("size") > SEED_BYTES).select("seed").checkpoint()
    few = stored.drop("id")
    if crowded.isEmpty():
        return few.repartitionById(parts, "part").mapInArrow(find_repeats(length, parts), NOTES_DDL)
    few = few.join(F.broadcast(crowded), "seed", "left_anti").select(STRETCHES.names)
    many = stored.join(F.broadcast(crowded), "seed", "left_semi").select(F.col("id").alias("doc_id"), "text", "places")
    repeated = repeated_hashes(many.select("doc_id", "text"), lambda chunk: string_hashes(chunk, length), later=False)
    return few.repartitionById(parts, "part").mapInArrow(find_repeats(length, parts), NOTES_DDL).unionByName(
        with_notes(many, repeated, "inner").mapInArrow(note_strings(length, parts), NOTES_DDL)
    )


def own_runs(notes: bytes, tag: np.uint64) -> list[np.ndarray]:
    """The ranges noted for the text with this tag."""
    values, at, found = np.frombuffer(notes, np.int64), 0, []
    while at < len(values):
        end = at + 1 + int(values[at])
        if values[at + 1].view(np.uint64) == tag:
            found.append(values[at + 2 : end].reshape(-1, 2))
        at = end
    return found


def cut_bytes(length: int):
    """Drop the bytes that repeated strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            kept, removed, spans = [], [], []
            for text, notes in zip(texts, batch.column("notes").to_pylist()):
                runs = []
                if notes:
                    raw = np.frombuffer(text + b"\0", np.uint8)
                    tag = slice_hashes(prefix_sums(BYTE_VALUES[raw]), np.array([0]), np.array([len(raw)]))[0]
                    runs = own_runs(notes, tag)
                if runs:
                    change = np.zeros(len(text) + 1, np.int64)
                    runs = np.concatenate(runs)
                    np.add.at(change, runs[:, 0], 1)
                    np.add.at(change, runs[:, 1] + length - 1, -1)
                    gone = true_runs(np.cumsum(change[:-1]) > 0)
                    edges = [0, *gone.ravel().tolist(), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    spans.append(len(gone))
                else:
                    kept.append(text)
                    spans.append(0)
                removed.append(len(text) - len(kept[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and `kept`, the
    UTF-8 bytes that are left.

    A byte goes if a string of `length` bytes that covers it also starts anywhere
    else, in the same document or another; all copies go. Strings are judged on
    the input and lie within one document. A null text is empty. Rows that share
    a doc_id, or have none, count as documents of their own. Other columns are
    ignored. `kept` is binary as a cut may split a character.
    """
    texts = keyed_texts(documents)
    parts = shuffle_partitions(documents.sparkSession)
    seeds = repeated_hashes(texts, lambda chunk: Grams(chunk, length).places(), later=False)
    marked = with_notes(texts, seeds, "inner")
    packed = marked.mapInArrow(stretches(length, parts), "part int, seed long, text binary, places binary")
    notes = settle_stretches(packed, length)
    out = with_notes(texts, notes).mapInArrow(cut_bytes(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return without_no_id(out)
