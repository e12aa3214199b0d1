"""Score texts with a Kneser-Ney word model that is counted over a whole corpus.

Spark counts words and word pairs. Every range of them becomes a file of sorted
arrays in the session's shared folder. Workers map these files into memory, so
neither the driver nor one task holds the model. A word's number is its place in
the sorted vocabulary; a pair of words is the two numbers in one integer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.llm.notes import shuffle_partitions
from jobflow.llm.repeats import run_starts
from jobflow.llm.words import Words, mix, split_words, text_chunks
from jobflow.session import new_workspace

#: Tokens that a task gathers before it sends their counts on.
BLOCK_TOKENS = 3_000_000
#: Stands for the end of a text, and as context for its start.
END = np.uint64(0x656E64)

COUNTS_DDL = "part int, keys binary, counts binary"
COUNTS = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with END after each text, and the
    boundaries of the texts."""
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.uint64)
    own = np.ones(len(out), bool)
    own[first[1:] - 1] = False
    out[own] = words.hashes
    return out, first


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums (by column) of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, axis=0, dtype=np.int64) if len(starts) else counts


def deal(keys: np.ndarray, counts: np.ndarray, part: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part with its keys and counts."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in range(parts):
        if (at := order[bounds[p] : bounds[p + 1]]).size:
            rows.append({"part": p, "keys": keys[at].tobytes(), "counts": counts[at].astype(np.uint32).tobytes()})
    return pa.RecordBatch.from_pylist(rows, schema=COUNTS)


def share(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range of 64-bit keys that each belongs to."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def gathered(batches: Iterator[pa.RecordBatch], columns: int = 1) -> tuple[int, np.ndarray, np.ndarray] | None:
    """A part's number, and its keys with the sums of their counts."""
    part, keys, counts = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            part = row["part"]
            keys.append(np.frombuffer(row["keys"], np.uint64))
            counts.append(np.frombuffer(row["counts"], np.uint32).reshape(-1, columns))
            if len(keys) >= 16:
                keys, counts = ([x] for x in add_up(np.concatenate(keys), np.concatenate(counts)))
    return (part, *add_up(np.concatenate(keys), np.concatenate(counts))) if keys else None


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array so that a repeated task replaces it as a whole."""
    trial = f"{folder}/{name}.{os.getpid()}.tmp"
    with open(trial, "wb") as out:
        np.save(out, array)
    os.replace(trial, f"{folder}/{name}.npy")


def shared_folder(df: DataFrame) -> str:
    """A new folder that all workers can map files from."""
    path = new_workspace(df.sparkSession, "language-model")
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if not path.startswith("/"):
        raise ValueError(f"the model's files are mapped into memory, so spark.checkpoint.dir must be a mounted folder, not {path}")
    os.makedirs(path, exist_ok=True)
    return path


@dataclass
class Model:
    """Files of one model, opened where they are used."""

    folder: str
    parts: int
    #: First word number of each range of the vocabulary, and their total.
    first: np.ndarray
    total: int = 0
    pairs: int = 0
    discounts: tuple = (0.5, 1.0, 1.5)
    files: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"files": {}}

    def array(self, kind: str, part: int) -> np.ndarray | None:
        name = f"{self.folder}/{kind}-{part}.npy"
        if name not in self.files:
            self.files[name] = np.load(name, mmap_mode="r") if os.path.exists(name) else None
        return self.files[name]

    def find(self, kind: str, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Place of each key in its part's sorted array, or -1. Keys are distinct."""
        out = np.full(len(keys), -1, np.int64)
        order = np.lexsort((keys, part))
        bounds = np.searchsorted(part[order], np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            at, table = order[bounds[p] : bounds[p + 1]], self.array(kind, p)
            if table is not None:
                place = np.minimum(np.searchsorted(table, keys[at]), len(table) - 1)
                out[at] = np.where(table[place] == keys[at], place, -1)
        return out

    def values(self, kind: str, part: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rows of a part's value array; zeros where the place is -1."""
        out = np.zeros((len(place), width))
        known = np.flatnonzero(place >= 0)
        order = known[np.argsort(part[known], kind="stable")]
        bounds = np.searchsorted(part[order], np.arange(self.parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[p] : bounds[p + 1]]
            out[at] = self.array(kind, p)[place[at]].reshape(len(at), width)
        return out

    def numbers(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word number of each distinct hash (-1: not learned), part and place."""
        part = share(distinct, self.parts)
        place = self.find("words", distinct, part)
        return np.where(place >= 0, self.first[part] + place, -1), part, place

    def word_part(self, number: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, number, "right") - 1

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """By text: tokens, known tokens, log10 probability by words alone with
        one added to every count, and by the model."""
        hashes, first = tokens(split_words(texts, fold_case=True))
        distinct, inverse = np.unique(np.append(hashes, END), return_inverse=True)
        number, part, place = self.numbers(distinct)
        count = self.values("word_counts", part, place, 1)[:, 0]
        # Columns: pairs that begin with the word seen once, twice, more; words before it.
        kinds = self.values("word_kinds", part, place, 4)
        word, before = inverse[:-1], np.concatenate([inverse[-1:], inverse[:-2]])
        before[first[:-1]] = inverse[-1]

        vocabulary = int(self.first[-1])
        base = np.log10((count + 1) / (self.total + 1.0 * (vocabulary + 1)))
        lower_cut = 0.75
        seen = kinds[:, 3]
        lower = (np.maximum(seen - lower_cut, 0) + lower_cut * vocabulary / (vocabulary + 1)) / max(self.pairs, 1) if self.pairs else np.full(len(seen), 1 / (vocabulary + 1))
        weight = np.where(count > 0, kinds[:, :3] @ np.array(self.discounts) / np.maximum(count, 1), 1.0)

        pair = (number[before].astype(np.uint64) << np.uint64(32)) | number[word].astype(np.uint64)
        pair[(number[before] < 0) | (number[word] < 0)] = ~np.uint64(0)
        pairs, where = np.unique(pair, return_inverse=True)
        owner = share(mix(pairs), self.parts)
        times = self.values("pair_counts", owner, self.find("pairs", pairs, owner), 1)[:, 0][where]
        cut = np.concatenate([[0.0], self.discounts])[np.minimum(times, 3).astype(int)]
        chance = (times - cut) / np.maximum(count[before], 1) + weight[before] * lower[word]

        text = np.repeat(np.arange(len(texts)), np.diff(first))
        add = lambda x: np.bincount(text, x, len(texts))
        return np.diff(first), add(count[word] > 0).astype(np.int64), add(base[word]), add(np.log10(chance))


def count_blocks(texts: DataFrame, counted) -> DataFrame:
    """Distinct keys with their counts, `counted(hashes, first)` of each chunk,
    added up by block and dealt by `counted.part`."""
    keys_of, part_of, parts = counted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def send():
            keys = np.sort(np.concatenate(held))
            starts = run_starts(keys)
            counts = np.diff(np.append(starts, len(keys))).astype(np.uint32)
            return deal(keys[starts], counts, part_of(keys[starts]), parts)

        for _, chunk in text_chunks(batches):
            held.append(keys_of(*tokens(split_words(chunk, fold_case=True))))
            size += len(held[-1])
            if size >= BLOCK_TOKENS:
                yield send()
                held, size = [], 0
        if size:
            yield send()

    return texts.select("text").mapInArrow(run, COUNTS_DDL)


def train(texts: DataFrame) -> Model:
    """Count the texts and write the model's files.

    A pair's context is the word before it, or END at the start of a text. The
    driver gets sums by part only.
    """
    parts = shuffle_partitions(texts.sparkSession)
    folder = shared_folder(texts)

    def save_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := gathered(batches):
            part, keys, counts = found
            save(folder, f"words-{part}", keys)
            save(folder, f"word_counts-{part}", counts[:, 0])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "words": [len(keys)], "total": [int(counts.sum(dtype=np.int64))]})

    words = count_blocks(texts, (lambda hashes, _: hashes, lambda keys: share(keys, parts), parts))
    sizes = words.repartitionById(parts, "part").mapInArrow(save_words, "part int, words long, total long").collect()
    count = np.zeros(parts, np.int64)
    for r in sizes:
        count[r["part"]] = r["words"]
    model = Model(folder, parts, np.concatenate([[0], np.cumsum(count)]), sum(r["total"] for r in sizes))

    def pair_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(np.append(hashes, END), return_inverse=True)
        number = model.numbers(distinct)[0].astype(np.uint64)[inverse]
        before = np.concatenate([number[-1:], number[:-2]])
        before[first[:-1]] = number[-1]
        return (before << np.uint64(32)) | number[:-1]

    def save_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Saves the pairs, and sends on by word how many it begins, by count,
        and ends."""
        if not (found := gathered(batches)):
            return
        part, keys, counts = found
        counts = counts[:, 0]
        save(folder, f"pairs-{part}", keys)
        save(folder, f"pair_counts-{part}", np.minimum(counts, 2**32 - 1).astype(np.uint32))
        left, right = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        kinds = np.zeros((len(keys), 4), np.uint32)
        kinds[np.arange(len(keys)), np.minimum(counts, 3) - 1] = 1
        starts = run_starts(left)
        begun = np.add.reduceat(kinds, starts, axis=0)
        ended, times = np.unique(right, return_counts=True)
        ends = np.zeros((len(ended), 4), np.uint32)
        ends[:, 3] = times
        words, kinds = add_up(np.concatenate([left[starts], ended]), np.concatenate([begun, ends]))
        yield deal(words, kinds, model.word_part(words.astype(np.int64)), parts)
        totals = np.array([(counts == k).sum() for k in (1, 2, 3, 4)] + [len(counts)], np.uint64)
        yield pa.RecordBatch.from_pylist([{"part": -1 - part, "keys": totals.tobytes(), "counts": b""}], schema=COUNTS)

    def save_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []

        def words() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = np.asarray(batch.column("part")) >= 0
                totals.extend(np.frombuffer(x.as_py(), np.uint64) for x in batch.column("keys").filter(pa.array(~own)))
                yield batch.filter(pa.array(own))

        if found := gathered(words(), 4):
            part, keys, kinds = found
            out = np.zeros((int(count[part]), 4), np.int64)
            out[keys.astype(np.int64) - model.first[part]] = kinds
            save(folder, f"word_kinds-{part}", out)
        if totals:
            yield pa.RecordBatch.from_pydict({"totals": pa.array([np.sum(totals, axis=0, dtype=np.uint64).tolist()], pa.list_(pa.int64()))})

    pairs = count_blocks(texts, (pair_keys, lambda keys: share(mix(keys), parts), parts))
    kinds = pairs.repartitionById(parts, "part").mapInArrow(save_pairs, COUNTS_DDL)
    to = F.when(F.col("part") < 0, -1 - F.col("part")).otherwise(F.col("part"))
    rows = kinds.withColumn("to", to).repartitionById(parts, "to").drop("to").mapInArrow(save_kinds, "totals array<long>").collect()
    if rows:
        *n, model.pairs = (sum(r["totals"][k] for r in rows) for k in range(5))
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            model.discounts = tuple(float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k, 0.95 * k)) for k in (1, 2, 3))
    return model


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for
    every row; the scores are log10 probabilities of the whole text.

    The model learns from all rows that are not held out. Texts are split at
    ASCII white space, with A-Z lower-cased, and an end token follows each; a
    null text is empty. `base_score` uses single words with one added to each
    count, `score` the interpolated Kneser-Ney model. Repeated and null ids do no
    harm; with nothing to learn from, every word is equally unlikely.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(rows.where("not held_out"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            n, known, base, score = model.score(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(n), pa.array(known), pa.array(np.full(len(n), model.total)), pa.array(base), pa.array(score)],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return rows.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
