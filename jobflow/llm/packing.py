"""Pack texts into token sequences of one length, similar texts side by side.

A text's hashed word vector is projected to a few dimensions, and its cell there
gets a key along a Hilbert curve. Spark range-sorts the texts by that key. Each
range is then cut into sequences one after another, so neighbours on the curve
share a sequence and only the last one of a range can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.llm.notes import shuffle_partitions
from jobflow.llm.words import look_up, ranges, split_words, text_chunks

#: Token that ends every text.
END_TOKEN = 1
#: Size of the word vectors, of the space that they are projected to, and bits of
#: a coordinate there.
VECTOR, DIMENSIONS, BITS = 64, 4, 8
#: Words whose tokens a worker remembers.
REMEMBERED = 2_000_000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of unsigned coordinates along a Hilbert curve.

    Each level of the cube is turned and mirrored as the curve runs through it;
    the loop undoes this from the top bit down, and Gray decoding does the rest.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        low = (one << np.uint64(level)) - one
        for axis in range(len(x)):
            high = (x[axis] >> np.uint64(level) & one).astype(bool)
            swap = np.where(high, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    key = np.zeros(x.shape[1], np.uint64)
    parity = np.zeros_like(key)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= x[axis] >> np.uint64(level) & one
            key = key << one | parity
    return key


def curve_keys(texts: list[bytes]) -> np.ndarray:
    """Hilbert key of each text; 0 for one without words."""
    words = split_words(texts, fold_case=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    sign = np.where(words.hashes >> np.uint64(63), 1.0, -1.0)
    vectors = np.bincount(text * VECTOR + (words.hashes % np.uint64(VECTOR)).astype(np.int64), sign, len(texts) * VECTOR).reshape(-1, VECTOR)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    places = vectors @ np.random.default_rng(3).normal(size=(VECTOR, DIMENSIONS))
    cells = ((np.tanh(places) + 1) / 2 * (2**BITS - 1)).astype(np.uint64)
    return np.where(np.diff(words.first) > 0, hilbert_keys(cells), np.uint64(0)).astype(np.int64)


class WordTokens:
    """Token ids of whole texts, from the ids of their words. The tokenizer drops
    white space and never joins words across it, so words stand for themselves."""

    shared: dict = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    @classmethod
    def of(cls, path: str) -> WordTokens:
        """One for each worker process, which many tasks use in turn."""
        if path not in cls.shared:
            cls.shared[path] = cls(path)
        return cls.shared[path]

    def clear(self) -> None:
        self.known, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
        length = np.array([len(i) for i in found], np.int64)
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.array([x for i in found for x in i], self.ids.dtype)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.start, self.length = (np.insert(a, at, b) for a, b in ((self.known, hashes), (self.start, start), (self.length, length)))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, END_TOKEN after each text, and the number of ids by text."""
        words = split_words(texts)  # special tokens depend on case
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.clear()
        new = np.flatnonzero(~look_up(self.known, distinct)[1])
        if len(new):
            self.learn(distinct[new], [words.word(i) for i in first[new]])
        at = np.searchsorted(self.known, distinct)[inverse]
        length = self.length[at]
        ends = np.concatenate([[0], np.cumsum(length)])[words.first]
        sizes = np.diff(ends) + 1
        out = np.full(int(sizes.sum()), END_TOKEN, np.uint32)
        own = np.ones(len(out), bool)
        own[np.cumsum(sizes) - 1] = False
        out[own] = self.ids[ranges(self.start[at], length)]
        return out, sizes


def cut_sequences(tokenizer: str, size: int):
    """Pieces of texts in sequences of `size` tokens. What is left at the end is
    cut into sequences whose lengths are powers of two, which need no padding."""

    def pieces(ids, docs, sequence, lengths) -> Iterator[tuple]:
        """Rows for tokens `ids` that fill sequences of these lengths."""
        ends = np.cumsum(lengths)
        starts = np.cumsum([d[2] for d in docs]) - [d[2] for d in docs]
        cuts = np.unique(np.concatenate([starts, ends - lengths]))
        doc = np.searchsorted(starts, cuts, "right") - 1
        place = np.searchsorted(ends, cuts, "right")
        for a, b, d, s in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ids)], doc.tolist(), place.tolist()):
            doc_id, before, _, total = docs[d]
            yield doc_id, before + a - int(starts[d]), b - a, total, sequence + s, a - int(ends[s] - lengths[s]), ids[a:b].tobytes()

    def batch_of(rows: Iterator[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = WordTokens.of(tokenizer), TaskContext.get().partitionId() << 40
        held, docs = np.zeros(0, np.uint32), []
        for batch, texts in text_chunks(batches):
            ids, sizes = encoder.encode(texts)
            held = np.concatenate([held, ids])
            docs += [(i, 0, n, n) for i, n in zip(batch.column("doc_id").to_pylist(), sizes.tolist())]
            full = len(held) // size
            if not full:
                continue
            rest, tail = len(held) - full * size, []
            while rest:
                doc_id, before, n, total = docs.pop()
                take = min(n, rest)
                tail.append((doc_id, before + n - take, take, total))
                if take < n:
                    docs.append((doc_id, before, n - take, total))
                rest -= take
            yield batch_of(pieces(held[: full * size], docs, sequence, np.full(full, size)))
            held, docs, sequence = held[full * size :], tail[::-1], sequence + full
        if len(held):
            lengths = [1 << k for k in reversed(range(size.bit_length())) if len(held) >> k & 1]
            yield batch_of(pieces(held, docs, sequence, np.array(lengths)))

    return run


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """One row for each piece of a text: doc_id, start, length, doc_tokens,
    sequence_id, offset and tokens (little-endian unsigned 32-bit ids).

    `tokenizer` is the path of a tokenizer file, of a kind that splits at white
    space and ignores the case of A-Z. Each text ends with END_TOKEN; a null text
    is only that. A sequence has `size` tokens, but for some at the end of each
    range whose lengths are smaller powers of two. Rows that share a doc_id, or
    have none, are packed each for itself. Other columns are ignored.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield batch.append_column("place", pa.array(curve_keys(texts)))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = rows.mapInArrow(place, "doc_id long, text string, place long")
    ordered = placed.repartitionByRange(shuffle_partitions(documents.sparkSession), "place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.mapInArrow(
        cut_sequences(tokenizer, size), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    )
