"""Remove long passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark finds
for each hash the smallest document that has it. The other documents' repeated
windows merge into maximal intervals, which are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobflow.llm.notes import keyed_texts, with_notes, without_no_id
from jobflow.llm.repeats import repeated_hashes
from jobflow.llm.words import covered, ranges, split_words, text_chunks, window_hashes


def text_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows that lie within one text, and their number by text.
    `first[i]:first[i + 1]` are the words of text i."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    return window_hashes(hashes, width)[ranges(first[:-1], counts)], counts


def cut_words(width: int):
    """Drop the words that the noted windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            notes = batch.column("notes").to_pylist()
            noted = np.flatnonzero([n is not None for n in notes])
            words = split_words([texts[i] for i in noted])
            hashes, counts = text_windows(words.hashes, words.first, width)
            ends = np.cumsum(counts)
            drop = {}
            for k, i in enumerate(noted):
                own = hashes[ends[k] - counts[k] : ends[k]]
                starts = np.flatnonzero(np.isin(own, np.frombuffer(notes[i], np.uint64)))
                drop[i] = covered(starts, width, int(words.first[k + 1] - words.first[k]))
            kept, n_words, n_removed = [], [], []
            for i, text in enumerate(texts):
                tokens = text.split()
                n_words.append(len(tokens))
                n_removed.append(int(drop[i].sum()) if i in drop else 0)
                kept.append(b" ".join(compress(tokens, ~drop[i]) if i in drop else tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and the text that is left, its words joined by
    one space.

    A word goes if it lies in a window of `width` words that also starts in a
    document with a smaller doc_id. Windows are judged on the input. A null text
    is empty; texts under `width` words stay whole. Rows that share a doc_id are
    kept apart and never remove each other's words; a null doc_id counts as
    larger than all others. Other columns are ignored. Windows count as equal if
    their 64-bit hashes are.
    """
    texts = keyed_texts(documents)

    def windows(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(chunk)
        return text_windows(words.hashes, words.first, width)

    notes = repeated_hashes(texts, windows, later=True)
    out = with_notes(texts, notes).mapInArrow(cut_words(width), "doc_id long, n_words long, n_removed long, text string")
    return without_no_id(out)
