"""Find values that several documents hold, without gathering them in one place.

Every document yields 64-bit hashes of some of its parts. They are dealt to
tasks by value, and the documents that hold a repeated one get it back as a note.

Hashes travel as packed arrays: one row for each block of documents and range of
hashes. A block settles its own repeats and sends one copy of a value on, so a
part that a third of the corpus shares arrives once from each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobflow.llm.notes import NOTES_DDL, pack_notes, shuffle_partitions
from jobflow.llm.words import text_chunks

#: Hashes that a task gathers before it sends them on.
BLOCK_HASHES = 3_000_000

PACKED = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where a run of equal neighbours begins."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def judge(hashes: np.ndarray, ids: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which (hash, id) pairs repeat, and one pair of each hash to send on.

    With `later`, a pair repeats if a smaller id has the hash, and the pair to
    send on has the smallest; otherwise all pairs of a hash held twice repeat.
    """
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    sizes = np.diff(np.append(starts, len(order)))
    repeats, chosen = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    if later:
        least = np.repeat(np.minimum.reduceat(ids[order], starts), sizes)
        repeats[order] = ids[order] > least
        group = np.repeat(np.arange(len(starts)), sizes)
        firsts = np.flatnonzero(~repeats[order])
        chosen[order[firsts[run_starts(group[firsts])]]] = True
    else:
        repeats[order] = np.repeat(sizes > 1, sizes)
        chosen[order[starts]] = True
    return repeats, chosen


def pack(part: int, settled: bool, ids: np.ndarray, hashes: np.ndarray) -> dict:
    """One row for (id, hash) pairs in which equal ids are neighbours."""
    starts = run_starts(ids)
    counts = np.diff(np.append(starts, len(ids))).astype(np.uint32)
    return {"part": part, "settled": settled, "ids": ids[starts].tobytes(), "counts": counts.tobytes(), "hashes": hashes.tobytes()}


def pack_block(ids: np.ndarray, hashes: np.ndarray, parts: int, later: bool, block: int) -> pa.RecordBatch:
    repeats, chosen = judge(hashes, ids, later)
    rows = []
    if repeats.any():
        rows.append(pack((int(ids[0]) + block) % parts, True, ids[repeats], hashes[repeats]))
    ids, hashes = ids[chosen], hashes[chosen]
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for p in range(parts):
        if (at := order[bounds[p] : bounds[p + 1]]).size:
            rows.append(pack(p, False, ids[at], hashes[at]))
    return pa.RecordBatch.from_pylist(rows, schema=PACKED)


def hash_notes(ids: np.ndarray, hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """A note for each document with all its hashes."""
    order = np.argsort(ids, kind="stable")
    ids, hashes = ids[order], hashes[order]
    starts = run_starts(ids)
    return pack_notes(ids[starts], [hashes[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(ids)))], parts)


def repeated_hashes(texts: DataFrame, hashes_of: Callable, later: bool) -> DataFrame:
    """Notes with the hashes that repeat, as packed uint64.

    `hashes_of(texts)` gives for a list of texts all hashes in order and their
    number by text. With `later`, only documents that do not have the smallest
    doc_id of a hash get it back.
    """
    parts = shuffle_partitions(texts.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block = [], 0, 0
        for batch, chunk in text_chunks(batches):
            hashes, counts = hashes_of(chunk)
            held.append((np.repeat(batch.column("doc_id").to_numpy(), counts), hashes))
            size += len(hashes)
            if size >= BLOCK_HASHES:
                yield pack_block(*map(np.concatenate, zip(*held)), parts, later, block)
                held, size, block = [], 0, block + 1
        if size:
            yield pack_block(*map(np.concatenate, zip(*held)), parts, later, block)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.repeat(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.uint32))
                hashes = np.frombuffer(row["hashes"], np.uint64)
                if row["settled"]:
                    yield hash_notes(ids, hashes, parts)
                else:
                    held.append((ids, hashes))
        if held:
            ids, hashes = map(np.concatenate, zip(*held))
            repeats, _ = judge(hashes, ids, later)
            yield hash_notes(ids[repeats], hashes[repeats], parts)

    packed = texts.mapInArrow(send, "part int, settled boolean, ids binary, counts binary, hashes binary")
    return packed.repartitionById(parts, "part").mapInArrow(answer, NOTES_DDL)
