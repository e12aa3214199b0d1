"""Carry findings about documents back to their texts.

A finding is a note: a document's id and some bytes. A task packs its notes into
one row for each range of documents, so their number does not grow with the
number of tasks that found something about a document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.llm.words import mix

#: Stands for a null doc_id: it counts as larger than every other id.
NO_ID = 2**63 - 1

NOTES = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("sizes", pa.binary()), ("bodies", pa.binary())])
NOTES_DDL = "part int, ids binary, sizes binary, bodies binary"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, by which a job is sized."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Only doc_id (long, null as NO_ID) and text."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text"))


def without_no_id(df: DataFrame) -> DataFrame:
    return df.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def pack_notes(ids: np.ndarray, bodies: list[bytes], parts: int) -> pa.RecordBatch:
    """Notes dealt to `parts` ranges of documents."""
    part = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    sizes = np.array([len(b) for b in bodies], np.uint32)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for p in range(parts):
        if (at := order[bounds[p] : bounds[p + 1]]).size:
            rows.append({"part": p, "ids": ids[at].tobytes(), "sizes": sizes[at].tobytes(), "bodies": b"".join([bodies[i] for i in at])})
    return pa.RecordBatch.from_pylist(rows, schema=NOTES)


def merge_notes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document, with its notes joined."""
    found = defaultdict(list)
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum(np.frombuffer(row["sizes"], np.uint32), dtype=np.int64).tolist()
            for doc_id, a, b in zip(np.frombuffer(row["ids"], np.int64).tolist(), [0, *ends], ends):
                found[doc_id].append(row["bodies"][a:b])
    ids = list(found)
    for at in range(0, len(ids), 10_000):
        some = ids[at : at + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([b"".join(found[i]) for i in some], pa.binary())], names=["doc_id", "notes"])


def with_notes(texts: DataFrame, packed: DataFrame, how: str = "left") -> DataFrame:
    """Each text with its joined notes, null if it has none. A document's notes
    are in proportion to its text."""
    parts = shuffle_partitions(texts.sparkSession)
    notes = packed.repartitionById(parts, "part").mapInArrow(merge_notes, "doc_id long, notes binary")
    return texts.join(notes.hint("shuffle_hash"), "doc_id", how)
