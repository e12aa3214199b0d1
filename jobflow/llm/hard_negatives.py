"""Hard negatives for contrastive training: vectors of another label that an anchor
scores nearly as high as one of its own label.

Scores are exact inner products of whole numbers. Several vectors are packed into
one: their components are made non-negative and laid side by side in the bits of
one wide number, in fields so wide that no sum runs over. One multiplication for
each component of an anchor then serves all packed vectors, and the fields of the
result are their scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobflow.llm.top_k import matrix
from jobflow.session import new_workspace

#: Anchors that are answered in one pass over all vectors; theirs go to all tasks.
ANCHOR_BLOCK = 4096
#: Vectors that are scored against all anchors at once.
SCORE_ROWS = 1024
#: Bits that floating point multiplies exactly; wider numbers use Python's integers.
EXACT_BITS = 53

FOUND = "anchor_id long, slot int, vec_id long, score long"
NO_SCORE = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of each anchor with each row, all int64."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    bits = max(1, (a.shape[1] * int(a.max()) * int(r.max())).bit_length())
    fields, kind = (EXACT_BITS // bits, np.float64) if bits <= EXACT_BITS else (8, object)
    r = np.concatenate([r, np.zeros((-len(r) % fields, r.shape[1]), np.int64)]).astype(kind)
    wide = sum(r[f::fields] * kind(2 ** (bits * f)) if kind is np.float64 else r[f::fields] * 2 ** (bits * f) for f in range(fields))
    wide = a.astype(kind) @ wide.T
    wide = wide.astype(np.int64) if kind is np.float64 else wide
    out = np.empty((len(a), len(r)), np.int64 if kind is np.float64 else object)
    for f in range(fields):
        out[:, f::fields] = (wide >> (bits * f)) & ((1 << bits) - 1)
    # Take back what making the components non-negative has added.
    sums_a, sums_r = (x.astype(out.dtype).sum(1) for x in (a, rows - low_r))
    out = out[:, : len(rows)] + low_a * sums_r + (low_r * sums_a)[:, None] + low_a * low_r * a.shape[1]
    return out.astype(np.int64)


def first_of_each(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each query, ties to smaller ids."""
    order = np.lexsort((vec_id, -score, query))
    starts = np.flatnonzero(np.concatenate([[True], query[order][1:] != query[order][:-1]])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def scan(vectors: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> DataFrame:
    """For each anchor and slot, the k best vectors of each task that have the same
    label or another one, and whose score lies from low[slot] to high[slot]."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, least = [np.zeros(0, np.int64)] * 3, low.copy()
        for batch in batches:
            for at in range(0, batch.num_rows, SCORE_ROWS):
                some = batch.slice(at, SCORE_ROWS)
                vec_ids = some.column("vec_id").to_numpy()
                score = packed_products(anchors, matrix(some.column("vector"), anchors.shape[1]).astype(np.int64))
                fits = ((labels[:, None] == some.column("label").to_numpy()) == same) & (ids[:, None] != vec_ids)
                for slot in range(len(low)):
                    a, v = np.nonzero(fits & (score >= least[slot][:, None]) & (score <= high[slot][:, None]))
                    held = [np.concatenate(x) for x in zip(held, (slot * len(ids) + a, score[a, v], vec_ids[v]))]
                best = first_of_each(*held, k)
                held = [x[best] for x in held]
                # Once a slot has k vectors, the last of them is the score to beat.
                query, starts, counts = np.unique(held[0], return_index=True, return_counts=True)
                full = counts == k
                least.reshape(-1)[query[full]] = held[1][(starts + k - 1)[full]]
        if len(held[0]):
            columns = [ids[held[0] % len(ids)], (held[0] // len(ids)).astype(np.int32), held[2], held[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_block(vectors: DataFrame, rows: list, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    ids, labels = (np.array([r[c] for r in rows], np.int64) for c in ("vec_id", "label"))
    width = max(len(r["vector"]) for r in rows)
    anchors = matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.int64())), width).astype(np.int64)
    every = np.full((1, len(ids)), NO_SCORE.min), np.full((1, len(ids)), NO_SCORE.max)
    found = scan(vectors, ids, labels, anchors, *every, True, positives).collect()

    place = {i: at for at, i in enumerate(ids.tolist())}
    floor, cap = np.full((positives, len(ids)), NO_SCORE.max), np.full((positives, len(ids)), NO_SCORE.min)
    for r in found:
        floor[r["rank"] - 1, place[r["anchor_id"]]] = -(-low * r["score"] // 100)
        cap[r["rank"] - 1, place[r["anchor_id"]]] = high * r["score"] // 100
    near = scan(vectors, ids, labels, anchors, floor, cap, False, negatives)
    chosen = vectors.sparkSession.createDataFrame(
        [(r["anchor_id"], r["rank"] - 1, r["vec_id"], r["score"]) for r in found], "anchor_id long, slot int, positive_id long, positive_score long"
    )
    return near.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Components become floor(scale * x), and a score is the inner product with the
    anchor; equal scores go by smaller vec_id. An anchor's positives are its best other
    vectors of the same label. For each, the best vectors of other labels with `low` to
    `high` percent of its score are its negatives; there may be none.

    Rows without vec_id, label or vector, or with a null or non-finite component, take
    no part. Shorter vectors end in zeros. Rows that share a vec_id all take part, but
    one anchor is asked for, with the least of their labels and vectors, and they are
    not its positives. Scores must fit a long. Anchors are answered in blocks; each
    reads all vectors twice.
    """
    spark, folder = embeddings.sparkSession, new_workspace(embeddings.sparkSession, "hard-negatives")
    good = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & good).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )
    rows.write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    anchors = vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    for block in range(blocks):
        if asked := anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect():
            mine_block(vectors, asked, positives, negatives, low, high).write.mode("append").parquet(f"{folder}/negatives")
    if not blocks:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.parquet(f"{folder}/negatives")
