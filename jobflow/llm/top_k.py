"""Exact nearest neighbours by inner product with a uniform threshold.

The components are dealt to lists, and a vector's score is the sum of its partial
scores in them. First every list reports its best entries for each query, and the
full scores of these give a cutoff that the k-th best score surely reaches. A
vector at or above the cutoff must reach an equal share of it in some list, so
every list then reports all entries that do. Last, their scores are computed in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobflow.llm.words import ranges

#: Queries that are answered in one pass; their vectors go to all tasks.
QUERY_BLOCK = 4096
#: Lists that the components are dealt to.
LISTS = 2
#: Rows of a block that are scored against all queries at once.
SCORE_ROWS = 2048

ENTRIES = "query_id long, vec_id long, score long"


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Whole numbers as rows; shorter vectors end in zeros, longer ones are cut."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    column = ranges(np.zeros(len(sizes), np.int64), sizes)
    row, out = np.repeat(np.arange(len(sizes)), sizes), np.zeros((len(sizes), width))
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where that is exact."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1] < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def entries(query_ids: np.ndarray, vec_ids: np.ndarray, score: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    q, v = np.nonzero(chosen & (query_ids[:, None] != vec_ids[None]))
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(vec_ids[v]), pa.array(score[q, v])], names=["query_id", "vec_id", "score"])


def scan(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, choose) -> DataFrame:
    """Entries of every list that `choose(partial scores)` keeps, by block."""
    width = queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SCORE_ROWS):
                some = batch.slice(at, SCORE_ROWS)
                ids, rows = some.column("vec_id").to_numpy(), matrix(some.column("vector"), width)
                for part in range(LISTS):
                    score = products(queries[:, part::LISTS], rows[:, part::LISTS])
                    yield entries(query_ids, ids, score, choose(score))

    return vectors.mapInArrow(run, ENTRIES)


def resolve(vectors: DataFrame, found: DataFrame, query_ids: np.ndarray, queries: np.ndarray) -> DataFrame:
    """Full scores of (query_id, vec_id) pairs."""
    order = np.argsort(query_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = order[np.searchsorted(query_ids[order], batch.column("query_id").to_numpy())]
            rows = matrix(batch.column("vector"), queries.shape[1])
            exact = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1] < 2**53
            kind = np.float64 if exact else np.int64
            score = np.einsum("ij,ij->i", queries[at].astype(kind), rows.astype(kind)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("vec_id"), pa.array(score)], names=["query_id", "vec_id", "score"])

    pairs = found.select("query_id", "vec_id").distinct()
    return pairs.join(vectors, "vec_id").select("query_id", "vec_id", "vector").mapInArrow(run, ENTRIES)


def best(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    def highest(score: np.ndarray) -> np.ndarray:
        if score.shape[1] <= k + 1:
            return np.ones(score.shape, bool)
        chosen = np.zeros(score.shape, bool)
        np.put_along_axis(chosen, np.argpartition(-score, k, axis=1)[:, : k + 1], True, axis=1)
        return chosen

    first = resolve(vectors, scan(vectors, query_ids, queries, highest), query_ids, queries)
    reached = best(first, k).where(F.col("rank") == k).select("query_id", "score").collect()
    cutoff = np.full(len(query_ids), -np.inf)
    at = {int(q): i for i, q in enumerate(query_ids)}
    for r in reached:
        cutoff[at[r["query_id"]]] = r["score"] / LISTS
    return best(resolve(vectors, scan(vectors, query_ids, queries, lambda score: score >= cutoff[:, None]), query_ids, queries), k)


def nearest_by_product(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors.

    Components become floor(scale * x). Candidates are all rows but the query's
    own; with fewer than k, all are returned. Rows whose vec_id or vector is null,
    or whose vector holds a null or non-finite value, take no part, and of rows
    that share a vec_id one does. Other columns are ignored. Queries are answered
    in blocks of QUERY_BLOCK; each reads all vectors.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    good = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    ).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = vectors.where(is_query)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if rows:
            width = max(len(r["vector"]) for r in rows)
            found.append(search(vectors, np.array([r["vec_id"] for r in rows]), matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), width), k))
    if not found:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, found).select("query_id", "rank", "vec_id", "score")
