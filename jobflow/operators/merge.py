"""Keyed merges and guarded appends.

A merge is a full outer join on the key: one shuffle of each side, after
which matched rows are replaced, new ones inserted and the rest kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.schemas import SOURCE_COLUMNS


def merge_by_key(target: DataFrame, updates: DataFrame, key: str, preserve: tuple[str, ...] = ()) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``key``.  Columns in
    ``preserve`` keep the target's value for matched keys (for example the
    first-seen time); updates must not repeat a key."""
    cols = target.columns
    t = target.select([F.col(c).alias(f"_t_{c}") for c in cols]).withColumn("_t", F.lit(True))
    u = updates.select([F.col(c).alias(f"_u_{c}") for c in cols]).withColumn("_u", F.lit(True))
    j = t.join(u, F.col(f"_t_{key}") == F.col(f"_u_{key}"), "full_outer")
    matched = F.col("_u").isNotNull()
    out = []
    for c in cols:
        tc, uc = F.col(f"_t_{c}"), F.col(f"_u_{c}")
        if c in preserve:
            v = F.when(F.col("_t").isNotNull() & matched, tc).otherwise(uc)
            v = F.when(matched, v).otherwise(tc)
        else:
            v = F.when(matched, uc).otherwise(tc)
        out.append(v.alias(c))
    return j.select(out)


def merge_few_by_key(target: DataFrame, updates: DataFrame, key: str, preserve: tuple[str, ...] = ()) -> DataFrame:
    """``merge_by_key`` for an update set much smaller than the target (a
    micro-batch): target rows are kept with an anti join and the preserved
    columns fetched with a semi join, both keyed by the update ids, which
    adaptive execution broadcasts when they are small, so the target is
    scanned but not shuffled.  Same result as ``merge_by_key``."""
    ids = updates.select(key).distinct()
    kept = target.join(ids, key, "left_anti")
    if preserve:
        old = target.join(ids, key, "left_semi").select(key, *[F.col(c).alias(f"_old_{c}") for c in preserve], F.lit(True).alias("_known"))
        upd = updates.join(old, key, "left")
        upd = upd.select(
            *[F.when(F.col("_known"), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) if c in preserve else F.col(c) for c in target.columns]
        )
    else:
        upd = updates.select(*target.columns)
    return kept.unionByName(upd)


def replace_by_key(target: DataFrame, updates: DataFrame, target_key: str, update_key: str | None = None) -> DataFrame:
    """Target rows whose key is not in ``updates``, plus all of ``updates``
    (same columns): an anti join and a union, no per-column merge."""
    uk = update_key or target_key
    keys = updates.select(F.col(uk).alias(target_key))
    return target.join(keys, target_key, "left_anti").unionByName(updates)


def batch_checks(inserts: DataFrame, source: DataFrame) -> DataFrame:
    """Per insert batch: row count and the reason found without looking at
    other batches (null id, repeated id, id already in the source)."""
    per_id = inserts.groupBy("insert_batch", "id").agg(F.count(F.lit(1)).alias("n"))
    # Probe the (large) source with the (small) set of inserted ids: a semi
    # join whose small side adaptive execution can broadcast, so the source
    # id column is scanned without being shuffled.
    offered = inserts.where(F.col("id").isNotNull()).select("id").distinct()
    known = source.select("id").join(offered, "id", "left_semi").distinct().withColumn("_in_src", F.lit(True))
    flagged = per_id.join(known, "id", "left")
    return flagged.groupBy("insert_batch").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.max(F.col("id").isNull()).alias("has_null"),
        F.max(F.col("id").isNotNull() & (F.col("n") > 1)).alias("has_repeat"),
        F.max(F.coalesce(F.col("_in_src"), F.lit(False))).alias("in_source"),
    )


def batch_conflicts(inserts: DataFrame) -> DataFrame:
    """Distinct pairs (earlier batch, later batch) that share an id.  The
    result is bounded by the square of the batch count, not by rows."""
    ids = inserts.where(F.col("id").isNotNull()).select("insert_batch", "id").distinct()
    a, b = ids.alias("a"), ids.alias("b")
    return (
        a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.insert_batch") < F.col("b.insert_batch")))
        .select(F.col("a.insert_batch").alias("earlier"), F.col("b.insert_batch").alias("later"))
        .distinct()
    )


def insert_batch_verdicts(inserts: DataFrame, source: DataFrame) -> DataFrame:
    """Accepted, or rejected with a reason, for every batch in ascending
    order.  Only batch-level facts (one row per batch, one per conflicting
    pair of batches) reach the driver, which walks the batches in order to
    apply "an id of an earlier accepted batch" rejections."""
    spark = inserts.sparkSession
    checks = batch_checks(inserts, source).collect()
    conflicts: dict[int, set[int]] = {}
    for r in batch_conflicts(inserts).collect():
        conflicts.setdefault(r["later"], set()).add(r["earlier"])
    accepted: set[int] = set()
    rows = []
    for r in sorted(checks, key=lambda r: r["insert_batch"]):
        b = r["insert_batch"]
        if r["has_null"]:
            reason = "null_id"
        elif r["has_repeat"]:
            reason = "repeated_id"
        elif r["in_source"] or conflicts.get(b, set()) & accepted:
            reason = "existing_id"
        else:
            reason = None
            accepted.add(b)
        rows.append((b, r["row_count"], reason is None, reason))
    return spark.createDataFrame(rows, "insert_batch BIGINT, row_count BIGINT, accepted BOOLEAN, reason STRING")


def accepted_jobs(inserts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every row of every accepted batch (eight columns)."""
    # One row per batch: a tiny table, broadcast to filter the inserts.
    ok = F.broadcast(verdicts.where("accepted").select("insert_batch"))
    return inserts.join(ok, "insert_batch", "left_semi").select(*SOURCE_COLUMNS)


def append_jobs(source: DataFrame, inserts: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """The source plus every row of every accepted batch (eight columns)."""
    v = verdicts if verdicts is not None else insert_batch_verdicts(inserts, source)
    return source.select(*SOURCE_COLUMNS).unionByName(accepted_jobs(inserts, v))
