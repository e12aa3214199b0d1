"""Distributed global row numbers.

``Window.orderBy(...)`` without a partition puts every row in one task.
Instead rows are range-partitioned on the sort key (Spark samples the key to
pick even boundaries), sorted inside each partition, and numbered there with
``monotonically_increasing_id`` (partition index in the upper bits, position
inside the partition in the lower bits).  The per-partition counts, one row
per partition, give each partition's starting offset; that small table is
broadcast back.  Work and memory per task stay bounded by partition size.

The numbered partitions are written to the shared folder before
counting: the count and the numbering must see the same partition
boundaries, and two plans over the same input would each sample their own.
That also cuts the lineage, so a lost executor re-reads files
instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobflow.session import stored


# Bytes per range partition to aim for: range partitions keep their count
# (AQE does not split them), so the count must follow the input size.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Partition count for a range-partitioned numbering: at least the
    session's shuffle partitions, more when the optimizer's size estimate
    of ``df`` says each would exceed the target size."""
    if partitions:
        return partitions
    base = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return base
    return max(base, -(-size // TARGET_PARTITION_BYTES))


def global_row_number(
    df: DataFrame,
    order: list[Column],
    name: str = "row_number",
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``; with
    ``total``, also a column of that name holding the row count (known from
    the per-partition counts, so no separate count is needed).

    The order must be total (unique keys) for the numbering to be
    deterministic.
    """
    n = _partitions(df, partitions)
    tagged = stored(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window over it is bounded.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_tot"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + local + F.lit(1))
    if total:
        out = out.withColumn(total, F.col("_tot"))
    return out.drop("_pid", "_mid", "_off", "_tot")


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.  ``orderBy().limit()``
    plans as TakeOrderedAndProject (a bounded heap per partition), so only
    k rows reach the final task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def row_number_within(
    df: DataFrame, keys: list[str], order: list[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys``
    group in ``order``, without putting a group in one task.

    Rows are range-partitioned on (keys, order), so a hot group spans many
    partitions.  Per (partition, group) a count and the first row's id give
    each piece's offset inside its group (a running sum over at most one row
    per partition per group), joined back on (partition, group), where a hot
    group is already split.  Null keys form groups of their own.
    """
    n = _partitions(df, partitions)
    full = [F.col(k).asc_nulls_first() for k in keys] + order
    tagged = stored(
        df.repartitionByRange(n, *full)
        .sortWithinPartitions(*full)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    pieces = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_pid", *keys, "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    o = offsets.select("_pid", "_m0", "_off", *[F.col(k).alias(f"_o_{k}") for k in keys])
    cond = [tagged["_pid"] == o["_pid"]] + [tagged[k].eqNullSafe(o[f"_o_{k}"]) for k in keys]
    return (
        tagged.join(o, cond)
        .withColumn(name, F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1))
        .drop("_mid", "_m0", "_off", *[f"_o_{k}" for k in keys])
        .drop(tagged["_pid"])
        .drop(o["_pid"])
    )
