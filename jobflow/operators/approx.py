"""Cheap approximate answers that hold at any table size.

All three are single-pass aggregates with mergeable partial states
(HyperLogLog++, the Greenwald-Khanna quantile summary, hash-aggregated
counts), so each partition is summarised locally and only the summaries are
shuffled; a hot workspace adds to one counter, it never gathers rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation for HyperLogLog++: 0.5% keeps a 2% error bound
# at four standard deviations.
DISTINCT_RSD = 0.005
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_workspaces(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.approx_count_distinct("id_workspace", rsd=DISTINCT_RSD).cast("double").alias("distinct_workspaces")
    )


def duration_percentiles(gold: DataFrame) -> DataFrame:
    q = F.percentile_approx("duracao_processamento_minutos", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = gold.groupBy("categoria_tamanho_job").agg(F.count(F.lit(1)).alias("jobs"), q.alias("_q"))
    return g.select(
        "categoria_tamanho_job", "jobs",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_workspaces(gold: DataFrame, share: float = 0.01) -> DataFrame:
    """Workspaces holding at least ``share`` of all jobs.

    Per-workspace counts come from a partial-then-final hash aggregate: each
    task keeps one counter per workspace it sees, so the shuffle carries at
    most (tasks x workspaces) small rows and the counts are exact.  The
    total is a one-row aggregate of the same scan, broadcast to the filter.
    """
    total = gold.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    per = (
        gold.where(F.col("id_workspace").isNotNull())
        .groupBy("id_workspace")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .withColumn("_k", F.lit(1))
    )
    return (
        per.join(F.broadcast(total), "_k")
        .where(F.col("jobs") >= F.col("_total") * F.lit(share))
        .select("id_workspace", F.col("jobs").cast("double").alias("jobs_estimate"))
    )
