"""How long new jobs will take, from the jobs that have ended.

Durations are summarised by quantile sketches, which tasks build apart and merge. A
new job takes the summary of its workspace and size class; where too few jobs have
ended there, that of its size class, and else that of all jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.functions.jobs import size_category
from jobflow.session import shared_dir

ENDED = ("COMPLETED", "FAILED", "CANCELED")
#: Ended jobs that a summary needs to be used; only the one of all jobs needs fewer.
#: With 500, a share of 90 % is met within about 3 points, 19 times out of 20.
ENOUGH = 500
#: The sketch's error in rank is one part in so many.
ACCURACY = 10_000


def at_time(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def duration_summaries(source: DataFrame, before: str) -> DataFrame:
    """``level`` (0: workspace and size class, 1: size class, 2: all), its keys and the
    median and 90 % quantile of the minutes its ended jobs took."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / F.lit(60_000_000.0)
    ended = source.where(F.col("status").isin(*ENDED) & F.col("updated_at").isNotNull() & (F.col("created_at") < at_time(before)))
    ended = ended.select("id_workspace", size_category(F.col("total_contacts")).alias("size_class"), minutes.alias("minutes"))
    # The level is the number of keys that a set leaves out, as bits.
    sets = ended.groupingSets([["id_workspace", "size_class"], ["size_class"], []], "id_workspace", "size_class").agg(
        F.grouping_id().alias("bits"), F.count("*").alias("jobs"),
        F.percentile_approx("minutes", [0.5, 0.9], ACCURACY).alias("q"),
    )
    level = F.when(F.col("bits") == 0, 0).when(F.col("bits") == 2, 1).otherwise(2)
    found = sets.select(level.alias("level"), "id_workspace", "size_class", "jobs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    return found.where((F.col("level") == 2) | (F.col("jobs") >= ENOUGH))


def forecast_durations(source: DataFrame, since: str) -> DataFrame:
    """id, p50_minutes and p90_minutes of every job created at ``since`` or later,
    learned from the jobs created before. Only what is known when a job is submitted
    is used of the later ones. Without an ended job to learn from, this fails."""
    shared_dir(source.sparkSession)
    known = duration_summaries(source, since).checkpoint()
    if known.where((F.col("level") == 2) & (F.col("jobs") > 0)).isEmpty():
        raise ValueError(f"no job created before {since} has ended")
    jobs = source.where(F.col("created_at") >= at_time(since)).select("id", "id_workspace", size_category(F.col("total_contacts")).alias("size_class"))

    def summary(level: int, *keys: str) -> DataFrame:
        return known.where(F.col("level") == level).select(*keys, *[F.col(c).alias(f"{c}_{level}") for c in ("p50", "p90")])

    # One row, a row for each size class, and a row for each workspace with many jobs.
    jobs = jobs.join(summary(0, "id_workspace", "size_class"), ["id_workspace", "size_class"], "left").join(summary(1, "size_class"), "size_class", "left")
    jobs = jobs.crossJoin(F.broadcast(summary(2)))
    return jobs.select("id", *[F.coalesce(*[f"{c}_{level}" for level in range(3)]).alias(f"{c}_minutes") for c in ("p50", "p90")])
