"""The states a job went through, from all records that crawls served.

A record is compared with the one served just before it for the same job. Both are
found by numbers within the job, given in a range-partitioned order, so a job that
was served very often is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.operators.crawl import crawl_pages
from jobflow.operators.ranking import row_number_within
from jobflow.schemas import RAW_RECORD, SOURCE_COLUMNS

STATE = SOURCE_COLUMNS[1:]


def served_states(fetches: DataFrame) -> DataFrame:
    """id, fetch_id, position and ``state`` of every accepted record with an id."""
    records = crawl_pages(fetches).where("id is not null").select("id", "fetch_id", "position", F.from_json("record", RAW_RECORD).alias("r"))
    fields = [F.col(f"r.{c}").try_cast("int").alias(c) if c == "total_contacts" else F.col(f"r.{c}").alias(c) for c in STATE]
    return records.select("id", "fetch_id", "position", F.struct(*fields).alias("state"))


def neighbour(df: DataFrame, number: str, step: int, columns: dict[str, str]) -> DataFrame:
    """Each row with ``columns`` (name: new name) of the row of the same id that
    comes ``step`` rows after it, null if there is none."""
    other = df.select("id", (F.col(number) - step).alias(number), *[F.col(c).alias(n) for c, n in columns.items()])
    return df.join(other, ["id", number], "left")


def job_state_history(fetches: DataFrame) -> DataFrame:
    """One row per id and state, in the order served: version from 1, the seven
    other source fields as served, and the time from which and to which it was the
    latest (null: it still is). A state that returns is a new version."""
    numbered = row_number_within(served_states(fetches), ["id"], [F.col("fetch_id"), F.col("position")], name="n")
    pairs = neighbour(numbered.withColumn("known", F.lit(True)), "n", -1, {"state": "before", "known": "follows"})
    starts = pairs.where(F.col("follows").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    times = fetches.groupBy("fetch_id").agg(F.min("fetched_at").alias("valid_from"))
    starts = starts.select("id", "n", "fetch_id", "state").join(times, "fetch_id")
    versions = row_number_within(starts, ["id"], [F.col("n")], name="version")
    dated = neighbour(versions, "version", 1, {"valid_from": "valid_to"})
    return dated.select("id", F.col("version").cast("int").alias("version"), *[F.col(f"state.{c}").alias(c) for c in STATE], "valid_from", "valid_to")
