"""Shared pieces of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobflow.session import new_workspace
from jobflow.sources.tables import TableStore, read_input

# The as-of time of the landed data set: the default load time of the
# refresh jobs, so repeated runs over the same files give the same rows.
# Pass ``now=None`` to use the wall clock instead.
AS_OF = "2026-05-01T00:10:00"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_input(spark, tables_dir, name)


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "gold_jobs")


def fresh_store(spark: SparkSession, job: str, root: str | None = None) -> TableStore:
    """The table store a job writes to: ``root`` if given, else a new folder
    under the session's shared checkpoint folder."""
    return TableStore(spark, root or new_workspace(spark, job))
