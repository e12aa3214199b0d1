"""Jobs over landed page fetches and control events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobflow.operators import crawl as C
from jobflow.operators import history as H
from jobflow.operators import runs as U
from jobflow.plans.common import table


def fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed page fetches under their declared schema."""
    return table(spark, tables_dir, "page_fetches")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control events under their declared schema."""
    return table(spark, tables_dir, "run_events")


def crawl_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records of every landed crawl (retries and stop rule applied)."""
    return C.crawl_pages(fetches(spark, tables_dir)).drop("meta_json")


def fetch_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, failures and the accepted try per run and page."""
    return C.fetch_attempt_summary(fetches(spark, tables_dir))


def crawl_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job ids served more than once within one crawl."""
    return C.crawl_repeats(fetches(spark, tables_dir))


def stale_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose last-arriving record is older than one seen earlier."""
    return C.stale_arrivals(fetches(spark, tables_dir))


def pages_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages a restart must fetch for crawls stopped by a failing page."""
    return C.pages_to_refetch(fetches(spark, tables_dir))


def ingestion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control events folded into one row per ingestion run."""
    return U.ingestion_runs(events(spark, tables_dir))


def refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control events folded into one row per refresh run, with its gold count."""
    return U.refresh_runs(events(spark, tables_dir))


def stuck_runs(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-05-01T01:00:00", threshold_minutes: float = 30.0
) -> DataFrame:
    """Runs started but never finished, open at least ``threshold_minutes``."""
    return U.stuck_runs(events(spark, tables_dir), as_of, threshold_minutes)


def run_outcomes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, outcomes and mean minutes per run kind and start date."""
    return U.run_outcomes_per_day(events(spark, tables_dir))


def crawl_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: announced pages, pages taken, records, ids, stop page."""
    return C.crawl_run_summary(fetches(spark, tables_dir))


def job_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each job was served in, and from when to when it held."""
    return H.job_state_history(fetches(spark, tables_dir))


def audit_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refresh run: the failed step, the minutes of both steps, and the
    change of the gold row count."""
    return U.audit_refresh_runs(events(spark, tables_dir))


def refresh_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of refresh runs without success, and how long gold went without."""
    return U.refresh_outages(events(spark, tables_dir))
