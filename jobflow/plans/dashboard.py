"""Dashboard queries over the stored gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobflow.operators import analytics as A
from jobflow.operators import approx as X
from jobflow.plans.common import gold


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total jobs and jobs per size class over the stored gold table."""
    return A.overview(gold(spark, tables_dir))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success percentage and mean processing minutes over gold."""
    return A.overview_kpis(gold(spark, tables_dir))


def count_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of gold jobs."""
    return A.count_jobs(gold(spark, tables_dir))


def count_succeeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of gold jobs with status CONCLUIDO."""
    return A.count_succeeded(gold(spark, tables_dir))


def count_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per size class, four rows, zero for an absent class."""
    return A.count_by_size(gold(spark, tables_dir))


def count_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per processing status, null status its own row."""
    return A.count_by_status(gold(spark, tables_dir))


def jobs_per_workspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per (workspace id, workspace name) pair."""
    return A.jobs_per_workspace(gold(spark, tables_dir))


def rank_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workspace group ranked by jobs, ties by id then name."""
    return A.rank_workspaces(gold(spark, tables_dir))


def top_workspaces(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k workspace groups with the most jobs, in rank order."""
    return A.top_workspaces(gold(spark, tables_dir), k)


def jobs_created_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs, successes and reruns needed per creation date."""
    return A.jobs_created_per_day(gold(spark, tables_dir))


def kpis_per_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs, success rate and mean durations per size class."""
    return A.kpis_per_size_class(gold(spark, tables_dir))


def workspace_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs, successes, reruns, success rate and mean duration per workspace."""
    return A.workspace_kpis(gold(spark, tables_dir))


def workspace_size_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workspace, jobs in each size class."""
    return A.workspace_size_mix(gold(spark, tables_dir))


def workspace_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces recorded under two or more names."""
    return A.workspace_name_conflicts(gold(spark, tables_dir))


def reprocessing_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or cancelled jobs flagged for a rerun."""
    return A.reprocessing_queue(gold(spark, tables_dir))


def status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English display label of each job's status."""
    return A.status_labels(gold(spark, tables_dir))


def job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's job table with Yes/No flags and short dates."""
    return A.job_report(gold(spark, tables_dir))


def dashboard_snapshot(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Overview counts, rates and the top workspaces in one row."""
    return A.dashboard_snapshot(gold(spark, tables_dir), k)


def approx_distinct_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct workspaces (HyperLogLog++)."""
    return X.approx_distinct_workspaces(gold(spark, tables_dir))


def duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail durations per size class."""
    return X.duration_percentiles(gold(spark, tables_dir))


def approx_top_workspaces(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Workspaces holding at least ``share`` of all jobs."""
    return X.approx_top_workspaces(gold(spark, tables_dir), share)


def gold_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, how long after their source update jobs reached gold."""
    return A.gold_freshness(gold(spark, tables_dir))


def workspace_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and successes per workspace and creation date."""
    return A.workspace_daily_volume(gold(spark, tables_dir))
