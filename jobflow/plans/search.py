"""Job search jobs: one search from arguments, or every logged search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.operators import requests as R
from jobflow.operators import search as S
from jobflow.plans.common import fresh_store, gold, table
from jobflow.schemas import GOLD

# Workspace argument meaning "the workspace with the most jobs (ties: the
# smallest id), typed in upper case without hyphens", which exercises the
# id normalisation on real data.
BUSIEST = "busiest"


def _workspace_arg(g: DataFrame, workspace_id: str | None) -> str | None:
    if workspace_id != BUSIEST:
        return workspace_id
    top = (
        g.where(F.col("id_workspace").isNotNull())
        .groupBy("id_workspace")
        .count()
        .orderBy(F.col("count").desc(), F.col("id_workspace").asc())
        .first()
    )
    return None if top is None else top["id_workspace"].upper().replace("-", "")


def filter_created(
    spark: SparkSession, tables_dir: str, start: str | None = "2026-03-02T00:00:00-03:00", end: str | None = "2026-03-09"
) -> DataFrame:
    """Gold jobs created within both bounds (offsets dropped)."""
    return S.filter_created(gold(spark, tables_dir), start, end)


def filter_status(spark: SparkSession, tables_dir: str, status: str | None = "concluido") -> DataFrame:
    """Gold jobs whose status equals the upper-cased argument."""
    return S.filter_status(gold(spark, tables_dir), status)


def filter_workspace(spark: SparkSession, tables_dir: str, workspace_id: str | None = BUSIEST) -> DataFrame:
    """Gold jobs of one workspace, id typed in any UUID spelling."""
    g = gold(spark, tables_dir)
    return S.filter_workspace(g, _workspace_arg(g, workspace_id))


def search_jobs(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = "2026-03-01",
    end: str | None = "2026-03-31T23:59:59Z",
    status: str | None = "falhou",
    workspace_id: str | None = BUSIEST,
) -> DataFrame:
    """The AND of whichever search filters are given."""
    g = gold(spark, tables_dir)
    return S.search_jobs(g, start, end, status, _workspace_arg(g, workspace_id))


def page_results(
    spark: SparkSession,
    tables_dir: str,
    page: int = 2,
    size: int = 10,
    start: str | None = "2026-03-01",
    end: str | None = "2026-03-31T23:59:59Z",
    status: str | None = "falhou",
    workspace_id: str | None = BUSIEST,
) -> DataFrame:
    """One page of a search result in job-id order, with positions."""
    g = gold(spark, tables_dir)
    found = S.search_jobs(g, start, end, status, _workspace_arg(g, workspace_id))
    return S.page_results(found, page, size)


def serialize_jobs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write gold as JSON files (null fields written out, timestamps as ISO
    UTC text) and return what was written, read back."""
    from jobflow.operators.analytics import serialize_jobs as ser

    rows = ser(gold(spark, tables_dir))
    path = out or fresh_store(spark, "serialize_jobs").table_dir("jobs_json")
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    schema = ", ".join(
        f"{f.name} {'STRING' if f.name.startswith('data_') else f.dataType.simpleString().upper()}" for f in GOLD.fields
    )
    return spark.read.schema(schema).json(path)


def canonical_workspace_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical form (or not a UUID) of each logged search's workspace id."""
    return R.canonical_workspace_ids(table(spark, tables_dir, "search_requests"))


def relabel_search_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged search bounds parsed to wall-time timestamps, with validity."""
    return R.relabel_search_bounds(table(spark, tables_dir, "search_requests"))


def invalid_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged searches the service would reject, with the reason."""
    return R.invalid_search_requests(table(spark, tables_dir, "search_requests"))


def answer_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match count of every valid logged search."""
    return R.answer_search_requests(table(spark, tables_dir, "search_requests"), gold(spark, tables_dir))


def search_request_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requested result page of every valid logged search."""
    return R.search_request_pages(table(spark, tables_dir, "search_requests"), gold(spark, tables_dir))


def explain_empty_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every valid search without a match finds with one filter less."""
    return R.explain_empty_searches(table(spark, tables_dir, "search_requests"), gold(spark, tables_dir))
