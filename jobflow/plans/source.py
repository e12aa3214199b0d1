"""Jobs over the upstream job table: paging, appends, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobflow import schemas
from jobflow.operators import forecast, load
from jobflow.operators import merge as M
from jobflow.operators import paging as P
from jobflow.operators import quality as Q
from jobflow.plans.common import fresh_store, gold, table
from jobflow.sources import generator


def source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upstream job table under its declared schema."""
    return table(spark, tables_dir, "source_jobs")


def export_pages(spark: SparkSession, tables_dir: str, limit: int = 100, out: str | None = None) -> DataFrame:
    """The upstream table as page envelopes in id order; each page is also
    written as one JSON document (null fields written out) per line of text
    files under ``out`` (default: a new folder under the shared folder)."""
    pages = P.export_pages(source(spark, tables_dir), limit)
    path = out or fresh_store(spark, "export_pages").table_dir("pages")
    P.page_documents(pages).select("body").write.mode("errorifexists").text(path)
    return pages


def page_meta(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Meta of every page of the upstream table, one past the end included."""
    return P.page_meta(source(spark, tables_dir), limit)


def page_by_id(spark: SparkSession, tables_dir: str, page: int = 3, limit: int = 100) -> DataFrame:
    """One page of upstream jobs in id order."""
    return P.page_by_id(source(spark, tables_dir), page, limit)


def assign_pages(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Each upstream job's page and position in id order."""
    return P.assign_pages(source(spark, tables_dir).select("id"), limit).select("id", "page", "position")


def insert_batch_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected (with reason) for every insert batch, in order."""
    return M.insert_batch_verdicts(table(spark, tables_dir, "job_inserts"), source(spark, tables_dir))


def append_jobs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Judge every insert batch before writing, commit the verdicts (rejected
    batches with their reason) and the upstream table with the accepted
    batches appended as new versions, and return the new table."""
    store = fresh_store(spark, "append_jobs", root)
    src, ins = source(spark, tables_dir), table(spark, tables_dir, "job_inserts")
    verdicts = M.insert_batch_verdicts(ins, src)
    store.write("verdicts", verdicts)
    committed = store.read("verdicts", verdicts.schema)
    store.write("source", M.append_jobs(src, ins, committed), sort_within=["id"])
    return store.read("source", schemas.SOURCE)


def source_gold_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job ids found only in the upstream table or only in gold."""
    return Q.source_gold_gap(source(spark, tables_dir), gold(spark, tables_dir))


def forecast_durations(spark: SparkSession, tables_dir: str, since: str = "2026-04-01") -> DataFrame:
    """Expected minutes, and an upper bound, of every job created from ``since`` on."""
    return forecast.forecast_durations(source(spark, tables_dir), since)


def grow_source_jobs(spark: SparkSession, tables_dir: str, first_tick: str = "2026-05-01T00:10:00", root: str | None = None) -> DataFrame:
    """The upstream table after an hour of the demo timer."""
    store = fresh_store(spark, "grow_source_jobs", root)
    store.write(generator.SOURCE_TABLE, source(spark, tables_dir))
    return generator.grow_source_jobs(store, first_tick)


def job_load_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs started, ended and in progress at once, for each clock hour."""
    return load.job_load_per_hour(source(spark, tables_dir))
