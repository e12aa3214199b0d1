"""Catching up after an outage: every landed crawl as a refresh of its own.

All crawls are applied at once.  A job changes with a crawl that serves a later record
of it than all crawls before, so the versions that bronze and gold go through follow
from one pass over the records, sorted by job and crawl, however many crawls there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobflow import schemas
from jobflow.operators.crawl import crawl_records
from jobflow.operators.gold import to_gold
from jobflow.operators.merge import merge_by_key
from jobflow.operators.quality import DRIFT_COLUMNS, changed_columns
from jobflow.plans import refresh as RF
from jobflow.plans.common import AS_OF, fresh_store, table
from jobflow.plans.runlog import RunLog
from jobflow.schemas import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS
from jobflow.session import new_execution_id, new_workspace, run_clock
from jobflow.sources.tables import TableStore

REPORT = "execution_id STRING, version INT, gold_rows BIGINT, added BIGINT, changed BIGINT"


def bronze_changes(fetches: DataFrame, versions: DataFrame, now: str) -> DataFrame:
    """The bronze rows that each crawl brings, with its ``version`` (from ``versions``,
    by execution_id) and whether the row is the job's ``last``."""
    records = crawl_records(fetches).where("id is not null").join(F.broadcast(versions), "execution_id")
    # Dealt by id once: the maxima by version and the windows need no other shuffle.
    latest = records.repartition("id").groupBy("id", "version").agg(
        F.max(F.struct("fetch_id", "position", "execution_id", "page", "record", "meta_json")).alias("r")
    )
    arrival = F.struct("r.fetch_id", "r.position")
    job = Window.partitionBy("id").orderBy("version")
    seen = latest.select(
        "id", "version", "r", arrival.alias("arrival"),
        F.max(arrival).over(job.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max(arrival).over(job.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("newest"),
    )
    later = seen.where(F.col("before").isNull() | (F.col("arrival") > F.col("before")))
    return RF.bronze_rows(later.select("id", "version", "r.*", (F.col("arrival") == F.col("newest")).alias("last")), now, keep=("version", "last"))


def gold_versions(bronze: DataFrame, changes: DataFrame, gold: DataFrame, now: str) -> DataFrame:
    """Every gold row that is current in some version, with that ``version`` (0: as
    stored), whether the job is ``added`` or ``changed`` by it, and whether it is the
    job's ``last`` row.  The first refresh types all of stored bronze."""
    stored = bronze.join(changes.where("version = 1").select("id"), "id", "left_anti").select("id", "payload_json", F.lit(1).alias("version"))
    typed = to_gold(stored.unionByName(changes.select(stored.columns)), now, strict=True, keep=("version",))
    rows = typed.unionByName(gold.withColumn("version", F.lit(0)))
    job = Window.partitionBy("id_enriquecimento").orderBy("version")
    rows = rows.select(
        "*", F.lag("version").over(job).alias("_before"), F.lead("version").over(job).isNull().alias("last"),
        *[F.lag(c).over(job).alias(f"_f_{c}") for c in DRIFT_COLUMNS],
    )
    known = F.col("_before").isNotNull()
    return rows.select(*schemas.GOLD.names, "version", "last", (~known).alias("added"), (known & (F.size(changed_columns("_f_")) > 0)).alias("changed"))


def replay(store: TableStore, fetches: DataFrame, bronze: DataFrame, gold: DataFrame, now: str | None = None) -> DataFrame:
    """Apply the crawls in ``fetches`` one after another, in the order of their first
    fetch, and report for each how many gold rows there are then, were added and were
    changed.  Each is recorded as a run.  Bronze and gold are written once, as they are
    after the last crawl.  If one fails, all do, and both stay as they were."""
    spark, now = store.spark, run_clock(now)
    order = fetches.groupBy("execution_id").agg(F.min("fetch_id").alias("first")).orderBy("first")
    crawls = [(r["execution_id"], version) for version, r in enumerate(order.collect(), 1)]
    if not crawls:
        return spark.createDataFrame([], REPORT)
    log, runs = RunLog(store), [new_execution_id() for _ in crawls]
    for run in runs:
        log.record(run, "pipeline", RUN_RUNNING)
    try:
        folder = new_workspace(spark, "replay")
        bronze_changes(fetches, spark.createDataFrame(crawls, "execution_id STRING, version INT"), now).write.parquet(f"{folder}/bronze")
        changes = spark.read.parquet(f"{folder}/bronze")
        gold_versions(bronze, changes, gold, now).write.parquet(f"{folder}/gold")
        versions = spark.read.parquet(f"{folder}/gold")
        with store.change():
            store.write(RF.BRONZE, merge_by_key(bronze, changes.where("last"), "id", preserve=("dw_ingested_at",)), sort_within=["id"])
            store.write(RF.GOLD, versions.where("last").select(schemas.GOLD.names), sort_within=["id_workspace", "id_enriquecimento"])
        counts = versions.groupBy("version").agg(F.count("*").alias("n"), F.count_if("added").alias("added"), F.count_if("changed").alias("changed"))
        found = {r["version"]: r for r in counts.collect()}
    except Exception:
        for run in runs:
            log.record(run, "pipeline", RUN_FAILED)
        raise
    rows, total = [], found[0]["n"] if 0 in found else 0
    for run, (crawl, version) in zip(runs, crawls):
        added, changed = (found[version]["added"], found[version]["changed"]) if version in found else (0, 0)
        total += added
        rows.append((crawl, version, total, added, changed))
        log.record(run, "pipeline", RUN_SUCCESS, records_counter=total)
    return spark.createDataFrame(rows, REPORT)


def replay_crawls(spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None) -> DataFrame:
    """What each landed crawl changes in gold when all are applied in order."""
    tables = (table(spark, tables_dir, n) for n in ("page_fetches", "bronze_jobs", "gold_jobs"))
    return replay(fresh_store(spark, "replay_crawls", root), *tables, now)
