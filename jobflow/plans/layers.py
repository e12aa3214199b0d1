"""Jobs that move data between layers and commit new table versions.

Each starts from the given tables as the current state, writes into a table
store (``root``, or a new folder under the session's shared checkpoint
folder), and returns the committed table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow import schemas
from jobflow.operators import analytics as A
from jobflow.operators import gold as G
from jobflow.operators import merge as M
from jobflow.operators import paging as P
from jobflow.operators import quality as Q
from jobflow.operators import repair as R
from jobflow.plans import refresh as RF
from jobflow.plans.common import AS_OF, fresh_store, table
from jobflow.session import new_execution_id, run_clock
from jobflow.sources.tables import TableStore, empty


def to_gold(spark: SparkSession, tables_dir: str, now: str | None = AS_OF) -> DataFrame:
    """Every bronze row in its typed gold form (nothing filtered)."""
    return G.to_gold(table(spark, tables_dir, "bronze_jobs"), run_clock(now))


def ingest_pages(spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None) -> DataFrame:
    """Upsert the landed pages' accepted records into bronze (last arrival
    wins, first-seen time kept) as a new version, recording the run."""
    store = fresh_store(spark, "ingest_pages", root)
    bronze, _ = RF.ingest(store, table(spark, tables_dir, "page_fetches"), table(spark, tables_dir, "bronze_jobs"), now)
    return bronze


def refresh_gold(spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None) -> DataFrame:
    """Rebuild gold from all of bronze and upsert it by job id as a new
    version; a bad payload fails the job and leaves gold unchanged."""
    store = fresh_store(spark, "refresh_gold", root)
    gold, _ = RF.refresh(store, table(spark, tables_dir, "bronze_jobs"), table(spark, tables_dir, "gold_jobs"), now)
    return gold


def incremental_gold_refresh(
    spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None
) -> DataFrame:
    """Refresh gold only from bronze rows written after the last gold load
    (or not yet in gold); other rows keep their values and load times."""
    store = fresh_store(spark, "incremental_gold_refresh", root)
    gold, _ = RF.incremental_refresh(
        store, table(spark, tables_dir, "bronze_jobs"), table(spark, tables_dir, "gold_jobs"), now
    )
    return gold


def run_scheduled_refresh(
    spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None
) -> DataFrame:
    """Ingest, then refresh gold from the new bronze, inside one recorded
    run whose counter is the gold row count; on failure nothing changes."""
    store = fresh_store(spark, "run_scheduled_refresh", root)
    return RF.run_scheduled_refresh(
        store,
        table(spark, tables_dir, "page_fetches"),
        table(spark, tables_dir, "bronze_jobs"),
        table(spark, tables_dir, "gold_jobs"),
        now,
    )


def gold_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows that differ from what their bronze record gives, with the columns."""
    return Q.gold_drift(table(spark, tables_dir, "bronze_jobs"), table(spark, tables_dir, "gold_jobs"))


def bronze_payload_check(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write failing bronze rows with their reason to a quarantine table and
    return it."""
    store = fresh_store(spark, "bronze_payload_check", root)
    bad = Q.bronze_payload_check(table(spark, tables_dir, "bronze_jobs"))
    store.write("quarantine", bad)
    return store.read("quarantine", schemas_quarantine())


def schemas_quarantine():
    """Schema of the quarantine table: failing bronze id and its reason."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField("id", T.StringType()), T.StructField("reason", T.StringType())])


def land_pages(store: TableStore, jobs: DataFrame, execution_id: str, limit: int = 100) -> DataFrame:
    """Serve ``jobs`` as page documents, write them as JSON text files (one
    document per line), and read them back as landed fetches of one run in
    which every attempt succeeded."""
    docs = P.page_documents(P.export_pages(jobs, limit))
    path = store.write("pages", docs.select("body"), fmt="text")
    landed = store.spark.read.text(path)
    page = F.get_json_object("value", "$.meta.current_page").cast("int")
    ts = F.lit(None).cast("timestamp_ntz")
    return landed.select(
        page.cast("long").alias("fetch_id"),
        F.lit(execution_id).alias("execution_id"),
        page.alias("page"),
        F.lit(limit).alias("page_limit"),
        F.lit(1).alias("attempt"),
        F.lit(200).alias("http_status"),
        ts.alias("fetched_at"),
        ts.alias("landed_at"),
        F.col("value").alias("body"),
    )


def source_to_gold(spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None) -> DataFrame:
    """Upstream table -> pages -> bronze -> gold, from empty layers."""
    store = fresh_store(spark, "source_to_gold", root)
    now = run_clock(now)
    fetches = land_pages(store, table(spark, tables_dir, "source_jobs"), new_execution_id())
    return RF.run_scheduled_refresh(store, fetches, empty(spark, schemas.BRONZE), empty(spark, schemas.GOLD), now)


def overview_from_source(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Overview counts over the gold table built from the upstream table."""
    return A.overview(source_to_gold(spark, tables_dir, root=root))


def full_cycle(
    store: TableStore, source: DataFrame, inserts: DataFrame, bronze: DataFrame, gold: DataFrame, now: str | None = None, limit: int = 100
) -> DataFrame:
    """One round of the whole system as one recorded run: append the accepted
    insert batches upstream (rejected ones stay in ``verdicts`` with their reason),
    crawl the upstream table into bronze, and refresh gold.  The upstream table,
    bronze and gold change together; if any step fails, none does."""
    now = run_clock(now)
    with RF.recorded_run(store) as (run_id, log):
        verdicts = M.insert_batch_verdicts(inserts, source)
        store.write("verdicts", verdicts)
        store.write("source", M.append_jobs(source, inserts, store.read("verdicts", verdicts.schema)), sort_within=["id"])
        crawl_id = new_execution_id()
        fetches = land_pages(store, store.read("source", schemas.SOURCE), crawl_id, limit)
        new_bronze, _ = RF.ingest(store, fetches, bronze, now, crawl_id, parent_execution_id=run_id, log=log)
        RF.refresh(store, new_bronze, gold, now)
    return store.read(RF.GOLD, schemas.GOLD)


def run_full_cycle(spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None) -> DataFrame:
    """Gold after one full round over the given tables (see ``full_cycle``)."""
    tables = (table(spark, tables_dir, n) for n in ("source_jobs", "job_inserts", "bronze_jobs", "gold_jobs"))
    return full_cycle(fresh_store(spark, "run_full_cycle", root), *tables, now)


def gold_size_class_changes(spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None) -> DataFrame:
    """Jobs whose size class or status a scheduled refresh changes: gold as of the
    commit before it against gold as of its own."""
    store = fresh_store(spark, "gold_size_class_changes", root)
    with store.change():
        for name, given in ((RF.BRONZE, "bronze_jobs"), (RF.GOLD, "gold_jobs")):
            store.write(name, table(spark, tables_dir, given))
    RF.run_scheduled_refresh(store, table(spark, tables_dir, "page_fetches"), now=now)
    before, after = store.versions(RF.GOLD)[-2:]
    return Q.gold_size_class_changes(*(store.read(RF.GOLD, schemas.GOLD, at=n) for n in (before, after)))


def upkeep_storage(spark: SparkSession, tables_dir: str, refreshes: int = 6, keep: int = 2, root: str | None = None) -> DataFrame:
    """What a store holds after ``refreshes`` gold refreshes of which it keeps the last
    ``keep`` commits: folders, files and bytes of each table."""
    store = fresh_store(spark, "upkeep_storage", root)
    with store.change():
        for name, given in ((RF.BRONZE, "bronze_jobs"), (RF.GOLD, "gold_jobs")):
            store.write(name, table(spark, tables_dir, given))
    for _ in range(refreshes):
        with RF.recorded_run(store):
            RF.refresh(store, now=AS_OF)
        store.expire(keep)
    return store.storage()


def recover(store: TableStore, source: DataFrame, bronze: DataFrame, gold: DataFrame, now: str | None = None) -> DataFrame:
    """Refresh gold although bronze holds damaged records, as one recorded run.

    Damaged records are restored from the upstream table.  Of those that it lacks, records
    with missing fields stay; all others move to ``quarantine`` with their reason, and their
    jobs keep the gold rows they have.  All three tables change together, or none does."""
    now = run_clock(now)
    with RF.recorded_run(store):
        damaged = Q.bronze_payload_check(bronze)
        store.write("damaged", damaged)
        checked = R.repair_bronze(bronze, store.read("damaged", damaged.schema), source, now)
        lost = F.coalesce(F.col("reason") != "missing_field", F.lit(False))
        store.write("quarantine", checked.where(lost))
        store.write(RF.BRONZE, checked.where(~lost).drop("reason"), sort_within=["id"])
        RF.refresh(store, gold=gold, now=now)
    return store.read(RF.GOLD, schemas.GOLD)


def recover_refresh(spark: SparkSession, tables_dir: str, now: str | None = AS_OF, root: str | None = None) -> DataFrame:
    """Gold after a refresh that mends or sets aside damaged bronze records."""
    tables = (table(spark, tables_dir, n) for n in ("source_jobs", "bronze_jobs", "gold_jobs"))
    return recover(fresh_store(spark, "recover_refresh", root), *tables, now)


def trace_outdated_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream jobs that gold lacks or shows in an old state, and the step each waits for."""
    landed = RF.bronze_updates(table(spark, tables_dir, "page_fetches"), AS_OF)
    return R.trace_outdated_jobs(table(spark, tables_dir, "source_jobs"), landed, table(spark, tables_dir, "bronze_jobs"), table(spark, tables_dir, "gold_jobs"))
