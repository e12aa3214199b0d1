"""The refresh jobs: landed pages to bronze, bronze to gold, and the
scheduled run that does both and records the gold row count.

Each job computes its output as one lazy plan and commits it as a new table
version; a failure leaves the previous version current and is recorded
before it propagates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow import schemas
from jobflow.operators.crawl import latest_records
from jobflow.operators.gold import to_gold
from jobflow.operators.merge import merge_by_key, replace_by_key
from jobflow.plans.runlog import RunLog
from jobflow.schemas import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS
from jobflow.session import new_execution_id, run_clock
from jobflow.sources.tables import TableStore

BRONZE, GOLD = "bronze", "gold"


def _now_lit(now: str):
    return F.lit(now).cast("timestamp_ntz")


def bronze_rows(records: DataFrame, now: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of records, one per id.  The payload keeps every record
    field, unknown ones too, with its page's meta.  Columns in ``keep`` follow."""
    payload = F.concat(
        F.lit('{"data": '), F.col("record"), F.lit(', "meta": '), F.coalesce(F.col("meta_json"), F.lit("null")), F.lit("}")
    )
    return records.select(
        "id",
        payload.alias("payload_json"),
        _now_lit(now).alias("dw_ingested_at"),
        _now_lit(now).alias("dw_updated_at"),
        "execution_id",
        F.col("page").cast("int").alias("source_page"),
        *keep,
    )


def bronze_updates(fetches: DataFrame, now: str) -> DataFrame:
    """One bronze row per id from the accepted records of the landed pages;
    the last arrival wins."""
    # Landed copies give identical (fetch_id, position) records; the choice of
    # the last arrival absorbs them without a separate shuffle.
    return bronze_rows(latest_records(fetches), now)


def ingest(
    store: TableStore,
    fetches: DataFrame,
    bronze: DataFrame | None = None,
    now: str | None = None,
    execution_id: str | None = None,
    parent_execution_id: str | None = None,
    log: RunLog | None = None,
) -> tuple[DataFrame, str]:
    """Upsert the landed pages' records into bronze and record the run.

    ``bronze`` is the current table (default: the store's newest version).
    Known ids keep their first-seen time; nothing is deleted.  Returns the
    committed bronze and the path of the version written.
    """
    now = run_clock(now)
    log = log or RunLog(store)
    eid = execution_id or new_execution_id()
    log.record(eid, "ingestion", RUN_RUNNING, parent=parent_execution_id)
    try:
        cur = bronze if bronze is not None else store.read(BRONZE, schemas.BRONZE)
        new = merge_by_key(cur, bronze_updates(fetches, now), "id", preserve=("dw_ingested_at",))
        path = store.write(BRONZE, new, sort_within=["id"])
    except Exception:
        log.record(eid, "ingestion", RUN_FAILED, parent=parent_execution_id)
        raise
    log.record(eid, "ingestion", RUN_SUCCESS, parent=parent_execution_id)
    return store.read(BRONZE, schemas.BRONZE), path


def refresh(
    store: TableStore,
    bronze: DataFrame | None = None,
    gold: DataFrame | None = None,
    now: str | None = None,
) -> tuple[DataFrame, str]:
    """Rebuild gold from all of bronze and upsert it by job id.

    A payload that is not JSON or holds an unparsable time fails the job
    during the write, so no version is committed and gold is unchanged.
    """
    now = run_clock(now)
    b = bronze if bronze is not None else store.read(BRONZE, schemas.BRONZE)
    g = gold if gold is not None else store.read(GOLD, schemas.GOLD)
    new = replace_by_key(g, to_gold(b, now, strict=True), "id_enriquecimento")
    path = store.write(GOLD, new, sort_within=["id_workspace", "id_enriquecimento"], counted=True)
    return store.read(GOLD, schemas.GOLD), path


def incremental_refresh(
    store: TableStore,
    bronze: DataFrame | None = None,
    gold: DataFrame | None = None,
    now: str | None = None,
) -> tuple[DataFrame, str]:
    """Refresh gold only from bronze rows written since the last gold load
    (or not yet in gold); other gold rows keep their values and load times."""
    now = run_clock(now)
    b = bronze if bronze is not None else store.read(BRONZE, schemas.BRONZE)
    g = gold if gold is not None else store.read(GOLD, schemas.GOLD)
    w = g.agg(F.max("data_atualizacao_dw")).first()[0]
    known = g.select(F.col("id_enriquecimento").alias("id"), F.lit(True).alias("_known"))
    changed = b.join(known, "id", "left").where(
        F.col("_known").isNull()
        | F.lit(w is None)
        | F.col("dw_updated_at").isNull()
        | (F.col("dw_updated_at") > (F.lit(str(w)).cast("timestamp_ntz") if w is not None else F.lit(None)))
    ).drop("_known")
    new = replace_by_key(g, to_gold(changed, now, strict=True), "id_enriquecimento")
    path = store.write(GOLD, new, sort_within=["id_workspace", "id_enriquecimento"])
    return store.read(GOLD, schemas.GOLD), path


@contextmanager
def recorded_run(store: TableStore, execution_id: str | None = None) -> Iterator[tuple[str, RunLog]]:
    """A pipeline run around one change of the store: all tables written inside are
    committed together, then the run is recorded with the gold row count.  If
    anything fails, no table changes, the run is recorded FAILED and the error is
    raised again."""
    log = RunLog(store)
    pid = execution_id or new_execution_id()
    log.record(pid, "pipeline", RUN_RUNNING)
    try:
        with store.change():
            yield pid, log
            n = store.count(GOLD, schemas.GOLD) if store.exists(GOLD) else None
    except Exception:
        log.record(pid, "pipeline", RUN_FAILED)
        raise
    log.record(pid, "pipeline", RUN_SUCCESS, records_counter=n)


def run_scheduled_refresh(
    store: TableStore,
    fetches: DataFrame,
    bronze: DataFrame | None = None,
    gold: DataFrame | None = None,
    now: str | None = None,
    execution_id: str | None = None,
) -> DataFrame:
    """Ingest, then refresh gold from the new bronze, as one recorded run: both
    tables change together, or neither does."""
    now = run_clock(now)
    with recorded_run(store, execution_id) as (pid, log):
        new_bronze, _ = ingest(store, fetches, bronze, now, parent_execution_id=pid, log=log)
        refresh(store, new_bronze, gold, now)
    return store.read(GOLD, schemas.GOLD)
