"""Keeping bronze and gold current as page files land.

Which attempt of a page counts can change: a page's lowest successful attempt is
taken even if it lands after a higher one was used, and a late success releases
the pages after it.  So the store keeps what every landed page held, and which fetch
each page is taken from.  A micro-batch decides anew for the crawls it touches, and
for every job on a page whose fetch has changed it looks up the record that now
arrived last.  A job that no taken page holds any more goes back to what bronze and
gold had before the stream, or leaves both.

All tables of a micro-batch are committed at once, together with its number, so a
repeated micro-batch is skipped and readers see whole refreshes only.  Tables are
kept in buckets, and only those of touched jobs are rewritten.  No watermark: late
rows must still land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobflow import schemas
from jobflow.operators.analytics import overview
from jobflow.operators.crawl import accepted_pages, attempt_outcomes, latest_per_id, page_records, taken_fetches
from jobflow.operators.gold import to_gold
from jobflow.plans import refresh as RF
from jobflow.session import run_clock
from jobflow.sources.tables import TableStore

BRONZE, GOLD, OVERVIEW = RF.BRONZE, RF.GOLD, "overview"
#: The layers as they were before the first landed page.
FIRST_BRONZE, FIRST_GOLD = "first_bronze", "first_gold"
#: Outcomes of all landed attempts, the records of the successful ones, and the fetch
#: that each page is taken from.
ATTEMPTS, RECORDS, TAKEN = "attempts", "records", "taken"

ATTEMPT_SCHEMA = (
    T.StructType().add("fetch_id", "long").add("execution_id", "string").add("page", "integer").add("attempt", "integer")
    .add("http_status", "integer").add("ok", "boolean").add("total_pages", "long")
)
RECORD_SCHEMA = (
    T.StructType().add("id", "string").add("fetch_id", "long").add("position", "integer").add("execution_id", "string")
    .add("page", "integer").add("record", "string").add("meta_json", "string")
)
TAKEN_SCHEMA = T.StructType().add("fetch_id", "long").add("execution_id", "string").add("page", "integer")


def moved_fetches(store: TableStore, landed: DataFrame) -> DataFrame:
    """Decide anew which fetches the crawls of newly ``landed`` attempts take, store
    that, and return the fetches that are taken only now or no longer."""
    crawls = landed.select("execution_id").distinct()
    attempts = store.lookup(ATTEMPTS, ATTEMPT_SCHEMA, crawls, "execution_id")
    now = taken_fetches(attempts, accepted_pages(attempts)).select(TAKEN_SCHEMA.names).checkpoint()
    before = store.lookup(TAKEN, TAKEN_SCHEMA, crawls, "execution_id")
    moved = now.select("fetch_id").exceptAll(before.select("fetch_id")).unionByName(before.select("fetch_id").exceptAll(now.select("fetch_id"))).checkpoint()
    store.replace(TAKEN, TAKEN_SCHEMA, crawls, now, "execution_id")
    return moved


def restored(store: TableStore, name: str, schema: T.StructType, ids: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``rows``, and for the ``ids`` without any the row from before the stream."""
    lost = ids.select(F.col("id").alias(key)).join(rows.select(key), key, "left_anti")
    return rows.unionByName(store.lookup(name, schema, lost, key))


def apply_fetches(store: TableStore, batch: DataFrame, now: str, with_gold: bool = True) -> DataFrame:
    """Bring bronze and gold up to date with newly landed fetches, in whatever order
    they land, and return the ids of the jobs looked at."""
    # One landed file may hold a whole crawl, and one task would parse it all.
    batch = batch.repartition("fetch_id")
    landed = attempt_outcomes(batch)
    store.append(ATTEMPTS, landed.select(ATTEMPT_SCHEMA.names), "execution_id")
    good = batch.join(landed.where("ok").select("fetch_id").distinct(), "fetch_id", "left_semi")
    records = page_records(good.select("fetch_id", "execution_id", F.col("page").cast("int"), "body")).where("id is not null")
    store.append(RECORDS, records.select(RECORD_SCHEMA.names), "id")

    moved = moved_fetches(store, landed)
    ids = store.read(RECORDS, RECORD_SCHEMA).join(moved, "fetch_id", "left_semi").select("id").distinct().checkpoint()
    # A job's candidates are its records on all taken pages, of other crawls too.
    taken = store.read(TAKEN, TAKEN_SCHEMA).select("fetch_id")
    last = latest_per_id(store.lookup(RECORDS, RECORD_SCHEMA, ids, "id").join(taken, "fetch_id", "left_semi"))
    seen = store.lookup(BRONZE, schemas.BRONZE, ids, "id").select("id", F.col("dw_ingested_at").alias("_first"), F.lit(True).alias("_seen"))
    rows = RF.bronze_rows(last, now).join(seen, "id", "left")
    rows = rows.withColumn("dw_ingested_at", F.when(F.col("_seen"), F.col("_first")).otherwise(F.col("dw_ingested_at"))).select(schemas.BRONZE.names)
    rows = rows.checkpoint()
    store.replace(BRONZE, schemas.BRONZE, ids, restored(store, FIRST_BRONZE, schemas.BRONZE, ids, rows, "id"), "id")
    if with_gold:
        typed = restored(store, FIRST_GOLD, schemas.GOLD, ids, to_gold(rows, now, strict=True), "id_enriquecimento")
        store.replace(GOLD, schemas.GOLD, ids.withColumnRenamed("id", "id_enriquecimento"), typed, "id_enriquecimento")
    return ids


def prepare_layers(store: TableStore, bronze: DataFrame | None, gold: DataFrame | None, now: str, with_gold: bool) -> None:
    """Write the layers as they stand before the first landed page, unless that was
    done before; gold is refreshed from all of bronze once."""
    if store.exists(FIRST_BRONZE):
        return
    with store.change():
        store.write(BRONZE, bronze if bronze is not None else store.read(BRONZE, schemas.BRONZE), sort_within=["id"])
        store.share(BRONZE, FIRST_BRONZE)
        if with_gold:
            RF.refresh(store, store.read(BRONZE, schemas.BRONZE), gold, now)
            store.share(GOLD, FIRST_GOLD)


def start_refresh_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    bronze: DataFrame | None = None,
    gold: DataFrame | None = None,
    now: str | None = None,
    with_gold: bool = True,
    with_overview: bool = False,
    available_now: bool = True,
    processing_time: str = "5 minutes",
    max_files_per_trigger: int | None = None,
    keep_commits: int = 20,
) -> StreamingQuery:
    """Start the stream over landed page-fetch Parquet files in ``landing``.

    On first start the store is seeded from ``bronze``/``gold`` and gold is
    refreshed from all of bronze once, as the scheduled refresh would; a start
    that was interrupted is completed by the next one.
    ``available_now`` processes what has landed and stops (for scheduled or
    test runs); otherwise it triggers every ``processing_time``.  Table folders that
    the stream wrote go once none of the newest ``keep_commits`` commits names them.
    """
    now = run_clock(now) if now else None
    prepare_layers(store, bronze, gold, run_clock(now), with_gold)

    def apply(batch: DataFrame, number: int) -> None:
        # The number is committed with the tables: a micro-batch that Spark repeats
        # after a stop has either changed everything or nothing.
        done = store.state()["notes"].get(f"stream {checkpoint}", -1)
        if number <= done:
            return
        with RF.recorded_run(store), store.change({f"stream {checkpoint}": number}):
            apply_fetches(store, batch, run_clock(now), with_gold)
            if with_gold and with_overview:
                store.write(OVERVIEW, overview(store.read(GOLD, schemas.GOLD)))
        store.expire(keep_commits)

    reader = spark.readStream.schema(schemas.PAGE_FETCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(landing)
    w = src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
