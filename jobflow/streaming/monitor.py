"""Monitoring streams: run states, fetch health and search answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobflow import schemas
from jobflow.operators.crawl import parse_fetches
from jobflow.operators.merge import replace_by_key
from jobflow.operators.requests import answer_search_requests, gold_points, invalid_search_requests
from jobflow.schemas import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS
from jobflow.sources.tables import TableStore


def _trigger(w, available_now: bool, processing_time: str):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)


# --- run states -------------------------------------------------------------

RUN_STATE = "run_state"


def _first(status: str, *cols: str) -> Column:
    return F.min(F.when(F.col("status") == F.lit(status), F.struct("event_at", "event_id", *cols)))


def run_state_partials(events: DataFrame) -> DataFrame:
    """Per run, the earliest event of each status.  Minima ignore arrival
    order and repeated copies, so Spark's state store can keep them across
    micro-batches without deduplicating events."""
    return events.where(F.col("run_kind").isin("ingestion", "pipeline")).groupBy("execution_id").agg(
        F.max("run_kind").alias("run_kind"),
        _first(RUN_RUNNING).alias("r"),
        _first(RUN_SUCCESS, "records_counter").alias("s"),
        _first(RUN_FAILED).alias("f"),
    )


def finish_run_state(p: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("f").isNotNull(), F.lit(RUN_FAILED))
        .when(F.col("s").isNotNull(), F.lit(RUN_SUCCESS))
        .otherwise(F.lit(RUN_RUNNING))
    )
    finished = F.when(F.col("f").isNotNull(), F.col("f.event_at")).when(F.col("s").isNotNull(), F.col("s.event_at"))
    rc = F.when((status == F.lit(RUN_SUCCESS)) & (F.col("run_kind") == F.lit("pipeline")), F.col("s.records_counter"))
    return p.select(
        "execution_id", "run_kind", F.col("r.event_at").alias("started_at"), finished.alias("finished_at"),
        status.alias("status"), rc.cast("long").alias("records_counter"),
    )


def start_run_monitor(
    spark: SparkSession,
    events_dir: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Fold the control-event stream into the ``run_state`` table (one row
    per run), updated after every micro-batch."""
    reader = spark.readStream.schema(schemas.RUN_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parts = run_state_partials(reader.parquet(events_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        cur = store.read(RUN_STATE, _state_schema(spark))
        store.write(RUN_STATE, replace_by_key(cur, finish_run_state(batch), "execution_id"))

    w = parts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def _state_schema(spark: SparkSession):
    return spark.createDataFrame(
        [], "execution_id STRING, run_kind STRING, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, "
        "status STRING, records_counter BIGINT"
    ).schema


# --- fetch health -----------------------------------------------------------

FETCH_LOG, HEALTH = "fetch_log", "fetch_health"


def window_start(ts: Column) -> Column:
    """Start of the ten-minute window (on whole ten-minute marks) of ``ts``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
        (F.floor(F.minute(ts) / 10) * 10).cast("int"), F.lit(0),
    )


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Fetch outcomes per ten-minute window of fetch time."""
    p = parse_fetches(fetches.dropDuplicates(["fetch_id"]))
    st = F.col("http_status")
    g = p.groupBy(window_start(F.col("fetched_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(st == 429).cast("long").alias("throttled"),
        F.count_if(st == 500).cast("long").alias("server_errors"),
        F.count_if((st == 200) & ~F.col("ok")).cast("long").alias("bad_bodies"),
    )
    return g.withColumn("ok", F.col("fetches") - F.col("throttled") - F.col("server_errors") - F.col("bad_bodies"))


def start_fetch_health(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the per-window fetch health table current.  Windows touched by a
    micro-batch are recounted from the fetch log, so late rows update their
    window and re-delivered copies count once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(store.append_path(FETCH_LOG))
        touched = batch.select(window_start(F.col("fetched_at")).alias("window_start")).distinct()
        log = spark.read.schema(schemas.PAGE_FETCHES).parquet(store.append_path(FETCH_LOG))
        log = log.withColumn("_w", window_start(F.col("fetched_at")))
        # Touched windows per micro-batch are few: a bounded broadcast.
        rows = log.join(F.broadcast(touched.withColumnRenamed("window_start", "_w")), "_w", "left_semi").drop("_w")
        cur = store.read(HEALTH, _health_schema(spark))
        store.write(HEALTH, replace_by_key(cur, fetch_health(rows), "window_start"))

    reader = spark.readStream.schema(schemas.PAGE_FETCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = reader.parquet(landing).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def _health_schema(spark: SparkSession):
    return spark.createDataFrame(
        [], "window_start TIMESTAMP_NTZ, fetches BIGINT, throttled BIGINT, server_errors BIGINT, bad_bodies BIGINT, ok BIGINT"
    ).schema


# --- search answers ---------------------------------------------------------

ANSWERS, REJECTED = "search_answers", "search_rejected"


def start_search_answers(
    spark: SparkSession,
    requests_dir: str,
    gold: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Answer logged searches as they arrive against ``gold``; invalid ones
    go to ``search_rejected`` with the reason.  Upserts by request id make a
    replayed micro-batch harmless."""

    # Gold is fixed for the stream: count it per filter key once.
    points = gold_points(gold)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ans = answer_search_requests(batch, gold, points)
        cur = store.read(ANSWERS, spark.createDataFrame([], "request_id BIGINT, matches BIGINT").schema)
        store.write(ANSWERS, replace_by_key(cur, ans, "request_id"))
        bad = invalid_search_requests(batch)
        cur = store.read(REJECTED, spark.createDataFrame([], "request_id BIGINT, reason STRING").schema)
        store.write(REJECTED, replace_by_key(cur, bad, "request_id"))

    reader = spark.readStream.schema(schemas.SEARCH_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = reader.parquet(requests_dir).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()
