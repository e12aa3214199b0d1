"""Appending generated job batches to the upstream table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobflow import schemas
from jobflow.operators.merge import accepted_jobs, insert_batch_verdicts
from jobflow.sources.tables import TableStore

INSERT_LOG, SOURCE, VERDICTS = "insert_log", "source", "verdicts"


def _apply(store: TableStore, first: int, batch: DataFrame) -> None:
    spark = store.spark
    # Rows are never repeated in the feed, so a replayed micro-batch's
    # second copy is dropped on read.
    batch.write.mode("append").parquet(store.append_path(INSERT_LOG))
    log = spark.read.schema(schemas.JOB_INSERTS).parquet(store.append_path(INSERT_LOG)).dropDuplicates()
    # A batch is judged on all of its rows landed so far; a row arriving
    # later re-judges it (and the batches after it) on the next trigger.
    verdicts = insert_batch_verdicts(log, store.read(SOURCE, schemas.SOURCE, at=first))
    with store.change():
        store.write(VERDICTS, verdicts)
        # Only accepted rows are written, next to the files of the first version.
        store.share(SOURCE, SOURCE, at=first)
        store.append(SOURCE, accepted_jobs(log, store.read(VERDICTS, verdicts.schema)), "id")


def start_append_stream(
    spark: SparkSession,
    inserts_dir: str,
    store: TableStore,
    checkpoint: str,
    source: DataFrame,
    available_now: bool = True,
    processing_time: str = "10 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream job-insert Parquet files from ``inserts_dir`` into the upstream
    table kept in ``store``, rejecting bad batches whole (reasons in the
    ``verdicts`` table)."""
    if not store.exists(SOURCE):
        store.write(SOURCE, source.select(*schemas.SOURCE_COLUMNS), sort_within=["id"])
    # Batches are judged against the table as it was before the first of them.
    first = store.versions(SOURCE)[0]
    reader = spark.readStream.schema(schemas.JOB_INSERTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = reader.parquet(inserts_dir).writeStream.foreachBatch(lambda df, bid: _apply(store, first, df)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
