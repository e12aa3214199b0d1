"""Synthetic job rows with the demo generator's distributions.

Rows are a function of (seed, row number): every uniform draw is an md5 of
seed, row number and a column salt, so the output does not depend on the
partition count or on which executor computes a row, and a retried task
recomputes the same rows.  ``spark.range`` distributes the row numbers.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.schemas import SOURCE, SOURCE_COLUMNS
from jobflow.session import run_clock
from jobflow.sources.tables import TableStore

#: The upstream job table in a store.
SOURCE_TABLE = "source"

# Demo generator settings: name prefix, name numbers 1-5000, contacts 0-1500,
# and the status mix.  The demo draws anew at each status branch (CANCELED
# below 0.2, then COMPLETED below 0.7, FAILED below 0.85, else PROCESSING);
# a single draw gives the same mix with cumulative cut points 0.2, 0.76 and
# 0.964 (20%, 56%, 20.4%, 3.6%).
NAME_PREFIX = "Workspace Teste "
NAME_COUNT = 5000
MAX_CONTACTS = 1500
STATUS_CUTS = [(0.2, "CANCELED"), (0.76, "COMPLETED"), (0.964, "FAILED")]
STATUS_LAST = "PROCESSING"


def _hash(seed: int, row: Column, salt: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit(salt)))


def uniform(seed: int, row: Column, salt: str) -> Column:
    """A uniform draw in [0, 1) from 52 bits of an md5."""
    bits = F.conv(F.substring(_hash(seed, row, salt), 1, 13), 16, 10).cast("double")
    return bits / F.lit(float(16**13))


def uuid_like(seed: int, row: Column, salt: str) -> Column:
    h = _hash(seed, row, salt)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def job_columns(row: Column, seed: int, now: str) -> list[Column]:
    """The eight source columns of generated row number ``row``."""
    st = None
    u = uniform(seed, row, "status")
    for cut, label in STATUS_CUTS:
        st = (F.when if st is None else st.when)(u < cut, F.lit(label))
    st = st.otherwise(F.lit(STATUS_LAST))
    t = F.lit(now).cast("timestamp_ntz")
    created = F.timestamp_add("MICROSECOND", (uniform(seed, row, "created") * F.lit(-86_400_000_000.0)).cast("long"), t)
    return [
        uuid_like(seed, row, "id").alias("id"),
        uuid_like(seed, row, "workspace").alias("id_workspace"),
        F.concat(F.lit(NAME_PREFIX), (F.floor(uniform(seed, row, "name") * NAME_COUNT) + 1).cast("string")).alias("workspace_name"),
        F.rint(uniform(seed, row, "contacts") * MAX_CONTACTS).cast("int").alias("total_contacts"),
        F.when(uniform(seed, row, "type") > 0.5, F.lit("COMPANY")).otherwise(F.lit("PERSON")).alias("contact_type"),
        st.alias("status"),
        created.alias("created_at"),
        t.alias("updated_at"),
    ]


def generate_jobs(spark: SparkSession, n: int = 5000, seed: int = 0, now: str = "2026-05-01 00:00:00", start: int = 0) -> DataFrame:
    """``n`` generated jobs, rows ``start`` .. ``start + n - 1``."""
    return spark.range(start, start + n).select(*job_columns(F.col("id"), seed, now)).select(*SOURCE_COLUMNS)


def grow_source_jobs(store: TableStore, first_tick: str, ticks: int = 6, rows_per_tick: int = 5000, seed: int = 0) -> DataFrame:
    """Insert a batch of generated jobs into the store's upstream table at each of
    ``ticks`` moments ten minutes apart, and return the table.  Row numbers go on
    after the rows that it has, so no id repeats."""
    start = store.read(SOURCE_TABLE, SOURCE).count()
    for k in range(ticks):
        now = run_clock(_dt.datetime.fromisoformat(first_tick) + _dt.timedelta(minutes=10 * k))
        store.append(SOURCE_TABLE, generate_jobs(store.spark, rows_per_tick, seed, now, start + k * rows_per_tick), "id")
    return store.read(SOURCE_TABLE, SOURCE)


def start_generator_stream(
    spark: SparkSession,
    store: TableStore,
    checkpoint: str,
    rows_per_batch: int = 5000,
    seed: int = 0,
    start: int = 0,
    interval: str = "10 minutes",
    start_time=None,
    tick_minutes: int = 10,
):
    """A stream that inserts ``rows_per_batch`` generated jobs every ``interval``
    into the store's upstream table.  The rate source numbers rows across
    micro-batches and resumes from the checkpoint, so a restart continues the
    sequence; a micro-batch's number is committed with its rows, so none is
    inserted twice."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    # Each micro-batch's timestamp advances one timer tick from start_time.
    reader = reader.option("advanceMillisPerBatch", tick_minutes * 60_000)
    if start_time is not None:
        reader = reader.option("startTimestamp", calendar.timegm(start_time.timetuple()) * 1000)
    src = reader.load()
    now = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss")
    out = src.select(*_stream_columns(F.col("value") + F.lit(start), seed, now))

    def insert(batch: DataFrame, number: int) -> None:
        name = f"stream {checkpoint}"
        if number > store.state()["notes"].get(name, -1):
            with store.change({name: number}):
                store.append(SOURCE_TABLE, batch, "id")

    return out.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def _stream_columns(row: Column, seed: int, now: Column) -> list[Column]:
    cols = job_columns(row, seed, "1970-01-01 00:00:00")
    t = now.cast("timestamp_ntz")
    created = F.timestamp_add("MICROSECOND", (uniform(seed, row, "created") * F.lit(-86_400_000_000.0)).cast("long"), t)
    return cols[:6] + [created.alias("created_at"), t.alias("updated_at")]
