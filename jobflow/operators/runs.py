"""Control events folded into one row per run.

Events are append-only and may arrive late, out of order or twice; the fold
is an order-independent aggregate per execution id (minima over filtered
events), so it gives the same answer whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.operators.ranking import global_row_number
from jobflow.schemas import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS


def unique_events(events: DataFrame) -> DataFrame:
    """Exact copies share an event_id; keep one."""
    return events.dropDuplicates(["event_id"])


def _first(status: str, *cols: str):
    """Earliest event of a status as a struct (event time, then event id)."""
    return F.min(F.when(F.col("status") == F.lit(status), F.struct("event_at", "event_id", *cols)))


def fold_runs(events: DataFrame) -> DataFrame:
    """One row per execution_id: kind, parent, start, finish, final status
    and the gold row count a successful refresh recorded."""
    ev = unique_events(events)
    g = ev.groupBy("execution_id").agg(
        F.first("run_kind", ignorenulls=True).alias("run_kind"),
        _first(RUN_RUNNING, "parent_execution_id").alias("r"),
        _first(RUN_SUCCESS, "records_counter").alias("s"),
        _first(RUN_FAILED).alias("f"),
        F.first("parent_execution_id", ignorenulls=True).alias("any_parent"),
    )
    status = (
        F.when(F.col("f").isNotNull(), F.lit(RUN_FAILED))
        .when(F.col("s").isNotNull(), F.lit(RUN_SUCCESS))
        .otherwise(F.lit(RUN_RUNNING))
    )
    finished = F.when(F.col("f").isNotNull(), F.col("f.event_at")).when(F.col("s").isNotNull(), F.col("s.event_at"))
    return g.select(
        "execution_id",
        "run_kind",
        F.coalesce(F.col("r.parent_execution_id"), F.col("any_parent")).alias("parent_execution_id"),
        F.col("r.event_at").alias("started_at"),
        finished.alias("finished_at"),
        status.alias("status"),
        F.when(status == F.lit(RUN_SUCCESS), F.col("s.records_counter")).cast("long").alias("records_counter"),
    )


def ingestion_runs(events: DataFrame) -> DataFrame:
    f = fold_runs(events.where(F.col("run_kind") == F.lit("ingestion")))
    return f.select("execution_id", "started_at", "finished_at", "status")


def refresh_runs(events: DataFrame) -> DataFrame:
    f = fold_runs(events.where(F.col("run_kind") == F.lit("pipeline")))
    return f.select("execution_id", "started_at", "finished_at", "records_counter", "status")


def run_states(events: DataFrame) -> DataFrame:
    """Current state of every run of either kind."""
    ev = events.where(F.col("run_kind").isin("ingestion", "pipeline"))
    f = fold_runs(ev)
    return f.select(
        "execution_id", "run_kind", "started_at", "finished_at", "status",
        F.when(F.col("run_kind") == F.lit("pipeline"), F.col("records_counter")).alias("records_counter"),
    )


def stuck_runs(events: DataFrame, as_of: str, threshold_minutes: float = 30.0) -> DataFrame:
    """Runs with a start, no end, open at least ``threshold_minutes`` at
    ``as_of``."""
    t = F.lit(as_of).cast("timestamp_ntz")
    f = fold_runs(events)
    open_min = F.timestamp_diff("MICROSECOND", F.col("started_at"), t).cast("double") / F.lit(60_000_000.0)
    return (
        f.where((F.col("status") == F.lit(RUN_RUNNING)) & F.col("started_at").isNotNull())
        .withColumn("minutes_open", open_min)
        .where(F.col("minutes_open") >= F.lit(float(threshold_minutes)))
        .select("execution_id", "run_kind", "parent_execution_id", "started_at", "minutes_open")
    )


def run_outcomes_per_day(events: DataFrame) -> DataFrame:
    """Per run kind and start date: runs, outcomes and mean duration."""
    f = fold_runs(events.where(F.col("run_kind").isin("ingestion", "pipeline"))).where(F.col("started_at").isNotNull())
    mins = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")).cast("double") / F.lit(60_000_000.0)
    return f.groupBy("run_kind", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == RUN_SUCCESS).cast("long").alias("succeeded"),
        F.count_if(F.col("status") == RUN_FAILED).cast("long").alias("failed"),
        F.count_if(F.col("status") == RUN_RUNNING).cast("long").alias("still_open"),
        F.avg(mins).cast("double").alias("mean_minutes"),
    )


def _minutes(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(60_000_000.0)


def audit_refresh_runs(events: DataFrame) -> DataFrame:
    """Per refresh run: the outcome of its ingestion, the step that failed, the
    minutes both steps took, and the change of the gold row count since the last
    run before it that recorded one.

    Runs are numbered in order of their start over range partitions, so the run
    before is found by a join, however many runs there are."""
    runs = refresh_runs(events)
    named = events.where((F.col("run_kind") == "ingestion") & F.col("parent_execution_id").isNotNull())
    named = named.select("execution_id", F.col("parent_execution_id").alias("parent")).distinct()
    # Of several ingestions the latest counts; a null start is the least of a maximum.
    steps = named.join(ingestion_runs(events), "execution_id").groupBy("parent").agg(
        F.max(F.struct("started_at", "execution_id", "finished_at", "status")).alias("i")
    )
    counted = runs.where(F.col("started_at").isNotNull() & F.col("records_counter").isNotNull())
    counted = global_row_number(counted.select("execution_id", "started_at", "records_counter"), [F.col("started_at"), F.col("execution_id")], name="n")
    before = counted.select((F.col("n") + 1).alias("n"), F.col("records_counter").alias("before"))
    changes = counted.join(before, "n").select("execution_id", (F.col("records_counter") - F.col("before")).alias("count_change"))
    out = runs.join(steps.withColumnRenamed("parent", "execution_id"), "execution_id", "left").join(changes, "execution_id", "left")
    failed = F.when(F.col("i.status").eqNullSafe(RUN_SUCCESS), F.lit("processing")).otherwise(F.lit("ingestion"))
    return out.select(
        "execution_id", "started_at", "status", F.col("i.status").alias("ingestion_status"),
        F.when(F.col("status") == RUN_FAILED, failed).alias("failed_step"),
        _minutes(F.col("i.started_at"), F.col("i.finished_at")).alias("ingestion_minutes"),
        _minutes(F.col("i.finished_at"), F.col("finished_at")).alias("processing_minutes"),
        "count_change",
    )


def refresh_outages(events: DataFrame) -> DataFrame:
    """Unbroken series of refresh runs without success, in order of their start:
    when each began, how many runs failed or stayed open, when gold was last and
    next refreshed, and the minutes between.

    All runs are numbered, and so are those without success; inside a series
    the two numbers grow together, so their difference names the series."""
    order = [F.col("started_at"), F.col("execution_id")]
    runs = global_row_number(refresh_runs(events).where("started_at is not null"), order, name="n")
    bad = global_row_number(runs.where(F.col("status") != RUN_SUCCESS), order, name="k")
    series = bad.groupBy((F.col("n") - F.col("k")).alias("series")).agg(
        F.min(F.struct("n", "execution_id", "started_at")).alias("first"), F.max("n").alias("last"),
        F.count_if(F.col("status") == RUN_FAILED).alias("failed_runs"), F.count_if(F.col("status") == RUN_RUNNING).alias("open_runs"),
    )
    before = runs.select((F.col("n") + 1).alias("_from"), F.col("finished_at").alias("last_good_at"))
    after = runs.select((F.col("n") - 1).alias("_to"), F.col("finished_at").alias("recovered_at"))
    out = series.withColumns({"_from": F.col("first.n"), "_to": F.col("last")}).join(before, "_from", "left").join(after, "_to", "left")
    return out.select(
        F.col("first.execution_id").alias("first_execution_id"), F.col("first.started_at").alias("began_at"), "failed_runs", "open_runs",
        "last_good_at", "recovered_at", _minutes(F.col("last_good_at"), F.col("recovered_at")).alias("minutes_without_refresh"),
    )


# Expected-result SQL over a table named run_events, used by the tests.
_FOLD_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events WHERE run_kind = '{kind}'),
r AS (SELECT execution_id,
             min(event_at) FILTER (WHERE status = 'RUNNING') AS started_at,
             bool_or(status = 'FAILED') AS has_failed,
             bool_or(status = 'SUCCESS') AS has_success,
             min(event_at) FILTER (WHERE status = 'FAILED') AS failed_at,
             min(event_at) FILTER (WHERE status = 'SUCCESS') AS success_at,
             arg_min(records_counter, event_at) FILTER (WHERE status = 'SUCCESS') AS rc
      FROM ev GROUP BY execution_id)
"""

INGESTION_RUNS_SQL = _FOLD_SQL.format(kind="ingestion") + """
SELECT execution_id, started_at,
       CASE WHEN has_failed THEN failed_at WHEN has_success THEN success_at END AS finished_at,
       CASE WHEN has_failed THEN 'FAILED' WHEN has_success THEN 'SUCCESS' ELSE 'RUNNING' END AS status
FROM r
"""

REFRESH_RUNS_SQL = _FOLD_SQL.format(kind="pipeline") + """
SELECT execution_id, started_at,
       CASE WHEN has_failed THEN failed_at WHEN has_success THEN success_at END AS finished_at,
       CASE WHEN NOT has_failed AND has_success THEN rc END AS records_counter,
       CASE WHEN has_failed THEN 'FAILED' WHEN has_success THEN 'SUCCESS' ELSE 'RUNNING' END AS status
FROM r
"""
