"""How many jobs are in progress at once.

A running count over all starts and ends would put every job in one task. Counts are
joined level by level instead: moments to seconds, seconds to hours, hours to years.
A second has at most a million different moments, however many jobs start in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobflow.functions.timestamps import cut_to_seconds


def hour_of(at: Column) -> Column:
    """The first moment of the clock hour."""
    return at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(at))


def open_before(by: str | None) -> Column:
    """Jobs that earlier rows of the same ``by`` leave in progress."""
    rows = Window.partitionBy(*[by] if by else []).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.col("started") - F.col("ended")).over(rows), F.lit(0))


def join_spans(parts: DataFrame, whole: Column) -> DataFrame:
    """Spans of time joined into longer ones that begin at ``whole``: jobs started and
    ended, and the highest count inside, counted from 0 at the span's begin."""
    placed = parts.withColumn("whole", whole).withColumn("top", open_before("whole") + F.col("top"))
    return placed.groupBy(F.col("whole").alias("at")).agg(*[F.sum(c).alias(c) for c in ("started", "ended")], F.max("top").alias("top"))


def job_load_per_hour(source: DataFrame) -> DataFrame:
    """For each hour in which a job starts or ends: jobs started and ended, the most in
    progress at one moment, and those still open when the hour is over.

    A job is in progress from its creation up to, but not including, its last update.
    Jobs without both times, or with no time between them, are left out."""
    moves = source.where("updated_at > created_at").select(F.inline(F.array(*[
        F.struct(F.col(c).alias("at"), F.lit(s).cast("long").alias("started"), F.lit(1 - s).cast("long").alias("ended"))
        for c, s in (("created_at", 1), ("updated_at", 0))
    ])))
    net = F.col("started") - F.col("ended")
    moments = moves.groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    # The count before a moment held in its hour too, unless the moment begins the hour.
    moments = moments.withColumn("top", F.when(F.col("at") > hour_of(F.col("at")), F.greatest(net, F.lit(0))).otherwise(net))
    hours = join_spans(join_spans(moments, cut_to_seconds(F.col("at"))), hour_of(F.col("at"))).withColumn("year", F.year("at"))
    years = hours.groupBy(F.col("year").alias("at")).agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    # One row a year: the window and the broadcast are small at any number of jobs.
    carried = years.select(F.col("at").alias("year"), open_before(None).alias("carried"))
    found = hours.withColumn("open", open_before("year")).join(F.broadcast(carried), "year").withColumn("open", F.col("open") + F.col("carried"))
    return found.select(
        F.col("at").alias("hour"), "started", "ended", (F.col("open") + F.col("top")).alias("peak"), (F.col("open") + net).alias("open_at_end")
    )


# Expected-result SQL over a table named source_jobs, used by the tests.
JOB_LOAD_PER_HOUR_SQL = """
WITH moves AS (
    SELECT unnest([created_at, updated_at]) AS moment, unnest([1, 0]) AS s, unnest([0, 1]) AS e
    FROM source_jobs WHERE updated_at > created_at
), counted AS (
    SELECT moment, date_trunc('hour', moment) AS hour, sum(s) AS s, sum(e) AS e, sum(sum(s - e)) OVER (ORDER BY moment) AS n
    FROM moves GROUP BY moment
)
SELECT hour, CAST(sum(s) AS BIGINT) AS started, CAST(sum(e) AS BIGINT) AS ended,
       CAST(max(CASE WHEN moment > hour THEN greatest(n, n - s + e) ELSE n END) AS BIGINT) AS peak,
       CAST(arg_max(n, moment) AS BIGINT) AS open_at_end
FROM counted GROUP BY hour
"""
