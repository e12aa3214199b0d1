"""Session-level helpers: where jobs keep their tables, and the run clock."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so every
    executor and a restarted driver see the same files.  Only a local
    session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
            )
        d = tempfile.mkdtemp(prefix="jobflow-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/jobflow/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read again: computed once, compressed,
    and with a size that the planner knows."""
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_clock(now: str | _dt.datetime | None = None) -> str:
    """One load time for a whole run, in whole seconds of UTC wall time, as
    ``yyyy-MM-dd HH:mm:ss`` text (cast to TIMESTAMP_NTZ where used)."""
    if now is None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


_last_id = [0]


def new_execution_id() -> str:
    """A numeric-text run id, unique within the process (never used for
    ordering)."""
    n = max(int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1_000_000), _last_id[0] + 1)
    _last_id[0] = n
    return str(n)
