"""The dashboard's job search over gold: date, status and workspace filters.

Arguments are normalised once on the driver into literals, so the filters
reach the Parquet scan as pushed predicates.  Rules kept from the search
service: a date range applies only when both bounds are given, offsets are
dropped rather than applied, and the status argument is upper-cased but not
translated (so ``COMPLETED`` matches nothing).  An empty string means "not
given"; an argument that cannot be read raises ``ValueError``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.functions.timestamps import ISO_PATTERN
from jobflow.operators.ranking import global_row_number
from jobflow.schemas import GOLD_COLUMNS

_ISO = re.compile(ISO_PATTERN)
_HEX32 = re.compile(r"[0-9A-Fa-f]{32}")


def _given(v: str | None) -> bool:
    return v is not None and v != ""


def parse_bound(text: str) -> _dt.datetime:
    """Wall time named by ISO text, offset dropped (the Column rule, on the
    driver for one argument)."""
    m = _ISO.fullmatch(text)
    if not m:
        raise ValueError(f"not an ISO 8601 date: {text!r}")
    g = m.groups()
    y, mo, d = (g[0] or g[3]), (g[1] or g[4]), (g[2] or g[5])
    h, mi, s = int(g[6] or 0), int(g[7] or 0), int(g[8] or 0)
    frac = int((g[9] or "")[:6].ljust(6, "0"))
    if s >= 60:
        raise ValueError(f"not an ISO 8601 date: {text!r}")
    try:
        return _dt.datetime(int(y), int(mo), int(d), h, mi, s, frac)
    except ValueError as exc:
        raise ValueError(f"not an ISO 8601 date: {text!r}") from exc


def canonical_workspace(text: str) -> str:
    """Canonical 8-4-4-4-12 lower-case form of a UUID argument."""
    s = text.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if not _HEX32.fullmatch(s):
        raise ValueError(f"not a UUID: {text!r}")
    h = s.lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def _ntz(ts: _dt.datetime):
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def filter_created(gold: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows created between both bounds inclusive; no filter unless both are
    given.  The dashboard sends the end date's midnight, so most of the last
    day is outside the range; that is kept as the service behaves."""
    if not (_given(start) and _given(end)):
        return gold
    lo, hi = parse_bound(start), parse_bound(end)
    return gold.where(F.col("data_criacao").between(_ntz(lo), _ntz(hi)))


def filter_status(gold: DataFrame, status: str | None) -> DataFrame:
    """Rows whose status equals the upper-cased argument exactly."""
    if not _given(status):
        return gold
    return gold.where(F.col("status_processamento") == F.lit(status.upper()))


def filter_workspace(gold: DataFrame, workspace_id: str | None) -> DataFrame:
    """Rows of one workspace; the id may be typed in any common UUID form."""
    if not _given(workspace_id):
        return gold
    return gold.where(F.col("id_workspace") == F.lit(canonical_workspace(workspace_id)))


def search_jobs(
    gold: DataFrame,
    start: str | None = None,
    end: str | None = None,
    status: str | None = None,
    workspace_id: str | None = None,
) -> DataFrame:
    """AND of whichever filters are given; no order, no limit."""
    out = filter_created(gold, start, end)
    out = filter_status(out, status)
    return filter_workspace(out, workspace_id)


# Page sizes the dashboard's pager offers.
PAGE_SIZES = (5, 10, 20)


def page_results(jobs: DataFrame, page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of ``jobs`` in job-id order,
    with their 1-based ``position``; ``size`` is one the pager offers."""
    if page < 1 or size not in PAGE_SIZES:
        raise ValueError(f"page must be >= 1 and size one of {PAGE_SIZES}")
    lo, hi = (page - 1) * size + 1, page * size
    order = [F.col("id_enriquecimento").asc()]
    if hi <= 100_000:
        # A bounded top-k: TakeOrderedAndProject keeps at most hi rows per task.
        head = jobs.orderBy(*order).limit(hi)
        ranked = head.withColumn("position", F.row_number().over(_w(order)).cast("long"))
    else:
        ranked = global_row_number(jobs, order, name="position")
    return ranked.where(F.col("position") >= lo).select(*GOLD_COLUMNS, F.col("position").cast("long"))


def _w(order):
    from pyspark.sql import Window

    return Window.orderBy(*order)


# Expected-result SQL over a table named gold_jobs, used by the tests.
FILTER_STATUS_SQL = "SELECT * FROM gold_jobs WHERE status_processamento = 'CONCLUIDO'"

FILTER_CREATED_SQL = """
SELECT * FROM gold_jobs
WHERE data_criacao BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-03-09 00:00:00'
"""
