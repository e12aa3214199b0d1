"""Landed responses of the paged source: retries, the stop rule and records.

A run asks for pages 1..T in order (T from page 1's meta), tries each page
up to five times, and stops at the first page that never succeeds.  Here a
run is evaluated from its landed attempts at once: acceptance per page is an
aggregate, and the stop page is the smallest page whose predecessor was
accepted but which was not, found with a join instead of a sequential walk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.functions.json_text import has_list, json_document, json_field
from jobflow.functions.timestamps import relabel_from, with_iso
from jobflow.session import shared_dir, stored

MAX_TRIES = 5
BLOCK = 10_000


def unique_fetches(fetches: DataFrame) -> DataFrame:
    """Re-delivered copies share a fetch_id; keep one."""
    return fetches.dropDuplicates(["fetch_id"])


def _body(c: str = "body"):
    return F.from_json(F.col(c), "meta STRING, data ARRAY<STRING>")


def is_page(status: Column, document: Column) -> Column:
    """HTTP 200, with a body that is one JSON object holding a ``data`` list."""
    return F.coalesce((status == 200) & has_list(document, ".data"), F.lit(False))


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Adds ``meta_json``, ``records`` (each data element as JSON text),
    ``total_pages`` and ``ok`` (see ``is_page``)."""
    df = fetches.withColumns({"_b": _body(), "_d": json_document(F.col("body"))})
    return df.select(
        *fetches.columns,
        F.col("_b.meta").alias("meta_json"),
        F.col("_b.data").alias("records"),
        is_page(F.col("http_status"), F.col("_d")).alias("ok"),
        json_field(F.col("_d"), ".meta.total_pages", "bigint").alias("total_pages"),
    )


def _id_hashes(document: Column) -> Column:
    """A hash for each record of a page: of its id, or null if that is no text."""
    def hashed(record: Column) -> Column:
        text = F.schema_of_variant(F.try_variant_get(record, "$.id", "variant")) == "STRING"
        return F.when(text, F.xxhash64(F.try_variant_get(record, "$.id", "string")))

    return F.transform(json_field(document, ".data", "array<variant>"), hashed)


def attempt_outcomes(fetches: DataFrame, ids: bool = False) -> DataFrame:
    """One small row per landed attempt: run, page, attempt, fetch_id,
    status, ``ok`` and the meta's ``total_pages``.  Bodies are parsed once
    here and dropped; the result is checkpointed to the shared folder, because
    the acceptance and stop rules read it several times and it is about one
    hundredth of the landed bytes.  With ``ids``, it also has ``id_hashes`` (see
    ``_id_hashes``), and is stored in columns, so that the rules do not read these."""
    df = fetches.select("fetch_id", "execution_id", "page", "attempt", "http_status", json_document(F.col("body")).alias("_d"))
    out = df.select(
        "fetch_id", "execution_id", "page", "attempt", "http_status",
        is_page(F.col("http_status"), F.col("_d")).alias("ok"), json_field(F.col("_d"), ".meta.total_pages", "bigint").alias("total_pages"),
        *([_id_hashes(F.col("_d")).alias("id_hashes")] if ids else []),
    )
    if ids:
        return stored(out, "attempts")
    shared_dir(fetches.sparkSession)
    return out.checkpoint(eager=True)


def accepted_pages(outcomes: DataFrame) -> DataFrame:
    """Per run and page, the first successful attempt among tries 1-5
    (copies of a fetch are the same attempt, so minima ignore them)."""
    good = outcomes.where(F.col("ok") & F.col("attempt").between(1, MAX_TRIES))
    first = good.groupBy("execution_id", "page").agg(
        F.min(F.struct("attempt", "fetch_id", "total_pages")).alias("a")
    )
    return first.select("execution_id", "page", "a.*")


def run_extent(acc: DataFrame) -> DataFrame:
    """Per run with an accepted page: T (page 1's total_pages, null when page
    1 failed), the stop page ``stop`` (first page 1..T without an accepted
    attempt, null when none) and ``run_failed``.  The first gap is found
    with an anti join of "page after an accepted page" against accepted
    pages, so no task walks a whole run."""
    runs_t = acc.where(F.col("page") == 1).select("execution_id", F.col("total_pages").alias("T"))
    pages = acc.select("execution_id", "page")
    runs = pages.select("execution_id").distinct()
    cands = pages.select("execution_id", (F.col("page") + 1).alias("page")).unionByName(
        runs.select("execution_id", F.lit(1).alias("page"))
    )
    missing = cands.join(pages, ["execution_id", "page"], "left_anti")
    stop = missing.groupBy("execution_id").agg(F.min("page").alias("first_gap"))
    ext = runs.join(runs_t, "execution_id", "left").join(stop, "execution_id", "left")
    gap = F.col("first_gap")
    failed = F.col("T").isNull() | (gap <= F.col("T"))
    return ext.select(
        "execution_id",
        "T",
        F.when(failed, F.when(F.col("T").isNull(), F.lit(1)).otherwise(gap)).alias("stop"),
        failed.alias("run_failed"),
    )


def _all_runs(outcomes: DataFrame, acc: DataFrame) -> DataFrame:
    """Run extent for every run with fetches, also runs whose page 1 never
    succeeded (those stop at page 1)."""
    ext = run_extent(acc)
    runs = outcomes.select("execution_id").distinct()
    return runs.join(ext, "execution_id", "left").select(
        "execution_id",
        "T",
        F.coalesce(F.col("stop"), F.when(F.col("T").isNull(), F.lit(1))).alias("stop"),
        F.coalesce(F.col("run_failed"), F.lit(True)).alias("run_failed"),
    )


def taken_fetches(fetches: DataFrame, acc: DataFrame | None = None) -> DataFrame:
    """The accepted fetch of every page a run takes (pages before its stop
    page and within 1..T), with ``run_failed``."""
    acc = acc if acc is not None else accepted_pages(attempt_outcomes(fetches))
    ext = run_extent(acc)
    return acc.join(ext, "execution_id").where(
        (F.col("page") <= F.col("T")) & (F.col("stop").isNull() | (F.col("page") < F.col("stop")))
    ).select("fetch_id", "execution_id", "page", "run_failed")


def page_records(bodies: DataFrame) -> DataFrame:
    """Every element of the ``data`` lists of accepted ``body`` texts: adds
    ``meta_json``, ``position`` (from 0), ``id`` and ``record`` (its JSON text)."""
    kept = [c for c in bodies.columns if c != "body"]
    recs = bodies.withColumn("_b", _body()).select(
        *kept, F.col("_b.meta").alias("meta_json"), F.posexplode(F.col("_b.data")).alias("position", "record")
    )
    return recs.withColumn("id", F.get_json_object("record", "$.id"))


def crawl_records(fetches: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Every record of every taken page, possibly repeated when the fetch
    was landed twice (same fetch_id and position).  Only taken bodies are
    parsed into records; acceptance was decided on small rows."""
    # Stored, the few columns of ``taken`` are known to be small, and the bodies need no shuffle.
    return _records_of(fetches, stored(taken if taken is not None else taken_fetches(fetches), "taken"))


def _records_of(fetches: DataFrame, taken: DataFrame) -> DataFrame:
    recs = page_records(fetches.select("fetch_id", "body").join(taken, "fetch_id"))
    return recs.select(
        "execution_id", F.col("page").cast("int"), F.col("position").cast("int"), "fetch_id", "id", "record",
        F.col("run_failed").cast("boolean"), "meta_json",
    )


def crawl_pages(fetches: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Every record of every accepted page, with its run, page, 0-based
    position, accepting fetch and JSON text; landed copies count once."""
    return crawl_records(fetches, taken).dropDuplicates(["fetch_id", "position"])


def latest_per_id(records: DataFrame) -> DataFrame:
    """When an id arrives more than once the last arrival wins: largest
    fetch_id, then later position.  A hash aggregate with map-side partial
    maxima, no window or sort of the whole input."""
    cols = [c for c in records.columns if c not in ("id", "fetch_id", "position")]
    w = records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("fetch_id", "position", *cols)).alias("w")
    )
    return w.select("id", "w.*")


def latest_records(fetches: DataFrame) -> DataFrame:
    """The last arrival of every id on the taken pages (see ``latest_per_id``).

    A single crawl serves nearly every id once.  There only hashes of the ids are
    shuffled, to find those that came again; all other records stay where they were
    read.  Ids that share a hash are looked at together, and kept apart there.  The
    hashes come from the pass that judges the pages, so bodies are not read for them."""
    attempts = attempt_outcomes(fetches, ids=True)
    taken = stored(taken_fetches(fetches, accepted_pages(attempts)), "taken")
    records = _records_of(fetches, taken)
    if taken.select("execution_id").distinct().count() > 1:
        return latest_per_id(records)
    records = records.where(F.col("id").isNotNull())
    served = attempts.join(taken.select("fetch_id"), "fetch_id").select(F.explode("id_hashes").alias("_h"))
    again = stored(served.groupBy("_h").count().where("count > 1 or _h is null").select("_h"), "repeated")
    if again.isEmpty():
        return records
    # The text of an id that is, say, a number can be the same as that of another id.
    if not again.where("_h is null").isEmpty():
        return latest_per_id(records)
    hashed = records.withColumn("_h", F.xxhash64("id"))
    once, more = (hashed.join(again, "_h", how).drop("_h") for how in ("left_anti", "left_semi"))
    return once.unionByName(latest_per_id(more))


def fetch_attempt_summary(fetches: DataFrame) -> DataFrame:
    parsed = parse_fetches(unique_fetches(fetches))
    st = F.col("http_status")
    good = F.col("ok") & F.col("attempt").between(1, MAX_TRIES)
    agg = parsed.groupBy("execution_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(st == 429).cast("long").alias("throttled"),
        F.count_if(st == 500).cast("long").alias("server_errors"),
        F.count_if((st == 200) & ~F.col("ok")).cast("long").alias("bad_bodies"),
        F.min(F.when(good, F.struct("attempt", "fetch_id", F.size("records").alias("n")))).alias("acc"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return agg.select(
        "execution_id", "page", "attempts", "throttled", "server_errors", "bad_bodies",
        F.col("acc.attempt").cast("int").alias("accepted_attempt"),
        F.col("acc.n").cast("int").alias("record_count"),
        "first_fetched_at", "last_landed_at",
    )


def crawl_repeats(fetches: DataFrame) -> DataFrame:
    """Ids served more than once within one crawl."""
    r = crawl_pages(fetches).where(F.col("id").isNotNull())
    g = r.groupBy("execution_id", "id").agg(
        F.count(F.lit(1)).alias("appearances"), F.min("page").alias("first_page"), F.max("page").alias("last_page")
    )
    return g.where(F.col("appearances") > 1)


def stale_arrivals(fetches: DataFrame) -> DataFrame:
    """Ids whose winning (last-arriving) record is older by updated_at than
    another accepted record of the same id."""
    r = crawl_pages(fetches).where(F.col("id").isNotNull())
    r = with_iso(r, "_u", F.get_json_object("record", "$.updated_at"))
    upd = F.timestamp_add("MINUTE", -F.col("_u.offset_minutes"), relabel_from(F.col("_u")))
    r = r.withColumn("upd", upd).drop("_u")
    g = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("fetch_id", "position", "upd")).alias("win"),
        F.collect_list(F.struct("fetch_id", "position", "upd")).alias("_all"),
    ).where(F.col("n") >= 2)
    # Records per id are few (one per crawl that served it), so the list is small.
    others = F.filter("_all", lambda s: ~((s["fetch_id"] == F.col("win.fetch_id")) & (s["position"] == F.col("win.position"))))
    latest = F.array_max(F.transform(others, lambda s: F.struct(s["upd"].alias("upd"), s["fetch_id"].alias("fetch_id"))))
    out = g.select("id", F.col("win.fetch_id").alias("winner_fetch_id"), F.col("win.upd").alias("winner_updated_at"), latest.alias("l"))
    later = F.col("l.upd").isNotNull() & (F.col("winner_updated_at").isNull() | (F.col("l.upd") > F.col("winner_updated_at")))
    return out.where(later).select(
        "id", "winner_fetch_id", "winner_updated_at",
        F.col("l.upd").alias("latest_updated_at"), F.col("l.fetch_id").alias("latest_fetch_id"),
    )


def pages_to_refetch(fetches: DataFrame) -> DataFrame:
    """For runs stopped at a failing page f: pages f..max(f, T)."""
    outcomes = attempt_outcomes(fetches)
    acc = accepted_pages(outcomes)
    runs = _all_runs(outcomes, acc).where(F.col("run_failed"))
    first = F.col("stop").cast("long")
    last = F.greatest(first, F.coalesce(F.col("T"), first))
    # Two-level expansion keeps every generated array at most BLOCK long,
    # however many pages a stopped run still has to fetch.
    blocks = runs.select(
        "execution_id", first.alias("f"), last.alias("l"),
        F.explode(F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK))).alias("b"),
    )
    lo = F.greatest(F.col("f"), F.col("b") * BLOCK)
    hi = F.least(F.col("l"), F.col("b") * BLOCK + (BLOCK - 1))
    pages = blocks.select("execution_id", F.explode(F.sequence(lo, hi)).alias("page"))
    return pages.select("execution_id", F.col("page").cast("int"))


def crawl_run_summary(fetches: DataFrame) -> DataFrame:
    """Per ingestion run: the page count its page 1 announced, the pages it
    took, the records and distinct ids they held, the page it stopped at
    (null when it finished) and whether it failed."""
    outcomes = attempt_outcomes(fetches)
    acc = accepted_pages(outcomes)
    runs = _all_runs(outcomes, acc)
    taken_rows = taken_fetches(fetches, acc)
    taken = taken_rows.groupBy("execution_id").agg(F.count(F.lit(1)).alias("pages_taken"))
    recs = crawl_pages(fetches, taken_rows)
    per_run = recs.groupBy("execution_id").agg(F.count(F.lit(1)).alias("records"))
    # Distinct ids per run: one partial-aggregated pass over (run, id) pairs.
    exact_ids = recs.where(F.col("id").isNotNull()).groupBy("execution_id", "id").count().groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("distinct_ids")
    )
    return (
        runs.join(taken, "execution_id", "left")
        .join(per_run, "execution_id", "left")
        .join(exact_ids, "execution_id", "left")
        .select(
            "execution_id",
            F.col("T").alias("total_pages"),
            F.coalesce(F.col("pages_taken"), F.lit(0)).cast("long").alias("pages_taken"),
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"),
            F.when(F.col("run_failed"), F.col("stop")).cast("int").alias("stopped_at_page"),
            "run_failed",
        )
    )
