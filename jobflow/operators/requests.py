"""Logged dashboard searches: normalise, validate, count and page them.

A request's filters follow the search service: a date filter needs both
bounds, offsets are dropped, status is upper-cased, the workspace id may be
typed in any common UUID spelling.  A request is rejected when both bounds
are given and one is invalid, when a given workspace id is not a UUID, or
when the page size or index is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobflow.functions.ids import canonical_uuid
from jobflow.functions.timestamps import given, relabel_from, with_iso
from jobflow.operators.plan import where_computed
from jobflow.operators.ranking import row_number_within
from jobflow.session import shared_dir

PAGE_SIZES = (5, 10, 20)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed, canonical filter arguments and their validity."""
    df = with_iso(with_iso(requests, "_s", F.col("start_date")), "_e", F.col("end_date"))
    start_given, end_given = given(F.col("start_date")), given(F.col("end_date"))
    ws_given, st_given = given(F.col("workspace_id")), given(F.col("status"))
    start_ts = F.when(start_given, relabel_from(F.col("_s")))
    end_ts = F.when(end_given, relabel_from(F.col("_e")))
    df = df.select(
        "*",
        start_given.alias("start_given"),
        end_given.alias("end_given"),
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
        F.when(start_given, start_ts.isNotNull()).alias("start_valid"),
        F.when(end_given, end_ts.isNotNull()).alias("end_valid"),
        ws_given.alias("ws_given"),
        F.when(ws_given, canonical_uuid(F.col("workspace_id"))).alias("ws"),
        F.when(st_given, F.upper(F.col("status"))).alias("st"),
    ).drop("_s", "_e")
    dated = F.col("start_given") & F.col("end_given")
    reason = (
        F.when(dated & ~F.col("start_valid"), F.lit("bad_start"))
        .when(dated & ~F.col("end_valid"), F.lit("bad_end"))
        .when(F.col("ws_given") & F.col("ws").isNull(), F.lit("bad_workspace"))
        .when(~F.coalesce(F.col("page_size").isin(*PAGE_SIZES), F.lit(False)), F.lit("bad_page_size"))
        .when(F.coalesce(F.col("page_index") < 1, F.lit(True)), F.lit("bad_page_index"))
    )
    return df.withColumn("dated", dated).withColumn("reason", reason)


def relabel_search_bounds(requests: DataFrame) -> DataFrame:
    n = normalize_requests(requests)
    return n.where(F.col("start_given") | F.col("end_given")).select(
        "request_id", "start_ts", "start_valid", "end_ts", "end_valid"
    )


def canonical_workspace_ids(requests: DataFrame) -> DataFrame:
    return requests.where(given(F.col("workspace_id"))).select(
        "request_id",
        canonical_uuid(F.col("workspace_id")).alias("canonical"),
        canonical_uuid(F.col("workspace_id")).isNotNull().alias("valid"),
    )


def invalid_search_requests(requests: DataFrame) -> DataFrame:
    n = normalize_requests(requests)
    return where_computed(n, "reason", F.col("reason").isNotNull()).select("request_id", "reason")


def valid_requests(requests: DataFrame) -> DataFrame:
    return where_computed(normalize_requests(requests), "reason", F.col("reason").isNull())


# --- counting matches without pairing requests with gold rows --------------
#
# Each request filters on a level: which of workspace and status it gives.
# Gold rows are counted once per level under that level's key, so a request
# looks up one key.  Undated requests take the key's total.  Dated ones take
# P(hi, inclusive) - P(lo, exclusive), where P(x) counts the key's rows
# created up to x; P is the sum of three prefix lookups: days before x's day
# (a per-key running count over a dense day calendar, joined on day), then
# minutes before x's minute in that day and rows up to x in that minute
# (lookup points sorted among data points inside one key-day or key-minute
# window partition).  No task holds a large share of the table, and no
# window holds all lookups of a busy key.

_KEY = ["_lvl", "_kw", "_ks"]


def _level_keys(ws: Column, st: Column) -> Column:
    """Array of (level, workspace key, status key) a gold row counts under."""
    return F.array(
        F.struct(F.lit(0).alias("_lvl"), ws.alias("_kw"), st.alias("_ks")),
        F.struct(F.lit(1).alias("_lvl"), ws.alias("_kw"), F.lit(None).cast("string").alias("_ks")),
        F.struct(F.lit(2).alias("_lvl"), F.lit(None).cast("string").alias("_kw"), st.alias("_ks")),
        F.struct(F.lit(3).alias("_lvl"), F.lit(None).cast("string").alias("_kw"), F.lit(None).cast("string").alias("_ks")),
    )


def _request_level(df: DataFrame) -> DataFrame:
    has_ws, has_st = F.col("ws").isNotNull(), F.col("st").isNotNull()
    lvl = F.when(has_ws & has_st, 0).when(has_ws, 1).when(has_st, 2).otherwise(3)
    return df.withColumn("_lvl", lvl).withColumn("_kw", F.col("ws")).withColumn("_ks", F.col("st"))


def _gold_points(gold: DataFrame) -> DataFrame:
    """Gold counted per (level key, creation time), null workspace or status
    never matching a given filter."""
    g = gold.groupBy(
        F.col("id_workspace").alias("w"), F.col("status_processamento").alias("s"), F.col("data_criacao").alias("t")
    ).agg(F.count(F.lit(1)).alias("n"))
    x = g.select("t", "n", F.explode(_level_keys(F.col("w"), F.col("s"))).alias("k")).select("k.*", "t", "n")
    keep = F.when(F.col("_lvl") == 0, F.col("_kw").isNotNull() & F.col("_ks").isNotNull()).when(
        F.col("_lvl") == 1, F.col("_kw").isNotNull()
    ).when(F.col("_lvl") == 2, F.col("_ks").isNotNull()).otherwise(F.lit(True))
    return x.where(keep)


def _prefix(points: DataFrame, queries: DataFrame, part: list[str], order: str) -> DataFrame:
    """For each query row (part, order value, tie, qid) the sum of point
    weights in the same partition ordered before it; points carry tie 1."""
    p = points.select(*part, F.col(order), F.lit(1).alias("_tie"), F.col("n"), F.lit(None).cast("string").alias("_qid"))
    q = queries.select(*part, F.col(order), F.col("_tie"), F.lit(0).cast("long").alias("n"), F.col("_qid"))
    w = Window.partitionBy(*part).orderBy(order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    u = p.unionByName(q).withColumn("_acc", F.sum("n").over(w))
    return u.where(F.col("_qid").isNotNull()).select("_qid", "_acc")


def _days_before(days: DataFrame, q: DataFrame) -> DataFrame:
    """For each lookup point, the key's rows created on days before the
    point's day.  Per key, a dense calendar over the key's span of days
    carries the running count (a window over days only, bounded by the
    span); lookups join it on (key, day), so no window holds the lookups of
    a busy key.  Days before the span count 0, days after it count all."""
    span = days.groupBy(*_KEY).agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"), F.sum("n").alias("_all"))
    wanted = q.select(*_KEY).distinct()
    keys = [span[c].eqNullSafe(wanted[c]) for c in _KEY]
    used = span.join(wanted, keys, "left_semi")
    cal = used.select(*_KEY, F.explode(F.sequence("_d0", "_d1")).alias("day"))
    dn = days.select(*[F.col(c).alias(f"_n{c}") for c in _KEY], F.col("day").alias("_nday"), F.col("n").alias("_nn"))
    cal = cal.join(dn, [cal[c].eqNullSafe(dn[f"_n{c}"]) for c in _KEY] + [cal["day"] == dn["_nday"]], "left").select(
        *_KEY, "day", F.coalesce(F.col("_nn"), F.lit(0)).alias("n")
    )
    before = Window.partitionBy(*_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cal = cal.withColumn("_acc", F.coalesce(F.sum("n").over(before), F.lit(0)))
    qs = q.select(*[F.col(c).alias(f"_q{c}") for c in _KEY], F.col("day").alias("_qday"), "_qid")
    sp = used.select(*[F.col(c).alias(f"_s{c}") for c in _KEY], "_d0", "_d1", "_all")
    j = qs.join(sp, [qs[f"_q{c}"].eqNullSafe(sp[f"_s{c}"]) for c in _KEY], "left")
    cj = cal.select(*[F.col(c).alias(f"_c{c}") for c in _KEY], F.col("day").alias("_cday"), "_acc")
    j = j.join(cj, [j[f"_q{c}"].eqNullSafe(cj[f"_c{c}"]) for c in _KEY] + [j["_qday"] == cj["_cday"]], "left")
    acc = (
        F.when(F.col("_d0").isNull() | (F.col("_qday") < F.col("_d0")), F.lit(0))
        .when(F.col("_qday") > F.col("_d1"), F.col("_all"))
        .otherwise(F.col("_acc"))
    )
    return j.select("_qid", acc.cast("long").alias("_acc"))


def gold_points(gold: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Gold counted per filter level, key and creation time, checkpointed to
    the shared folder: the lookup table of ``answer_search_requests``, worth
    building once when many batches of requests are answered against the
    same gold.  With ``wanted``, only for the filter keys it holds."""
    shared_dir(gold.sparkSession)
    points = _gold_points(gold)
    return (_with_wanted_keys(points, wanted) if wanted is not None else points).checkpoint(eager=True)


def _with_wanted_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    keys = wanted.select(*[F.col(c).alias(f"_wanted{c}") for c in _KEY]).distinct()
    return rows.join(keys, [rows[c].eqNullSafe(keys[f"_wanted{c}"]) for c in _KEY], "left_semi")


def answer_search_requests(requests: DataFrame, gold: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Match count of every valid request, 0 when nothing matches.

    The normalised requests and the gold points are each read by several
    branches of the plan, so both are checkpointed once to the shared folder
    instead of being recomputed from the scans per branch; ``points`` may be
    passed in from ``gold_points`` to reuse them across calls."""
    shared_dir(requests.sparkSession)
    req = _request_level(valid_requests(requests)).checkpoint(eager=True)
    return _count_matches(req, points if points is not None else gold_points(gold, req))


def explain_empty_searches(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """For every valid request without a match, how many jobs it finds once its
    dates, its status or its workspace is dropped; null for a filter that it does
    not have.

    Each request without a match becomes up to three requests that lack a filter, and
    these are counted like any other, so no request meets gold rows."""
    shared_dir(requests.sparkSession)
    req = _request_level(valid_requests(requests)).checkpoint(eager=True)
    filters = {"dates": F.col("dated"), "status": F.col("st").isNotNull(), "workspace": F.col("ws").isNotNull()}
    found = _count_matches(req, gold_points(gold, req)).where("matches = 0").select("request_id")
    empty = req.join(found, "request_id", "left_semi").checkpoint(eager=True)
    fewer = empty.withColumn("_dropped", F.explode(F.array_compact(F.array(*[F.when(given_, F.lit(n)) for n, given_ in filters.items()]))))
    fewer = fewer.withColumns({
        "request_id": F.concat_ws("/", "request_id", "_dropped"),
        "dated": F.col("dated") & (F.col("_dropped") != "dates"),
        "st": F.when(F.col("_dropped") != "status", F.col("st")), "ws": F.when(F.col("_dropped") != "workspace", F.col("ws")),
    })
    fewer = _request_level(fewer).checkpoint(eager=True)
    counts = _count_matches(fewer, gold_points(gold, fewer)).select(
        F.split_part("request_id", F.lit("/"), F.lit(1)).cast("long").alias("request_id"), F.split_part("request_id", F.lit("/"), F.lit(2)).alias("_dropped"), "matches"
    )
    wide = counts.groupBy("request_id").agg(*[F.max(F.when(F.col("_dropped") == n, F.col("matches"))).alias(f"without_{n}") for n in filters])
    return empty.select("request_id").join(wide, "request_id", "left")


def _count_matches(req: DataFrame, pts: DataFrame) -> DataFrame:
    """request_id and matches of requests with a filter level, from gold points."""
    undated = req.where(~F.col("dated"))
    totals = pts.groupBy(*_KEY).agg(F.sum("n").alias("total"))
    # Null keys of the request levels are join keys too, hence null-safe.
    cond = [undated[c].eqNullSafe(totals[c]) for c in _KEY]
    a = undated.join(totals, cond, "left").select(
        undated["request_id"], F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("matches")
    )

    dated = req.where(F.col("dated"))
    q = dated.select(
        *_KEY, "request_id",
        F.explode(F.array(
            F.struct(F.lit("hi").alias("side"), F.col("end_ts").alias("x"), F.lit(2).alias("_tie")),
            F.struct(F.lit("lo").alias("side"), F.col("start_ts").alias("x"), F.lit(0).alias("_tie")),
        )).alias("b"),
    ).select(*_KEY, "request_id", "b.*")
    q = q.select(
        *_KEY, "request_id", "side", "_tie", F.col("x").alias("t"),
        F.to_date("x").alias("day"), (F.hour("x") * 60 + F.minute("x")).alias("minute"),
        F.concat_ws(":", F.col("request_id").cast("string"), F.col("side")).alias("_qid"),
    )
    tp = pts.where(F.col("t").isNotNull()).select(
        *_KEY, "t", "n", F.to_date("t").alias("day"), (F.hour("t") * 60 + F.minute("t")).alias("minute")
    )
    days = tp.groupBy(*_KEY, "day").agg(F.sum("n").alias("n"))
    minutes = tp.groupBy(*_KEY, "day", "minute").agg(F.sum("n").alias("n"))
    before_day = _days_before(days, q)
    before_min = _prefix(minutes, q.withColumn("_tie", F.lit(0)), _KEY + ["day"], "minute")
    in_minute = _prefix(tp, q, _KEY + ["day", "minute"], "t")
    parts = before_day.unionByName(before_min).unionByName(in_minute)
    p = parts.groupBy("_qid").agg(F.sum("_acc").alias("p"))
    sides = q.select("request_id", "side", "_qid").join(p, "_qid", "left")
    d = sides.groupBy("request_id").agg(
        F.sum(F.when(F.col("side") == "hi", F.coalesce("p", F.lit(0))).otherwise(-F.coalesce(F.col("p"), F.lit(0)))).alias("m")
    ).select("request_id", F.greatest(F.col("m"), F.lit(0)).cast("long").alias("matches"))
    return a.unionByName(d)


def search_request_pages(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """The requested page of every valid request's matches in job-id order.

    Undated requests: gold rows are numbered in id order within each filter
    key (skew-safe, see ``row_number_within``), and each request looks up
    only its page's positions, so no request is paired with a key's rows.
    Dated requests: see ``_dated_pages``.
    """
    shared_dir(requests.sparkSession)
    # Both branches read these; checkpoint once rather than rescan per branch.
    req = _request_level(valid_requests(requests)).select(
        "request_id", *_KEY, "dated", "start_ts", "end_ts", *[F.col(c).cast("long").alias(c) for c in ("page_size", "page_index")]
    ).checkpoint(eager=True)
    first = (F.col("page_index") - 1) * F.col("page_size") + 1
    last = F.col("page_index") * F.col("page_size")
    pts = _with_wanted_keys(_gold_rows(gold), req).checkpoint(eager=True)

    numbered = row_number_within(_with_wanted_keys(pts, req.where(~F.col("dated"))), _KEY, [F.col("id_enriquecimento").asc()], name="_rk")
    und = req.where(~F.col("dated")).select("request_id", *_KEY, F.explode(F.sequence(first, last)).alias("_rk"))
    n = numbered.select(*[F.col(c).alias(f"_n{c}") for c in _KEY], F.col("_rk").alias("_nrk"), "id_enriquecimento")
    cond = [und[c].eqNullSafe(n[f"_n{c}"]) for c in _KEY] + [und["_rk"] == n["_nrk"]]
    a = und.join(n, cond).select("request_id", F.col("_rk").cast("long").alias("position"), "id_enriquecimento")

    dreq = req.where(F.col("dated") & (F.col("start_ts") <= F.col("end_ts")))
    d = _dated_pages(dreq, _with_wanted_keys(pts, dreq), first, last)
    return a.unionByName(d)


# Calendar buckets, coarse to fine: name and length in seconds.
_UNITS = [("day", 86400), ("hour", 3600), ("minute", 60), ("second", 1)]


def _trunc(ts: Column, unit: str) -> Column:
    """Start of the calendar ``unit`` holding TIMESTAMP_NTZ ``ts``."""
    z = F.lit(0)
    h = F.hour(ts) if unit in ("hour", "minute", "second") else z
    m = F.minute(ts) if unit in ("minute", "second") else z
    sec = F.second(ts) if unit == "second" else z
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), h, m, sec.cast("decimal(8,6)"))


def _plus(ts: Column, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), ts)


def _whole(b: Column, length: int, lo: Column, hi_x: Column) -> Column:
    """Bucket [b, b + length) lies wholly inside [lo, hi_x)."""
    return (b >= lo) & (_plus(b, length) <= hi_x)


def _dated_pages(dreq: DataFrame, pts: DataFrame, first: Column, last: Column) -> DataFrame:
    """Pages of requests with a date range, without pairing a request with
    the rows of its filter key.

    The range [lo, hi] is cut into the coarsest whole calendar buckets: whole
    days, then whole hours, minutes and seconds next to its two ends, and at
    most two partial seconds at the ends.  Every row of a whole bucket
    matches, so only its first ``e`` rows by id (``e`` = the page's last
    position) can be on the page: rows are numbered by id within (filter
    key, bucket) with the skew-safe per-key numbering, and a request joins
    ranks 1..min(e, bucket size).  Only rows of the two end seconds are
    compared with the bounds.  A request therefore meets at most
    (buckets x e) rows plus two seconds of rows, whatever the table size.
    """
    lo, hi = F.col("start_ts"), F.col("end_ts")
    hi_x = F.timestamp_add("MICROSECOND", F.lit(1), hi)
    r = dreq.select("request_id", *_KEY, "start_ts", "end_ts", last.alias("_e"), first.alias("_s"))

    units = []
    for i, (unit, length) in enumerate(_UNITS):
        if i == 0:
            a = _trunc(lo, unit)
            a = F.when(a < lo, _plus(a, length)).otherwise(a)
            b = _plus(_trunc(hi_x, unit), -length)
            seqs = [F.when(a <= b, F.sequence(a, b, F.expr(f"INTERVAL {length} SECOND")))]
        else:
            parent, plen = _UNITS[i - 1]
            seqs = []
            for edge in (lo, F.timestamp_add("MICROSECOND", F.lit(-1), hi_x)):
                p0 = _trunc(edge, parent)
                a = F.greatest(_trunc(lo, unit), p0)
                a = F.when(a < lo, _plus(a, length)).otherwise(a)
                b = _plus(F.least(_trunc(hi_x, unit), _plus(p0, plen)), -length)
                seqs.append(F.when(a <= b, F.sequence(a, b, F.expr(f"INTERVAL {length} SECOND"))))
        all_b = F.array_distinct(F.flatten(F.array(*[F.coalesce(x, F.array().cast("array<timestamp_ntz>")) for x in seqs])))
        u = r.select("request_id", *_KEY, "start_ts", "end_ts", "_e", "_s", F.lit(unit).alias("_unit"), F.explode(all_b).alias("_b"))
        # Keep a bucket only when no coarser bucket holding it is whole too.
        covered = F.lit(False)
        for coarser, clen in _UNITS[:i]:
            covered = covered | _whole(_trunc(F.col("_b"), coarser), clen, lo, hi_x)
        units.append(u.where(_whole(F.col("_b"), length, lo, hi_x) & ~covered))
    whole = units[0]
    for u in units[1:]:
        whole = whole.unionByName(u)

    bucketed = pts.where(F.col("data_criacao").isNotNull()).select(
        "id_enriquecimento", "data_criacao", *_KEY,
        F.explode(F.array(*[F.struct(F.lit(u).alias("_unit"), _trunc(F.col("data_criacao"), u).alias("_b")) for u, _ in _UNITS])).alias("x"),
    ).select("id_enriquecimento", "data_criacao", *_KEY, "x.*")
    # Only buckets some request uses as a whole bucket need sizes and ranks.
    bk = _KEY + ["_unit", "_b"]
    needed = whole.select(*[F.col(c).alias(f"_w{c}") for c in bk]).distinct()
    used = bucketed.join(needed, [bucketed[c].eqNullSafe(needed[f"_w{c}"]) for c in bk], "left_semi")
    ranked = row_number_within(used, bk, [F.col("id_enriquecimento").asc()], name="_rk")
    sizes = used.groupBy(*bk).agg(F.count(F.lit(1)).alias("_n"))
    sz = sizes.select(*[F.col(c).alias(f"_z{c}") for c in _KEY + ["_unit", "_b"]], "_n")
    # The two end seconds, unless a whole bucket already covers them.
    ends = r.select(
        "request_id", *_KEY, "start_ts", "end_ts",
        F.explode(F.array_distinct(F.array(_trunc(lo, "second"), _trunc(hi, "second")))).alias("_b"),
    )
    covered = F.lit(False)
    for unit, length in _UNITS:
        covered = covered | _whole(_trunc(F.col("_b"), unit), length, lo, hi_x)
    ends = ends.where(~covered)
    sec_rows = bucketed.where(F.col("_unit") == F.lit("second")).select(
        *[F.col(c).alias(f"_y{c}") for c in _KEY + ["_b"]], "id_enriquecimento", "data_criacao"
    )
    from_ends = ends.join(sec_rows, [ends[c].eqNullSafe(sec_rows[f"_y{c}"]) for c in _KEY + ["_b"]]).where(
        F.col("data_criacao").between(F.col("start_ts"), F.col("end_ts"))
    ).select("request_id", "id_enriquecimento")

    w = whole.join(sz, [whole[c].eqNullSafe(sz[f"_z{c}"]) for c in _KEY + ["_unit", "_b"]])
    # A page past the last match has no rows: its request needs no ranks at all.
    sums = [df.groupBy("request_id").agg(n.alias("_m")) for df, n in ((w, F.sum("_n")), (from_ends, F.count("*")))]
    matches = sums[0].unionByName(sums[1]).groupBy("request_id").agg(F.sum("_m").alias("_m"))
    w = w.join(matches, "request_id").where(F.col("_m") >= F.col("_s"))
    w = w.select("request_id", *_KEY, "_unit", "_b", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("_e").cast("long"), F.col("_n")))).alias("_rk"))
    rk = ranked.select(*[F.col(c).alias(f"_y{c}") for c in _KEY + ["_unit", "_b", "_rk"]], "id_enriquecimento")
    from_whole = w.join(rk, [w[c].eqNullSafe(rk[f"_y{c}"]) for c in _KEY + ["_unit", "_b", "_rk"]]).select(
        "request_id", "id_enriquecimento"
    )

    cands = from_whole.unionByName(from_ends).join(r.select("request_id", "_s", "_e"), "request_id")
    win = Window.partitionBy("request_id").orderBy("id_enriquecimento")
    pos = cands.withColumn("position", F.row_number().over(win).cast("long"))
    return pos.where(F.col("position").between(F.col("_s"), F.col("_e"))).select("request_id", "position", "id_enriquecimento")


def _gold_rows(gold: DataFrame) -> DataFrame:
    """Each gold row once per filter level it can match."""
    x = gold.select(
        "id_enriquecimento", "data_criacao",
        F.explode(_level_keys(F.col("id_workspace"), F.col("status_processamento"))).alias("k"),
    ).select("id_enriquecimento", "data_criacao", "k.*")
    keep = F.when(F.col("_lvl") == 0, F.col("_kw").isNotNull() & F.col("_ks").isNotNull()).when(
        F.col("_lvl") == 1, F.col("_kw").isNotNull()
    ).when(F.col("_lvl") == 2, F.col("_ks").isNotNull()).otherwise(F.lit(True))
    return x.where(keep)
