"""State history, run audits and outages against sequential Python versions."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

from jobflow import schemas
from jobflow.operators import crawl as C
from jobflow.operators.history import STATE, job_state_history
from jobflow.operators.runs import audit_refresh_runs, refresh_outages

T = dt.datetime(2026, 4, 1)


def walk(fetches) -> list:
    """The history, by walking over all records in the order served."""
    times = {r["fetch_id"]: r["fetched_at"] for r in fetches.collect()}
    states = defaultdict(list)
    for r in sorted(C.crawl_pages(fetches).collect(), key=lambda r: (r["fetch_id"], r["position"])):
        record = json.loads(r["record"])
        if record.get("id") is None:
            continue
        state = tuple(record.get(c) for c in STATE)
        state = tuple((v if isinstance(v, int) else None) if c == "total_contacts" else v for c, v in zip(STATE, state))
        own = states[record["id"]]
        if not own or own[-1][0] != state:
            own.append((state, times[r["fetch_id"]]))
    return sorted(
        (i, n, *(str(v) for v in state), since, str(own[n][1] if n < len(own) else None))
        for i, own in states.items() for n, (state, since) in enumerate(own, 1)
    )


def history(fetches) -> list:
    return sorted((r[0], r[1], *(str(v) for v in r[2:9]), r[9], str(r[10])) for r in job_state_history(fetches).collect())


def test_history_with_a_returning_state(spark):
    # Made-up records: one job is served many times, and returns to its first state.
    def page(n, *records):
        body = json.dumps({"meta": {"current_page": 1, "total_pages": 1}, "data": list(records)})
        return (n, str(n), 1, 100, 1, 200, T + dt.timedelta(hours=n), T, body)

    job = lambda **k: {"id": "a", "status": "PROCESSING", "total_contacts": 5, **k}
    rows = [page(1, job(), job(extra=1), {"id": None}, {"status": "x"}), page(2, job(status="FAILED")), page(3, job(status=None)), page(4, job()), page(4, job())]
    rows += [page(10 + i, job(total_contacts="many" if i % 2 else None)) for i in range(40)]
    fetches = spark.createDataFrame(rows, schemas.PAGE_FETCHES)
    found = history(fetches)
    assert [(r[1], r[6], r[4]) for r in found] == [(1, "PROCESSING", "5"), (2, "FAILED", "5"), (3, "None", "5"), (4, "PROCESSING", "5"), (5, "PROCESSING", "None")]
    assert [r[-1] for r in found[:-1]] == [str(r[-2]) for r in found[1:]] and found[-1][-1] == "None"


def made_up_events(n: int) -> list:
    rng, rows, event = random.Random(n), [], 0

    def add(run, parent, kind, status, minute, count=None):
        nonlocal event
        event += 1
        rows.append((event, run, parent, kind, status, T + dt.timedelta(minutes=minute), count))

    for i in range(n):
        start, run = 10 * (i - rng.randint(0, 2)), str(i)
        if rng.random() < 0.95:
            add(run, None, "pipeline", "RUNNING", start)
        for k in range(rng.choice([0, 1, 1, 1, 2])):
            child = f"{i}-{k}"
            if rng.random() < 0.9:
                add(child, run, "ingestion", "RUNNING", start + k)
            add(child, run, "ingestion", rng.choice(["SUCCESS", "SUCCESS", "FAILED"]), start + rng.randint(-1, 4))
        end = rng.choice(["SUCCESS", "SUCCESS", "FAILED", None])
        if end:
            add(run, None, "pipeline", end, start + 5, rng.choice([None, 100 + i, 90 + i]) if end == "SUCCESS" else None)
    rows += rng.sample(rows, n // 5)
    rng.shuffle(rows)
    return rows


def fold(rows: list, kind: str) -> dict:
    """{run: [start, end, status, count]}"""
    runs = {}
    for run in {r[1] for r in rows if r[3] == kind}:
        at = {s: min(((r[5], r[0], r[6]) for r in rows if r[1] == run and r[4] == s), default=None) for s in ("RUNNING", "SUCCESS", "FAILED")}
        status = "FAILED" if at["FAILED"] else "SUCCESS" if at["SUCCESS"] else "RUNNING"
        end = at[status] if status != "RUNNING" else None
        runs[run] = (at["RUNNING"] and at["RUNNING"][0], end and end[0], status, end[2] if status == "SUCCESS" else None)
    return runs


def test_audit_and_outages(spark):
    rows = made_up_events(120)
    events = spark.createDataFrame(rows, schemas.RUN_EVENTS).repartition(3)
    runs, steps = fold(rows, "pipeline"), fold(rows, "ingestion")
    minutes = lambda a, b: None if a is None or b is None else (b - a).total_seconds() / 60
    order, last, expected = sorted((s[0], r) for r, s in runs.items() if s[0]), None, {}
    changes = {}
    for _, run in order:
        if (count := runs[run][3]) is not None:
            changes[run], last = None if last is None else count - last, count
    for run, (start, end, status, _) in runs.items():
        own = [(steps[r[1]][0] or dt.datetime.min, r[1]) for r in rows if r[2] == run]
        step = steps[max(own)[1]] if own else (None,) * 4
        failed = None if status != "FAILED" else "processing" if step[2] == "SUCCESS" else "ingestion"
        expected[run] = (start, status, step[2], failed, minutes(step[0], step[1]), minutes(step[1], end), changes.get(run))
    assert {r[0]: tuple(r)[1:] for r in audit_refresh_runs(events).collect()} == expected

    outages, series = [], []
    for i, (_, run) in enumerate(order + [(None, None)]):
        if run and runs[run][2] != "SUCCESS":
            series.append(i)
        elif series:
            a, states = series[0], [runs[order[k][1]][2] for k in series]
            good, back = runs[order[a - 1][1]][1] if a else None, runs[run][1] if run else None
            outages.append((order[a][1], order[a][0], states.count("FAILED"), states.count("RUNNING"), good, back, minutes(good, back)))
            series = []
    assert sorted(map(tuple, refresh_outages(events).collect())) == sorted(outages)


def test_no_events(spark):
    none = spark.createDataFrame([], schemas.RUN_EVENTS)
    assert audit_refresh_runs(none).collect() == refresh_outages(none).collect() == []
