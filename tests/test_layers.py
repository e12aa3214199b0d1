"""Landed pages -> bronze -> gold, with retries, stops, replays and failures."""

import datetime as dt
import json

import pytest

from jobflow import schemas
from jobflow.operators import crawl as C
from tests.conftest import EDGE_ROWS, edge_record, uid

T0 = dt.datetime(2026, 4, 1)


def body(page, total_pages, recs):
    return json.dumps({"meta": {"current_page": page, "items_per_page": len(recs), "total_items": 0, "total_pages": total_pages}, "data": recs})


def fetch(fid, run, page, attempt, status, b):
    return (fid, run, page, 100, attempt, status, T0 + dt.timedelta(seconds=fid), T0 + dt.timedelta(seconds=fid), b)


def recs(*ns, status="COMPLETED"):
    out = []
    for n in ns:
        r = edge_record(EDGE_ROWS[(n - 1) % 12])
        r["id"] = uid(n)
        r["status"] = status
        out.append(r)
    return out


def test_retry_stop_and_repeats(spark):
    rows = [
        # Run 1: page 1 ok; page 2 fails four times then succeeds; page 3 ok.
        fetch(1, "1", 1, 1, 200, body(1, 3, recs(1, 2))),
        *[fetch(1 + a, "1", 2, a, 429 if a % 2 else 500, None) for a in range(1, 5)],
        fetch(6, "1", 2, 5, 200, body(2, 3, recs(2, 3))),
        fetch(7, "1", 3, 1, 200, body(3, 3, recs(4))),
        fetch(7, "1", 3, 1, 200, body(3, 3, recs(4))),  # re-delivered copy
        # Run 2: page 1 ok, page 2 fails five times (one body cut off), page 3 never fetched.
        fetch(8, "2", 1, 1, 200, body(1, 3, recs(5))),
        *[fetch(8 + a, "2", 2, a, 500, None) for a in range(1, 5)],
        fetch(13, "2", 2, 5, 200, '{"meta": {"current_page": 2}, "data": [{"id"'),
    ]
    f = spark.createDataFrame(rows, schemas.PAGE_FETCHES)
    crawled = C.crawl_pages(f).collect()
    by_run = {}
    for r in crawled:
        by_run.setdefault(r["execution_id"], []).append((r["page"], r["position"], r["id"]))
    assert sorted(by_run["1"]) == [(1, 0, uid(1)), (1, 1, uid(2)), (2, 0, uid(2)), (2, 1, uid(3)), (3, 0, uid(4))]
    assert sorted(by_run["2"]) == [(1, 0, uid(5))]
    assert {r["execution_id"]: r["run_failed"] for r in crawled} == {"1": False, "2": True}
    refetch = [(r[0], r[1]) for r in C.pages_to_refetch(f).collect()]
    assert sorted(refetch) == [("2", 2), ("2", 3)]
    rep = C.crawl_repeats(f).collect()
    assert [(r["id"], r["appearances"], r["first_page"], r["last_page"]) for r in rep] == [(uid(2), 2, 1, 2)]
    summary = {(r["execution_id"], r["page"]): r for r in C.fetch_attempt_summary(f).collect()}
    assert summary[("1", 2)]["accepted_attempt"] == 5 and summary[("1", 2)]["attempts"] == 5
    assert summary[("2", 2)]["bad_bodies"] == 1 and summary[("2", 2)]["accepted_attempt"] is None


def test_only_whole_json_objects_with_a_data_list_are_pages(spark):
    good = body(1, 1, recs(1))
    bodies = {good: True, f"\n {good}\n": True, f"{good} and more": False, good + good: False, good[:-1]: False, f"[{good}]": False}
    bodies |= {'{"data": "[1"}': False, '{"data": {"a": []}}': False, '{"meta": {}}': False, "": False}
    rows = [fetch(n, str(n), 1, 1, 200, b) for n, b in enumerate(bodies)]
    outcomes = {r["fetch_id"]: r["ok"] for r in C.attempt_outcomes(spark.createDataFrame(rows, schemas.PAGE_FETCHES)).collect()}
    assert [outcomes[n] for n in range(len(bodies))] == list(bodies.values())
    crawled = C.crawl_pages(spark.createDataFrame(rows, schemas.PAGE_FETCHES)).collect()
    assert sorted(r["fetch_id"] for r in crawled) == [0, 1]


def test_bodies_of_taken_pages_are_not_shuffled(spark, scratch):
    rows = [fetch(n, "1", n, 1, 200, body(n, 3, recs(n))) for n in (1, 2, 3)]
    spark.createDataFrame(rows, schemas.PAGE_FETCHES).write.parquet(f"{scratch}/fetches")
    plan = C.crawl_records(spark.read.parquet(f"{scratch}/fetches"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_a_single_crawl_moves_only_records_that_came_again(spark, scratch):
    def landed(name, *pages):
        spark.createDataFrame([fetch(n, "1", n, 1, 200, body(n, len(pages), rs)) for n, rs in enumerate(pages, 1)], schemas.PAGE_FETCHES).write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    once = C.latest_records(landed("once", recs(1, 2), recs(3)))
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["id"] for r in once.collect()) == [uid(1), uid(2), uid(3)]
    again = landed("again", recs(1, 2), recs(2, status="FAILED"), recs(3))
    found = C.latest_records(again.unionByName(again.where("page = 3"))).collect()
    assert sorted((r["id"], r["fetch_id"]) for r in found) == [(uid(1), 1), (uid(2), 2), (uid(3), 3)]


def test_repeated_ids_are_found_without_reading_the_bodies_again(spark):
    from pyspark.sql import functions as F

    pages = spark.createDataFrame([fetch(n, "1", n, 1, 200, body(n, 3, recs(n))) for n in (1, 2, 3)], schemas.PAGE_FETCHES)
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    records = C.latest_records(pages.withColumn("body", F.udf(counted)("body")))
    assert read.value == 3
    assert records.count() == 3


def test_ids_of_any_kind_are_compared_as_text(spark):
    # Made-up records: the same id as text, as a number and in a record that is itself a text.
    pages = [[{"id": "1.0"}, {"id": "b"}], [{"id": 1.0}, {"id": None}, {}, 7], ['{"id": "1.0"}'], []]
    for last in (1, 2, 3, 4):
        landed = [fetch(n, "1", n, 1, 200, body(n, last, rs)) for n, rs in enumerate(pages[:last], 1)]
        found = C.latest_records(spark.createDataFrame(landed, schemas.PAGE_FETCHES)).collect()
        assert sorted((r["id"], r["fetch_id"]) for r in found) == [("1.0", min(last, 3)), ("b", 1)]
