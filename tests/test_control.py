import datetime as dt

from jobflow import schemas
from jobflow.operators import merge as M
from jobflow.operators import runs as U
from tests.conftest import uid

T = dt.datetime(2026, 4, 1)


def ev(eid, run, kind, status, minutes, rc=None, parent=None):
    return (eid, run, parent, kind, status, T + dt.timedelta(minutes=minutes), rc)


def test_fold_runs(spark):
    e = spark.createDataFrame([
        ev(1, "10", "pipeline", "RUNNING", 0),
        ev(2, "10", "pipeline", "SUCCESS", 5, rc=12),
        ev(2, "10", "pipeline", "SUCCESS", 5, rc=12),  # copy
        ev(3, "11", "pipeline", "RUNNING", 10),
        ev(4, "11", "pipeline", "FAILED", 12),
        ev(5, "12", "pipeline", "RUNNING", 20),
        ev(6, "13", "ingestion", "SUCCESS", 29, parent="12"),
        ev(7, "13", "ingestion", "RUNNING", 30, parent="12"),  # end received before start
    ], schemas.RUN_EVENTS)
    runs = {r["execution_id"]: r for r in U.refresh_runs(e).collect()}
    assert runs["10"]["status"] == "SUCCESS" and runs["10"]["records_counter"] == 12
    assert runs["11"]["status"] == "FAILED" and runs["11"]["records_counter"] is None
    assert runs["12"]["status"] == "RUNNING" and runs["12"]["finished_at"] is None
    ing = U.ingestion_runs(e).first()
    assert ing["status"] == "SUCCESS" and ing["finished_at"] < ing["started_at"]
    stuck = U.stuck_runs(e, "2026-04-01 01:00:00").collect()
    assert [(r["execution_id"], r["minutes_open"]) for r in stuck] == [("12", 40.0)]


def job(n):
    return (uid(n), uid(1), "W", 1, "PERSON", "COMPLETED", None, None)


def test_batch_verdicts_in_order(spark):
    src = spark.createDataFrame([job(1)], schemas.SOURCE)
    rows = [
        (0, T, *job(2)), (0, T, *job(3)),          # accepted
        (1, T, *job(3)),                           # id of accepted batch 0
        (2, T, *job(4)), (2, T, *job(4)),          # repeated id (distinct rows with the same id)
        (3, T, *job(4)),                           # batch 2 was rejected, so accepted
        (4, T, None, *job(5)[1:]),                 # null id
        (5, T, *job(1)),                           # already in source
    ]
    rows[4] = (2, T, uid(4), uid(2), "X", 1, "PERSON", "COMPLETED", None, None)
    ins = spark.createDataFrame(rows, schemas.JOB_INSERTS)
    v = {r["insert_batch"]: (r["accepted"], r["reason"], r["row_count"]) for r in M.insert_batch_verdicts(ins, src).collect()}
    assert v == {
        0: (True, None, 2), 1: (False, "existing_id", 1), 2: (False, "repeated_id", 2),
        3: (True, None, 1), 4: (False, "null_id", 1), 5: (False, "existing_id", 1),
    }
    out = sorted(r["id"] for r in M.append_jobs(src, ins).collect())
    assert out == [uid(1), uid(2), uid(3), uid(4)]


def test_merge_by_key_preserves(spark):
    t = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "k STRING, v INT, first INT")
    u = spark.createDataFrame([("b", 3, 99), ("c", 4, 99)], "k STRING, v INT, first INT")
    got = sorted(tuple(r) for r in M.merge_by_key(t, u, "k", preserve=("first",)).collect())
    assert got == [("a", 1, 10), ("b", 3, 20), ("c", 4, 99)]


def test_merge_few_equals_merge(spark):
    t = spark.createDataFrame([(f"k{i}", i, i * 10) for i in range(50)], "k STRING, v INT, first INT")
    u = spark.createDataFrame([("k3", 300, 1), ("k7", 700, 1), ("new", 1, 1)], "k STRING, v INT, first INT")
    a = sorted(tuple(r) for r in M.merge_by_key(t, u, "k", preserve=("first",)).collect())
    b = sorted(tuple(r) for r in M.merge_few_by_key(t, u, "k", preserve=("first",)).collect())
    assert a == b and ("k3", 300, 30) in a and ("new", 1, 1) in a
