import os

import pytest

from jobflow.operators import requests as R
from jobflow.operators import search as S
from tests.conftest import uid


def ids(df):
    return sorted(int(r[0][-12:]) for r in df.select("id_enriquecimento").collect())


def test_date_range_inclusive_and_offset_dropped(edge_gold):
    assert ids(S.filter_created(edge_gold, "2024-03-02T00:00:00Z", "2024-03-03T00:00:00Z")) == [3, 4, 5]
    assert ids(S.filter_created(edge_gold, "2024-03-02T00:00:00-03:00", "2024-03-03T00:00:00-03:00")) == [3, 4, 5]
    assert len(ids(S.filter_created(edge_gold, "2024-03-02T00:00:00Z", None))) == 12
    assert len(ids(S.filter_created(edge_gold, "2024-03-02", ""))) == 12


def test_status_is_upper_cased_not_translated(edge_gold):
    assert ids(S.filter_status(edge_gold, "concluido")) == [1, 5, 6, 10]
    assert ids(S.filter_status(edge_gold, "COMPLETED")) == []
    assert ids(S.filter_status(edge_gold, " concluido ")) == []


def test_workspace_any_spelling(edge_gold):
    w = uid(2).replace("-", "")
    assert ids(S.filter_workspace(edge_gold, w)) == [4, 5, 6]
    assert ids(S.filter_workspace(edge_gold, "{" + uid(2).upper() + "}")) == [4, 5, 6]
    assert ids(S.filter_workspace(edge_gold, "urn:uuid:" + uid(2))) == [4, 5, 6]
    with pytest.raises(ValueError):
        S.filter_workspace(edge_gold, "not-a-workspace")


def test_search_and_paging(edge_gold):
    got = S.search_jobs(edge_gold, "2024-03-02T00:00:00Z", "2024-03-03T00:00:00Z", "concluido", uid(2).replace("-", ""))
    assert ids(got) == [5]
    page = S.page_results(edge_gold, 2, 5).collect()
    assert [r["position"] for r in page] == [6, 7, 8, 9, 10]
    assert [int(r["id_enriquecimento"][-12:]) for r in page] == [6, 7, 8, 9, 10]
    assert S.page_results(edge_gold, 4, 5).count() == 0
    for page, size in ((0, 5), (1, 7)):
        with pytest.raises(ValueError):
            S.page_results(edge_gold, page, size)


def test_bad_bounds_raise(edge_gold):
    with pytest.raises(ValueError):
        S.filter_created(edge_gold, "2026-02-30", "2026-03-01")
    with pytest.raises(ValueError):
        S.filter_created(edge_gold, "yesterday", "2026-03-01")


def test_relabel_rules(spark):
    # Made-up typed bounds covering the accepted and rejected spellings.
    texts = [
        ("2026-03-02", "2026-03-02 00:00:00"),
        ("20260302T10:11", "2026-03-02 10:11:00"),
        ("2026-03-02T10:11:12.1234567+05:30", "2026-03-02 10:11:12.123456"),
        ("2026-03-02 10", "2026-03-02 10:00:00"),
        ("2026-02-30", None),
        ("31/12/2026", None),
        ("yesterday", None),
    ]
    df = spark.createDataFrame(
        [(i, None, t, None, None, None, 10, 1) for i, (t, _) in enumerate(texts)],
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, start_date STRING, end_date STRING, status STRING, "
        "workspace_id STRING, page_size INT, page_index INT",
    )
    got = {r["request_id"]: r for r in R.relabel_search_bounds(df).collect()}
    for i, (_, exp) in enumerate(texts):
        ts = got[i]["start_ts"]
        assert (str(ts) if ts is not None else None) == exp, texts[i]
        assert got[i]["start_valid"] == (exp is not None)


def _brute_force_counts(reqs, gold_rows):
    """Count matches per valid request by checking every gold row (small data)."""
    out = {}
    for r in reqs:
        if r["reason"] is not None:
            continue
        n = 0
        for g in gold_rows:
            if r["dated"] and not (g["data_criacao"] is not None and r["start_ts"] <= g["data_criacao"] <= r["end_ts"]):
                continue
            if r["st"] is not None and g["status_processamento"] != r["st"]:
                continue
            if r["ws"] is not None and g["id_workspace"] != r["ws"]:
                continue
            n += 1
        out[r["request_id"]] = n
    return out


def test_dated_pages_on_bucket_edges(spark):
    """Made-up gold rows and searches whose bounds fall on day, hour, minute
    and second edges, inside one second, or carry fractions; compared with a
    row-by-row check."""
    import datetime as dt
    import random

    from jobflow import schemas

    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    gold = []
    for i in range(400):
        t = base + dt.timedelta(seconds=rnd.choice([0, 1, 59, 60, 3599, 3600, 86399, 86400]) + rnd.randrange(0, 3 * 86400))
        ws = uid(1) if i % 3 else uid(rnd.randrange(2, 5))  # one hot workspace
        st = rnd.choice(["CONCLUIDO", "FALHOU", None])
        gold.append((uid(1000 + i), ws, "W", 1, "PESSOA", st, 1.0, 1.0, True, "PEQUENO", False, t, t, t))
    g = spark.createDataFrame(gold, schemas.GOLD)
    edges = ["2026-03-01", "2026-03-02T00:00:00", "2026-03-01T23:59:59", "2026-03-02T00:00:00.000001",
             "2026-03-02T13:00:00Z", "2026-03-02T13:59:59.999999", "2026-03-03T00:00:59", "2026-03-02T05:06:07.5"]
    reqs = []
    for i in range(60):
        a, b = sorted(rnd.sample(edges, 2))
        if i % 7 == 0:
            b = a
        ws = rnd.choice([None, uid(1), uid(2).replace("-", "").upper()])
        stt = rnd.choice([None, "concluido", "falhou"])
        reqs.append((i, base, a, b, stt, ws, rnd.choice([5, 10, 20]), rnd.choice([1, 1, 2, 3, 7])))
    req = spark.createDataFrame(reqs, schemas.SEARCH_REQUESTS)
    norm = {r["request_id"]: r for r in R.normalize_requests(req).collect() if r["reason"] is None}
    got = {}
    for r in R.search_request_pages(req, g).collect():
        got.setdefault(r["request_id"], []).append((r["position"], r["id_enriquecimento"]))
    for rid, r in norm.items():
        m = sorted(
            x[0] for x in gold
            if (not r["dated"] or r["start_ts"] <= x[11] <= r["end_ts"])
            and (r["st"] is None or x[5] == r["st"])
            and (r["ws"] is None or x[1] == r["ws"])
        )
        lo = (r["page_index"] - 1) * r["page_size"]
        exp = [(lo + i + 1, x) for i, x in enumerate(m[lo: lo + r["page_size"]])]
        assert sorted(got.get(rid, [])) == exp, (rid, r["start_ts"], r["end_ts"])
