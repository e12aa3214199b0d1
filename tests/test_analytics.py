import os

import duckdb
import pytest

from jobflow.operators import analytics as A
from tests.conftest import uid


def test_overview_edge(edge_gold):
    r = A.overview(edge_gold).first()
    assert tuple(r) == (12, 6, 2, 2, 2)
    assert A.count_succeeded(edge_gold).first()[0] == 4


def test_overview_empty(spark):
    from jobflow import schemas

    e = spark.createDataFrame([], schemas.GOLD)
    assert tuple(A.overview(e).first()) == (0, 0, 0, 0, 0)
    assert tuple(A.overview_kpis(e).first()) == (None, None)
    snap = A.dashboard_snapshot(e).first()
    assert snap["total_jobs"] == 0 and snap["top_workspaces"] == [] and snap["success_pct"] is None


def test_workspace_groups_and_top_five(edge_gold):
    assert A.jobs_per_workspace(edge_gold).count() == 7
    top = [(r["id_workspace"], r["total_jobs"]) for r in A.top_workspaces(edge_gold).orderBy("rank").collect()]
    assert top == [(uid(1), 3), (uid(2), 3), (uid(3), 2), (uid(4), 1), (uid(5), 1)]
    ranks = [r["rank"] for r in A.rank_workspaces(edge_gold).orderBy("rank").collect()]
    assert ranks == list(range(1, 8))


def test_count_by_size_has_four_rows(edge_gold):
    got = {r[0]: r[1] for r in A.count_by_size(edge_gold).collect()}
    assert got == {"PEQUENO": 6, "MEDIO": 2, "GRANDE": 2, "MUITO_GRANDE": 2}


def test_job_report_and_labels(edge_gold):
    r = A.job_report(edge_gold.where(f"id_enriquecimento = '{uid(12)}'")).first()
    assert r["data_criacao"] == "07/03/2024 00:00" and r["processamento_sucesso"] == "No"
    s = A.serialize_jobs(edge_gold.where(f"id_enriquecimento = '{uid(12)}'")).first()
    assert s["data_atualizacao"] == "2024-03-07T00:01:00Z"
    labels = {r[0]: r[1] for r in A.status_labels(edge_gold).collect()}
    assert labels[uid(1)] == "Finished" and labels[uid(4)] == "Processing"


SQL_CASES = [
    ("overview", A.overview, A.OVERVIEW_SQL),
    ("overview_kpis", A.overview_kpis, A.OVERVIEW_KPIS_SQL),
    ("count_by_size", A.count_by_size, A.COUNT_BY_SIZE_SQL),
    ("count_by_status", A.count_by_status, A.COUNT_BY_STATUS_SQL),
    ("jobs_per_workspace", A.jobs_per_workspace, A.JOBS_PER_WORKSPACE_SQL),
    ("rank_workspaces", A.rank_workspaces, A.RANK_WORKSPACES_SQL),
    ("top_workspaces", A.top_workspaces, A.TOP_WORKSPACES_SQL),
    ("jobs_created_per_day", A.jobs_created_per_day, A.JOBS_CREATED_PER_DAY_SQL),
    ("kpis_per_size_class", A.kpis_per_size_class, A.KPIS_PER_SIZE_CLASS_SQL),
    ("workspace_kpis", A.workspace_kpis, A.WORKSPACE_KPIS_SQL),
    ("workspace_size_mix", A.workspace_size_mix, A.WORKSPACE_SIZE_MIX_SQL),
    ("reprocessing_queue", A.reprocessing_queue, A.REPROCESSING_QUEUE_SQL),
    ("status_labels", A.status_labels, A.STATUS_LABELS_SQL),
    ("gold_freshness", A.gold_freshness, A.GOLD_FRESHNESS_SQL),
    ("workspace_daily_volume", A.workspace_daily_volume, A.WORKSPACE_DAILY_VOLUME_SQL),
]


def _canon(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)
