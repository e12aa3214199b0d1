import json
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobflow import schemas
from jobflow.operators.gold import to_gold
from tests.conftest import uid

# Expected gold values per edge row: type, status, duration, per contact,
# success, size class, reprocess.
EXPECTED = {
    1: ("PESSOA", "CONCLUIDO", 30, 0, True, "PEQUENO", False),
    2: ("EMPRESA", "FALHOU", 99, 1, False, "PEQUENO", True),
    3: ("PESSOA", "CANCELADO", 1.5, 0.015, False, "MEDIO", True),
    4: ("EMPRESA", "EM_PROCESSAMENTO", 250, 0.5, False, "MEDIO", False),
    5: ("PESSOA", "CONCLUIDO", 0, 0, True, "GRANDE", False),
    6: ("EMPRESA", "CONCLUIDO", 1440, 1.44, True, "GRANDE", False),
    7: ("EMPRESA", "EM_PROCESSAMENTO", 1001, 1, False, "MUITO_GRANDE", False),
    8: ("EMPRESA", "EM_PROCESSAMENTO", 10, 0, False, "PEQUENO", False),
    9: ("PESSOA", "FALHOU", 10, -2, False, "PEQUENO", True),
    10: ("EMPRESA", "CONCLUIDO", -60, -0.04, True, "MUITO_GRANDE", False),
    11: ("PESSOA", "EM_PROCESSAMENTO", 60, 6, False, "PEQUENO", False),
    12: ("EMPRESA", "CANCELADO", 0.99, 0.495, False, "PEQUENO", True),
}


def test_edge_rows(edge_gold):
    rows = {r["id_enriquecimento"]: r for r in edge_gold.collect()}
    assert len(rows) == 12
    for n, exp in EXPECTED.items():
        r = rows[uid(n)]
        got = (
            r["tipo_contato"], r["status_processamento"], r["duracao_processamento_minutos"],
            r["tempo_por_contato_minutos"], r["processamento_sucesso"], r["categoria_tamanho_job"],
            r["necessita_reprocessamento"],
        )
        assert got[:2] == exp[:2] and got[4:] == exp[4:], n
        assert got[2] == pytest.approx(exp[2]) and got[3] == pytest.approx(exp[3]), n


def test_times_cut_to_seconds_and_epoch(edge_gold):
    rows = {r["id_enriquecimento"]: r for r in edge_gold.collect()}
    r12 = rows[uid(12)]
    assert str(r12["data_criacao"]) == "2024-03-07 00:00:00"
    assert str(r12["data_atualizacao"]) == "2024-03-07 00:01:00"
    assert str(rows[uid(11)]["data_criacao"]) == "1970-01-01 00:00:00"
    assert rows[uid(8)]["total_contatos"] is None
    assert {str(r["data_atualizacao_dw"]) for r in rows.values()} == {"2024-04-01 00:00:00"}


def test_unparsable_time_fails(spark):
    # Made-up payload with a corrupt timestamp, for the failure path.
    rec = {"id": uid(1), "created_at": "junk", "updated_at": "2024-03-01T10:00:00Z"}
    b = spark.createDataFrame([(uid(1), json.dumps({"data": rec}), None, None, "1", 1)], schemas.BRONZE)
    with pytest.raises(PySparkException):
        to_gold(b, "2024-04-01 00:00:00").collect()


def test_absent_key_reads_as_null(spark):
    rec = {"id": uid(1), "total_contacts": 5, "status": "FAILED", "created_at": None, "updated_at": None}
    b = spark.createDataFrame([(uid(1), json.dumps({"data": rec}), None, None, "1", 1)], schemas.BRONZE)
    r = to_gold(b, "2024-04-01 00:00:00").first()
    assert r["tipo_contato"] == "EMPRESA" and r["duracao_processamento_minutos"] == 0.0


def test_strict_rejects_null_payload_but_lenient_keeps_row(spark):
    b = spark.createDataFrame([(uid(1), None, None, None, "1", 1)], schemas.BRONZE)
    assert to_gold(b, "2024-04-01 00:00:00").count() == 1
    with pytest.raises(PySparkException):
        to_gold(b, "2024-04-01 00:00:00", strict=True).collect()


def test_plan_has_no_python_udf(edge_bronze):
    plan = to_gold(edge_bronze, "2024-04-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, edge_bronze):
    from jobflow.operators.analytics import job_report, serialize_jobs

    def run():
        g = to_gold(edge_bronze, "2024-04-01 00:00:00")
        return (
            sorted((tuple(r) for r in g.collect()), key=repr),
            sorted((tuple(r) for r in serialize_jobs(g).collect()), key=repr),
            sorted((tuple(r) for r in job_report(g).collect()), key=repr),
        )

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_times_with_and_without_offset_and_fraction(spark):
    from jobflow.functions.timestamps import instant_ms_from, with_iso

    cases = {
        "2024-03-01T10:30:00Z": "2024-03-01 10:30:00", "20240301 10:30": "2024-03-01 10:30:00", "2024-03-01": "2024-03-01 00:00:00",
        "2024-03-01T10:30:00.0009-0330": "2024-03-01 14:00:00", "2024-03-01T10:30:00,25+03": "2024-03-01 07:30:00.25",
        "2024-03-01T10:30:00-00:30": "2024-03-01 11:00:00", "2024-03-01T10:30:60Z": None, "2024-02-30": None, "+03": None, "": None, None: None,
    }
    found = with_iso(spark.createDataFrame([(x,) for x in cases], "t string"), "p", F.col("t"))
    assert {r[0]: r[1] for r in found.select("t", instant_ms_from(F.col("p")).cast("string")).collect()} == cases


def test_typing_is_small_enough_for_the_jvm_to_compile(spark, scratch, edge_bronze, capsys):
    edge_bronze.write.parquet(f"{scratch}/bronze")
    to_gold(spark.read.parquet(f"{scratch}/bronze"), "2024-04-01 00:00:00", strict=True).explain("codegen")
    # The JVM interprets methods of more than 8000 bytes, which takes twice the time.
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
