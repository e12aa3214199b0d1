import pytest
from pyspark.sql import functions as F

from jobflow import schemas
from jobflow.operators.ranking import global_row_number
from tests.conftest import uid


def jobs(spark, n):
    rows = [(uid(i), uid(1), "W", i, "PERSON", "COMPLETED", None, None) for i in range(n, 0, -1)]
    return spark.createDataFrame(rows, schemas.SOURCE)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_row_numbers_do_not_depend_on_partitions(spark, parts):
    df = spark.range(0, 1000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    r = global_row_number(df, [F.col("k")], name="r", partitions=parts).collect()
    exp = {k: i + 1 for i, k in enumerate(sorted(x["k"] for x in r))}
    assert {x["k"]: x["r"] for x in r} == exp


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_row_number_within_groups_with_a_hot_key(spark, parts):
    from jobflow.operators.ranking import row_number_within

    # One hot group holding most rows, a null group, and small groups.
    df = spark.range(0, 600).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 7, F.lit(None)).otherwise(
            (F.col("id") % 13).cast("string")
        ).alias("g"),
        F.sha2(F.col("id").cast("string"), 256).alias("k"),
    )
    got = row_number_within(df, ["g"], [F.col("k")], name="r", partitions=parts).collect()
    groups = {}
    for x in got:
        groups.setdefault(x["g"], []).append((x["k"], x["r"]))
    for g, rows in groups.items():
        assert [r for _, r in sorted(rows)] == list(range(1, len(rows) + 1)), g


def test_export_job_writes_one_document_per_page(spark, data_dir, scratch):
    import glob
    import json
    import os

    from jobflow.plans import source as plans_source

    out = os.path.join(scratch, "pages")
    pages = plans_source.export_pages(spark, os.path.join(data_dir, "sf0.001"), out=out).collect()
    docs = [json.loads(line) for f in glob.glob(os.path.join(out, "*.txt")) for line in open(f)]
    assert sorted(d["meta"]["current_page"] for d in docs) == sorted(p["current_page"] for p in pages)
    assert all(set(r) == {"id", "id_workspace", "workspace_name", "total_contacts", "contact_type", "status", "created_at", "updated_at"} for d in docs for r in d["data"])
    assert sum(len(d["data"]) for d in docs) == sum(p["items_per_page"] for p in pages)
