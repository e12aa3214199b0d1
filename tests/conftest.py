import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from jobflow import schemas


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("jobflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobflow-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="jobflow-test-")


def uid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


# Hand-worked edge rows: (n, workspace n, name, contacts, type, status, created, updated).
EDGE_ROWS = [
    (1, 1, "North", 0, "PERSON", "COMPLETED", "2024-03-01T10:00:00Z", "2024-03-01T10:30:00Z"),
    (2, 1, "North", 99, "COMPANY", "FAILED", "2024-03-01T10:00:00Z", "2024-03-01T11:39:00Z"),
    (3, 1, "North", 100, "PERSON", "CANCELED", "2024-03-02T00:00:00Z", "2024-03-02T00:01:30Z"),
    (4, 2, "South", 500, "COMPANY", "PROCESSING", "2024-03-02T12:00:00Z", "2024-03-02T16:10:00Z"),
    (5, 2, "South", 501, "PERSON", "COMPLETED", "2024-03-03T00:00:00Z", "2024-03-03T00:00:00Z"),
    (6, 2, "South", 1000, "COMPANY", "COMPLETED", "2024-03-03T00:00:01Z", "2024-03-04T00:00:01Z"),
    (7, 3, "North", 1001, "person", "completed", "2024-03-04T00:00:00Z", "2024-03-04T16:41:00Z"),
    (8, 3, "North", None, None, None, "2024-03-05T00:00:00Z", "2024-03-05T00:10:00Z"),
    (9, 4, "East", -5, "PERSON", "FAILED", "2024-03-05T00:00:00Z", "2024-03-05T00:10:00Z"),
    (10, 5, "West", 1500, "COMPANY", "COMPLETED", "2024-03-06T01:00:00Z", "2024-03-06T00:00:00Z"),
    (11, 6, "Old", 10, "PERSON", "PROCESSING", None, "1970-01-01T01:00:00Z"),
    (12, 6, "New", 2, "COMPANY", "CANCELED", "2024-03-07T00:00:00.900Z", "2024-03-06T21:01:00.300-03:00"),
]


def edge_record(row):
    n, ws, name, tc, ct, st, ca, ua = row
    return {
        "id": uid(n), "id_workspace": uid(ws), "workspace_name": name, "total_contacts": tc,
        "contact_type": ct, "status": st, "created_at": ca, "updated_at": ua,
    }


@pytest.fixture()
def edge_bronze(spark):
    rows = [
        (uid(r[0]), json.dumps({"data": edge_record(r), "meta": {"current_page": 1}}), None, None, "1", 1)
        for r in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, schemas.BRONZE)


@pytest.fixture()
def edge_gold(spark, edge_bronze):
    from jobflow.operators.gold import to_gold

    return to_gold(edge_bronze, "2024-04-01 00:00:00").cache()
