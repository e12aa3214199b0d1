import json
import os

import pytest
from pyspark.sql import functions as F

from jobflow.sources import generator


def test_generator_is_partition_independent_and_mixed(spark):
    a = generator.generate_jobs(spark, 20000, seed=3, now="2026-05-01 00:00:00")
    b = generator.generate_jobs(spark, 20000, seed=3, now="2026-05-01 00:00:00").repartition(7)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    assert a.select("id").distinct().count() == 20000
    mix = {r["status"]: r["count"] / 20000 for r in a.groupBy("status").count().collect()}
    for status, share in {"CANCELED": 0.2, "COMPLETED": 0.56, "FAILED": 0.204, "PROCESSING": 0.036}.items():
        assert abs(mix[status] - share) < 0.015, status
    c = F.col("total_contacts")
    sizes = a.agg(
        F.avg((c < 100).cast("double")).alias("s"), F.avg(c.between(100, 500).cast("double")).alias("m"),
        F.avg(c.between(501, 1000).cast("double")).alias("l"), F.avg((c > 1000).cast("double")).alias("v"),
        F.min(c).alias("lo"), F.max(c).alias("hi"),
    ).first()
    assert abs(sizes["s"] - 0.066) < 0.01 and abs(sizes["m"] - 0.267) < 0.015
    assert abs(sizes["l"] - 0.333) < 0.015 and abs(sizes["v"] - 0.333) < 0.015
    assert (sizes["lo"], sizes["hi"]) == (0, 1500)
    t = a.agg(F.min("created_at"), F.max("created_at"), F.min("updated_at"), F.max("updated_at")).first()
    assert str(t[0]) >= "2026-04-30 00:00:00" and str(t[1]) <= "2026-05-01 00:00:00"
    assert str(t[2]) == str(t[3]) == "2026-05-01 00:00:00"
