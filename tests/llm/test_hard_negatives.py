"""Hard negatives against all products, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobflow.llm import hard_negatives
from jobflow.llm.hard_negatives import mine_hard_negatives, packed_products

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score string"


@pytest.mark.parametrize("size", [1, 3, 300, 10**5, 2**28])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (5, 9)), rng.integers(-size // 2, size + 1, (13, 9))
    assert (packed_products(a, b) == a @ b.T).all()
    assert packed_products(a, b[:0]).shape == (5, 0)


def by_hand(rows: list) -> list:
    good = [(i, label, [math.floor(x * 256) for x in v]) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in (r for r in good if r[0] % 10 == 0):
        ranked = sorted((-score(v, w), j, other) for j, other, w in good if j != i)
        for p, pos, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(-n, j) for n, j, other in ranked if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(i, pos, rank, j, -p, n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_of_every_anchor(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Few different components make many equal scores.
    rows = [(i, [float(x) for x in rng.choice([-0.5, 0.25, 0.5, 1.0], 6)], int(rng.integers(0, 3))) for i in range(400)]
    rows += [(410, None, 1), (420, [0.5, None], 1), (430, [math.nan] * 6, 1), (440, [math.inf] * 6, 1), (None, [1.0] * 6, 1), (450, [1.0] * 6, None), (460, [], 1), (470, [1.0, 0.5], 2)]
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 15)
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows)
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []
