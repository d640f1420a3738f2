"""Hard negatives against all pairs in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import negatives


def brute_force(rows: list[tuple], factor: int = 256) -> set[tuple]:
    """Every anchor's negatives; ``rows`` hold (id, vector, label) and no two have the same id."""
    good = {i: ([math.floor(factor * x) for x in v], label) for i, v, label in rows if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (v, label) in good.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in good.items() if i != a)
        for score, p in [s for s in scores if good[s[1]][1] == label][:5]:
            hard = [(s, i) for s, i in scores if good[i][1] != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(hard, 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    common = [0.3, 0.2, 0.1, 0.4]
    out = [(i, [rng.gauss(0, 0.3) for _ in range(4)], rng.randrange(3)) for i in range(150)]
    out += [(i, common, i % 3) for i in range(150, 230)]  # ties by the dozen
    out += [(230, None, 1), (240, [0.1, None, 0.2, 0.3], 1), (250, [math.nan, 1.0, 1.0, 1.0], 0), (260, [math.inf] * 4, 0), (270, common, None), (None, common, 1)]
    return [*out, (280, [], 1), (290, [0.9, 0.9], 2), (301, [0.2] * 6, 1)]


SCHEMA = "vec_id long, embedding array<double>, label int"


def mined(df) -> list[tuple]:
    return [tuple(r) for r in negatives.mine(df, F.col("vec_id") % 10 == 0, 256).collect()]


def test_against_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    monkeypatch.setattr(negatives, "SCORES", 300)
    df = spark.createDataFrame([*rows, rows[0], rows[170]], SCHEMA).withColumn("id", F.lit("x")).withColumn("rank", F.lit(1))
    got = mined(df)
    assert len(got) == len(set(got)) > 100
    assert set(got) == brute_force(rows)


def test_empty_table_and_rows_with_equal_ids(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert mined(df.where("false")) == []
    twice = df.unionByName(df.withColumn("label", F.lit(2)))
    assert sorted(mined(twice)) == sorted(mined(twice.repartition(5)))


@pytest.mark.parametrize("largest", [1, 146, 40_000, 10**7, 10**12])
def test_products_are_exact(largest):
    rng = np.random.default_rng(4)
    a, b = (rng.integers(-largest, largest, (n, 64), endpoint=True).astype(float) for n in (5, 9))
    want = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
    assert negatives.products(a, b).tolist() == want
