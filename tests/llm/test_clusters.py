"""Clusters against plain Lloyd iterations in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from shoplake.llm import clusters


def lloyd(rows: list[tuple], k: int, rounds: int, width: int) -> tuple[list, list]:
    """[(id, cluster, distance)], centroids; ids are unique."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in kept.items()}
        for n in range(len(centroids)):
            members = [kept[i] for i, c in own.items() if c == n]
            if members:
                centroids[n] = [sum(col) // len(members) for col in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept.items()), centroids


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    out = [(i, [c + rng.gauss(0, 0.6) for c in rng.choice(centres)]) for i in range(700)]
    out += [(i, out[0][1]) for i in range(700, 900)]  # one common vector
    return [*out, (900, None), (901, []), (902, [1.0] * 5), (903, [None, *[1.0] * 5]), (904, [math.nan] * 6), (905, [1.0] * 5 + [-math.inf])]


SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("k, rounds, scale", [(8, 10, 1), (3, 0, 1), (1, 2, 1), (5, 4, 10**4)])
def test_against_plain_iterations(spark, rows, k, rounds, scale):
    rows = [(i, v and [x and x * scale for x in v]) for i, v in rows]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "'x' as cluster", "1 as id")
    got = clusters.cluster(df, k, rounds, 6).collect()
    want, centroids = lloyd(rows, k, rounds, 6)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)


def test_few_rows_and_repeated_ones(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert clusters.cluster(empty, width=2).count() == 0
    few = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [3.0, 1.0])], SCHEMA)
    got = clusters.cluster(few, width=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert len({r.cluster for r in got}) == 2
