"""Connected components on long chains, stars and odd edges."""

from __future__ import annotations

import random

from shoplake.operators import identity
from shoplake.operators.components import connected_components


def test_chain_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5000 + i) for i in range(1, 300)]
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame(chain + star + [(7000, 7000), (8001, 8000), (8000, 8001), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = dict.fromkeys(range(1001), 0) | dict.fromkeys(range(5000, 5300), 5000) | {7000: 7000, 8000: 8000, 8001: 8000}
    assert got == want


def test_long_chain_of_shared_contacts(spark):
    # Made-up users: each shares an email with the one before and a phone with the one after.
    users = [(i, f"u{i // 2}@example.com", str(1000 + (i + 1) // 2)) for i in range(1000)]
    got = identity.clusters(spark.createDataFrame(users, "id long, email string, phone string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(0, 1000)} and len(got) == 1000
