"""Basket mining, identity clusters and estimates against brute force on made-up and real rows."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.operators import approx, identity
from shoplake.plans.star import Star

# Made-up baskets: cart id -> products (repeats within a cart are on purpose).
BASKETS = {
    1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 3, 4], 4: [2, 3], 5: [1, 2, 2], 6: [1, 3],
    7: [1, 2, 5], 8: [5], 9: [1, 2, 3], 10: [4, 5], 11: [1, 2], 12: [6],
}


def lines(spark):
    rows = [(c, p, 1, 1.0) for c, ps in BASKETS.items() for p in ps]
    return spark.createDataFrame(rows, "cart_id int, product_id int, quantity int, line_net_amount double")


def brute_pairs(min_carts):
    sets = [set(v) for v in BASKETS.values()]
    item = Counter(p for s in sets for p in s)
    pair = Counter(pq for s in sets for pq in itertools.combinations(sorted(s), 2))
    return {(a, b): (n, item[a], item[b]) for (a, b), n in pair.items() if n >= min_carts}


def test_identity_clusters(spark):
    # Made-up contact rows: 1-2 share an email (case and padding differ), 2-3 a phone, 4 alone, 5 has blanks.
    rows = [
        (1, "A@x.test ", "+1 555-0100"), (2, "a@x.test", "555 0199"), (3, "c@x.test", "(555) 0199"),
        (4, "d@x.test", None), (5, "", ""), (6, None, None), (None, "a@x.test", None),
    ]
    users = spark.createDataFrame(rows, "id bigint, email string, phone string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.clusters(users).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_estimates_within_bounds(spark, sf001):
    s = Star(spark, sf001)
    est = {r.category_slug: (r.customers_estimate, r.lines) for r in approx.distinct_customers_estimate(s.fact_sales).collect()}
    exact = {
        r.category_slug: (r.c, r.n)
        for r in s.fact_sales.groupBy("category_slug").agg(F.count_distinct("customer_id").alias("c"), F.count("*").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, (e, n) in est.items():
        assert n == exact[k][1]
        assert abs(e - exact[k][0]) <= 0.05 * exact[k][0]
    prices = defaultdict(list)
    for r in s.dim_products.where(F.col("net_unit_price").isNotNull()).select("category_slug", "net_unit_price").collect():
        prices[r.category_slug].append(r.net_unit_price)
    for r in approx.price_quantiles(s.dim_products).collect():
        vals = sorted(prices[r.category_slug])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
    units = Counter()
    for r in s.silver_cart_items.select("product_id", "quantity").collect():
        units[r.product_id] += r.quantity or 0
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in approx.heavy_hitters(s.silver_cart_items).collect()}
    for p, u in units.items():
        if u > 0.01 * total:
            assert p in got and abs(got[p] - u) <= 0.001 * total
        if u <= 0.009 * total:
            assert p not in got
