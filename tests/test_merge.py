"""Merging duplicate customers: made-up records, and the whole job against a plain recount."""

from collections import defaultdict

from shoplake.operators import identity
from shoplake.plans import mining
from shoplake.plans.star import Star

CUSTOMERS = "customer_id int, batch_id string, customer_name string, email string, phone string, birth_date date, city string, country string"


def test_newest_known_values_win_and_sales_move(spark):
    """Made-up customers: 1, 2 and 3 are one person, 4 has no record and 5 no sales."""
    members = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)], "customer_id bigint, cluster_id bigint, cluster_size bigint")
    customers = spark.createDataFrame(
        [(1, "20260101000000", "Old", "old@x.example", "1", None, "A", None),
         (2, "20260102000000", "Two", None, "2", None, "B", None),
         (3, "20260102000000", "Three", "new@x.example", None, None, "C", None),
         (5, "20260101000000", None, None, None, None, None, "E")], CUSTOMERS)
    lines = spark.createDataFrame(
        [(10, 1, 0.1), (10, 2, 0.2), (11, 3, None), (12, 4, 5.0), (13, None, 7.0), (14, 99, 7.0)], "cart_id int, customer_id int, line_net_amount double")
    sales = identity.with_surviving_owner(lines, members)
    assert sorted((r.cart_id, r.customer_id) for r in sales.collect() if r.customer_id) == [(10, 1), (10, 1), (11, 1), (12, 4), (14, 99)]
    got = {r.customer_id: tuple(r[1:]) for r in identity.merged_customers(members, customers, sales).collect()}
    assert got == {
        1: ([1, 2, 3], "Two", "new@x.example", "2", None, "B", None, 2, 0.3),
        4: ([4], None, None, None, None, None, None, 1, 5.0),
        5: ([5], None, None, None, None, None, "E", 0, 0.0),
    }


def test_every_sale_counts_for_one_customer(spark, odd_dir):
    got = {r.customer_id: r for r in mining.merge_duplicate_customers(spark, odd_dir).collect()}
    owner = {r.customer_id: r.cluster_id for r in mining.customer_identity_clusters(spark, odd_dir).collect()}
    assert sorted(i for r in got.values() for i in r.merged_ids) == sorted(owner)
    assert all(owner[i] == r.customer_id for r in got.values() for i in r.merged_ids)
    carts, revenue = defaultdict(set), defaultdict(float)
    for line in Star(spark, odd_dir).fact_sales.collect():
        if line.customer_id in owner:
            carts[owner[line.customer_id]].add(line.cart_id)
            revenue[owner[line.customer_id]] += line.line_net_amount or 0.0
    assert {i: r.carts for i, r in got.items() if r.carts} == {i: len(c) for i, c in carts.items()}
    assert all(abs(r.net_revenue - revenue[i]) < 1e-6 for i, r in got.items())
