"""A hot customer and a hot product, each holding a third of the rows: exact results, map-side combining."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Row

from shoplake.operators.latest import latest_per_key
from shoplake.operators.star import fact_sales
from shoplake.plans import star

BATCH = "20260101000000"


@pytest.fixture(scope="module")
def skewed(spark, sf0001, tmp_path_factory):
    # Made-up feeds: customer 1 owns a third of the carts and product 1 is in a third of the lines.
    folder = str(tmp_path_factory.mktemp("skewed"))
    schema = {t: spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).schema
              for t in ("product_feed", "user_feed", "cart_feed", "category_feed")}
    lineage = dict(ingestion_timestamp=None, source_api="s", batch_id=BATCH)
    products = [dict(id=p, title=f"p{p}", category=f"c{p % 3}", brand="b", price=10.0, discountPercentage=0.0, stock=p,
                     dataset_name="products", **lineage) for p in range(1, 31)]
    users = [dict(id=u, firstName=f"u{u}", age=30, dataset_name="users", **lineage) for u in range(1, 41)]
    carts = []
    for c in range(1, 1201):
        owner = 1 if c % 3 == 0 else 2 + c % 39
        lines = [Row(id=1 if (c + k) % 3 == 0 else 2 + (c * 7 + k) % 29, title="t", price=2.5, quantity=1 + k,
                     total=2.5 * (1 + k), discountPercentage=10.0, discountedTotal=2.25 * (1 + k)) for k in range(3)]
        seen, unique = set(), []
        for ln in lines:
            if ln.id not in seen:
                seen.add(ln.id)
                unique.append(ln)
        carts.append(dict(id=c, userId=owner, total=1.0, discountedTotal=1.0, products=unique, dataset_name="carts", **lineage))
    categories = [dict(slug=f"c{i}", name=f"cat {i}", url="u", dataset_name="product_categories", **lineage) for i in range(3)]
    for table, rows in {"product_feed": products, "user_feed": users, "cart_feed": carts, "category_feed": categories}.items():
        data = [Row(**{f.name: r.get(f.name) for f in schema[table].fields}) for r in rows]
        spark.createDataFrame(data, schema[table]).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder, carts


def r2(x):
    return float(Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_hot_customer_value_is_exact(spark, skewed):
    folder, carts = skewed
    net = defaultdict(Decimal)
    units = defaultdict(int)
    count = defaultdict(int)
    for c in carts:
        count[c["userId"]] += 1
        for ln in c["products"]:
            net[c["userId"]] += Decimal(str(ln.discountedTotal))
            units[c["userId"]] += ln.quantity
    got = {r.customer_id: (r.carts, r.units_purchased, r.net_revenue) for r in star.customer_value(spark, folder).collect()}
    for u in count:
        assert got[u] == (count[u], units[u], r2(net[u]))
    assert count[1] == 400


def test_hot_product_revenue_is_exact(spark, skewed):
    folder, carts = skewed
    units = defaultdict(int)
    for c in carts:
        for ln in c["products"]:
            units[ln.id] += ln.quantity
    got = {r.product_id: r.units_sold for r in star.inventory_risk_report(spark, folder).collect()}
    assert got == {p: units.get(p, 0) for p in range(1, 31)}


def test_hot_keys_are_combined_before_the_shuffle(spark, skewed):
    folder, _ = skewed
    text = star.customer_value(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in text or "partial_sum" in text
    text = star.silver_cart_items(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_lines_of_a_best_seller_are_split_between_tasks(spark):
    # Sizes at which a few thousand rows count as large.
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k"}
    lines = spark.range(9000).selectExpr(
        "cast(id as int) cart_id", "cast(if(id % 3 = 0, 1, id % 50) as int) product_id", "1 customer_id", "'t' product_name", "1.0D unit_price", "1 quantity",
        "1.0D line_gross_amount", "0.0D line_discount_pct", "0.0D line_discount_amount", "1.0D line_net_amount")
    carts = spark.range(9000).selectExpr("cast(id as int) cart_id", "1 customer_id")
    products = spark.range(50).selectExpr(
        "cast(id as int) product_id", "'p' product_name", "'c' category_slug", "'C' category_name", "'b' brand_name", "1 stock_quantity", "'WATCH' inventory_risk", "'1' batch_id")
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        sales = fact_sales(lines, carts, latest_per_key(products, ["product_id"]), star.SNAPSHOT_DATE)
        assert len(sales.collect()) == 9000
        assert "SortMergeJoin(skew=true)" in sales._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
