"""A hand-made batch with worked-out results: every rule of the silver layer, the star and the views.

All rows below are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from shoplake.plans import reports, star

BATCH = "20260101000000"
TS = dt.datetime(2026, 1, 1, 0, 5, tzinfo=dt.timezone.utc)
WHEN = "2024-05-23T08:56:21.618Z"


def review(rating, who):
    email = f"{who}@example.com" if who else None
    return Row(rating=rating, comment="ok", date=WHEN, reviewerName=who, reviewerEmail=email)


def product(pid, title, category, brand, price, pct, stock, reviews):
    return dict(
        id=pid, title=title, description="d", category=category, brand=brand, sku="s", price=price,
        discountPercentage=pct, rating=4.0, stock=stock, availabilityStatus="In Stock", minimumOrderQuantity=1,
        warrantyInformation="w", shippingInformation="s", returnPolicy="r", weight=1.0,
        dimensions=Row(width=1.0, height=1.0, depth=1.0), thumbnail="t", tags=["x"], reviews=reviews,
    )


def line(pid, title, price, qty, total, pct, net):
    return Row(id=pid, title=title, price=float(price), quantity=qty, total=float(total),
               discountPercentage=float(pct), discountedTotal=float(net))


def lineage(rows, dataset):
    return [dict(r, ingestion_timestamp=TS, source_api=f"https://shop.test/{dataset}", dataset_name=dataset,
                 batch_id=BATCH) for r in rows]


@pytest.fixture(scope="module")
def batch_a(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("batch-a"))
    schema = {t: spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).schema
              for t in ("product_feed", "user_feed", "cart_feed", "category_feed")}
    products = [
        product(1, "red LIPSTICK", "Beauty", "Acme", 10.0, 10.0, 10, [review(5, "a"), review(3, "b")]),
        product(1, "red LIPSTICK", "Beauty", "Acme", 10.0, 10.0, 10, [review(5, "a"), review(3, "b")]),
        product(2, "desk lamp", "home-decoration", None, 500.0, 0.0, 11, [review(3, "a")]),
        product(3, "oak table", "home-decoration", " ", 1875.0, 20.0, 50,
                [review(2, "a"), review(None, "b"), review(5, None)]),
        product(4, "face cream", "beauty", "Acme", 19.99, 7.5, 51, None),
        product(5, "hand soap", "beauty", "Acme", 2.5, 0.0, None, []),
        product(None, "dropped", "beauty", "Acme", 1.0, 0.0, 1, None),
    ]
    users = [
        dict(id=1, firstName="ann", lastName="LEE", age=24),
        dict(id=2, firstName="bo", lastName=None, age=25),
        dict(id=3, firstName="cy", lastName="o'neil", age=54),
        dict(id=4, firstName="di", lastName="fox", age=None),
    ]
    users = [dict(u, email=None, phone=None, gender=None, birthDate=None, address=None, company=None) for u in users]
    carts = [
        dict(id=10, userId=1, total=3750.0, discountedTotal=3000.0, products=[line(3, "oak table", 1875, 2, 3750, 20, 3000)]),
        dict(id=11, userId=2, total=1000.0, discountedTotal=1000.0, products=[line(2, "desk lamp", 500, 2, 1000, 0, 1000)]),
        dict(id=12, userId=3, total=65.0, discountedTotal=59.0, products=[
            line(1, "red LIPSTICK", 10, 3, 30, 10, 27), line(1, "red LIPSTICK", 10, 3, 30, 10, 27),
            line(99, "mystery box", 5, 1, 5, 0, 5)]),
        dict(id=13, userId=4, total=0.0, discountedTotal=0.0, products=None),
        dict(id=14, userId=77, total=10.0, discountedTotal=9.0, products=[line(1, "red LIPSTICK", 10, 1, 10, 10, 9)]),
    ]
    carts = [dict(c, totalProducts=None, totalQuantity=None) for c in carts]
    categories = [dict(slug="Beauty", name="beauty care", url="u"), dict(slug=None, name="dropped", url="u")]
    feeds = {
        "product_feed": lineage(products, "products"),
        "user_feed": lineage(users, "users"),
        "cart_feed": lineage(carts, "carts"),
        "category_feed": lineage(categories, "product_categories"),
    }
    for table, rows in feeds.items():
        df = spark.createDataFrame([Row(**{f.name: r.get(f.name) for f in schema[table].fields}) for r in rows], schema[table])
        df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_silver_counts_and_rules(spark, batch_a):
    assert star.silver_products(spark, batch_a).count() == 5
    assert star.silver_categories(spark, batch_a).count() == 1
    assert star.silver_customers(spark, batch_a).count() == 4
    assert star.silver_carts(spark, batch_a).count() == 5
    assert star.silver_cart_items(spark, batch_a).count() == 5
    assert star.silver_product_reviews(spark, batch_a).count() == 5
    p = {r.product_id: r for r in star.dim_products(spark, batch_a).collect()}
    assert p[4].net_unit_price == 18.49
    assert p[2].brand_name == "other" and p[3].brand_name == "other"
    assert p[1].category_slug == "beauty" and p[1].category_name == "Beauty Care"
    assert p[2].category_name == "Home Decoration"
    carts = {r.cart_id: r for r in star.silver_carts(spark, batch_a).collect()}
    assert carts[12].cart_discount_pct == 9.23 and carts[13].cart_discount_pct == 0.0
    ids = {(r.product_id, r.reviewer_email): r.review_id for r in star.fact_product_reviews(spark, batch_a).collect()}
    assert ids[(1, "a@example.com")] == "40264033dc7705b75a6eb2812bff47204b0e75a5a10cf273c39582fd3f3d2b5a"


def test_checks(spark, batch_a):
    assert reports.duplicate_sales_lines(spark, batch_a).collect()[0].sales_line_id == "12-1"
    assert reports.orphan_sales(spark, batch_a).first().orphan_sales == 1
    orphan = [r for r in star.fact_sales(spark, batch_a).collect() if r.sales_line_id == "12-99"]
    assert orphan and orphan[0].product_name == "mystery box" and orphan[0].category_slug is None


def test_category_revenue(spark, batch_a):
    got = {r.category_slug: tuple(r)[2:] for r in star.category_revenue(spark, batch_a).collect()}
    assert got == {
        "home-decoration": (2, 2, 2, 4, 4750.0, 750.0, 4000.0, 1400.0, 2000.0, 15.79),
        "beauty": (2, 2, 1, 4, 40.0, 4.0, 36.0, 12.6, 18.0, 10.0),
        None: (1, 1, 1, 1, 5.0, 0.0, 5.0, 1.75, 5.0, 0.0),
    }


def test_customer_value(spark, batch_a):
    got = {
        r.customer_id: (r.customer_name, r.age_group, r.carts, r.distinct_products, r.units_purchased, r.net_revenue,
                        r.discount_amount, r.avg_order_value, r.customer_value_segment)
        for r in star.customer_value(spark, batch_a).collect()
    }
    assert got == {
        1: ("Ann Lee", "18-24", 1, 1, 2, 3000.0, 750.0, 3000.0, "VIP"),
        2: ("Bo", "25-34", 1, 1, 2, 1000.0, 0.0, 1000.0, "GROWTH"),
        3: ("Cy O'neil", "45-54", 1, 2, 4, 32.0, 3.0, 32.0, "STANDARD"),
        4: ("Di Fox", "55+", 0, 0, 0, 0.0, 0.0, 0.0, "NO_PURCHASE"),
    }


def test_inventory_and_review_health(spark, batch_a):
    inv = {r.product_id: (r.inventory_risk, r.replenishment_priority, r.units_sold, r.net_revenue)
           for r in star.inventory_risk_report(spark, batch_a).collect()}
    assert inv == {
        1: ("LOW_STOCK", 1, 4, 36.0), 2: ("WATCH", 2, 2, 1000.0), 3: ("WATCH", 2, 2, 3000.0),
        4: ("HEALTHY", 3, 0, 0.0), 5: ("HEALTHY", 3, 0, 0.0),
    }
    health = {r.product_id: (r.review_count, r.avg_review_rating, r.positive_reviews, r.neutral_reviews,
                             r.negative_reviews, r.review_health)
              for r in star.product_review_health(spark, batch_a).collect()}
    assert health == {
        1: (2, 4.0, 1, 1, 0, "HEALTHY"), 2: (1, 3.0, 0, 1, 0, "WATCH"), 3: (2, 2.0, 0, 0, 2, "QUALITY_RISK"),
        4: (0, None, 0, 0, 0, "NO_REVIEWS"), 5: (0, None, 0, 0, 0, "NO_REVIEWS"),
    }
