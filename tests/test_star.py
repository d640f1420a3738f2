"""Silver layer, star schema and views against the reference SQL, at sf0.01 and on odd rows."""

import pytest

from shoplake.plans import star, star_sql
from tests.compare import compare_job

CASES = [
    ("silver_products", star_sql.SILVER_PRODUCTS_SQL),
    ("silver_categories", star_sql.SILVER_CATEGORIES_SQL),
    ("silver_customers", star_sql.SILVER_CUSTOMERS_SQL),
    ("silver_carts", star_sql.SILVER_CARTS_SQL),
    ("silver_cart_items", star_sql.SILVER_CART_ITEMS_SQL),
    ("silver_product_reviews", star_sql.SILVER_PRODUCT_REVIEWS_SQL),
    ("dim_products", star_sql.DIM_PRODUCTS_SQL),
    ("dim_customers", star_sql.DIM_CUSTOMERS_SQL),
    ("dim_carts", star_sql.DIM_CARTS_SQL),
    ("fact_sales", star_sql.FACT_SALES_SQL),
    ("fact_product_reviews", star_sql.FACT_PRODUCT_REVIEWS_SQL),
    ("category_revenue", star_sql.CATEGORY_REVENUE_SQL),
    ("customer_value", star_sql.CUSTOMER_VALUE_SQL),
    ("inventory_risk_report", star_sql.INVENTORY_RISK_REPORT_SQL),
    ("product_review_health", star_sql.PRODUCT_REVIEW_HEALTH_SQL),
    ("category_revenue_ranked", star_sql.CATEGORY_REVENUE_RANKED_SQL),
    ("customer_value_ranked", star_sql.CUSTOMER_VALUE_RANKED_SQL),
    ("replenishment_queue", star_sql.REPLENISHMENT_QUEUE_SQL),
    ("review_health_ranked", star_sql.REVIEW_HEALTH_RANKED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, duck001, name, sql):
    compare_job(getattr(star, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,sql", CASES[:15], ids=[c[0] for c in CASES[:15]])
def test_matches_duckdb_odd(spark, odd_dir, duck_odd, name, sql):
    compare_job(getattr(star, name)(spark, odd_dir), duck_odd, sql)


def test_views_are_queryable_by_name(spark, sf001):
    for name in ("category_revenue", "customer_value", "inventory_risk_report", "product_review_health"):
        df = getattr(star, name)(spark, sf001)
        assert spark.table(name).count() == df.count()
