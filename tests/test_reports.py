"""Reports, checks, history views and ledger queries against the reference SQL."""

import pytest

from shoplake.plans import reports, reports_sql
from tests.compare import compare_job

REPORTS = [
    "brand_revenue", "top_products_per_category", "category_brand_rollup", "country_revenue",
    "age_group_category_mix", "discount_band_performance", "basket_size_distribution",
    "review_rating_distribution", "reviewer_activity", "duplicate_sales_lines", "orphan_sales",
    "orphan_key_summary", "cart_total_mismatches", "invalid_batch_quarantine", "feed_key_quality",
    "late_batch_arrivals", "extract_cart_items", "extract_product_reviews", "product_history_versions",
    "customer_address_history", "price_changes", "stock_movements", "disappeared_entities",
    "batch_revenue_trend", "sales_point_in_time_attributes", "customer_first_seen_cohorts",
    "cart_snapshot_changes", "line_price_deviations",
]


def sql_for(name):
    return getattr(reports_sql, name.upper() + "_SQL")


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_duckdb(spark, sf001, duck001, name):
    compare_job(getattr(reports, name)(spark, sf001), duck001, sql_for(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_odd_rows(spark, odd_dir, duck_odd, name):
    compare_job(getattr(reports, name)(spark, odd_dir), duck_odd, sql_for(name))


def test_incremental_history_equals_one_plan(spark, sf001, duck001):
    from shoplake.plans import history

    compare_job(history.product_history_versions(spark, sf001), duck001, reports_sql.PRODUCT_HISTORY_VERSIONS_SQL)
    compare_job(history.customer_address_history(spark, sf001), duck001, reports_sql.CUSTOMER_ADDRESS_HISTORY_SQL)
