"""Physical plans: no Python in the hot path, no pair-emitting joins, pruned scans, bounded dedup."""

import pytest

from shoplake.plans import reports, star

CORE = [
    (star, "category_revenue"), (star, "customer_value"), (star, "inventory_risk_report"),
    (star, "product_review_health"), (star, "fact_sales"), (star, "fact_product_reviews"),
    (reports, "brand_revenue"), (reports, "country_revenue"), (reports, "feed_key_quality"),
    (reports, "sales_point_in_time_attributes"), (reports, "product_history_versions"),
    (reports, "late_batch_arrivals"), (reports, "cart_total_mismatches"),
    (reports, "customer_first_seen_cohorts"), (reports, "disappeared_entities"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CORE, ids=[n for _, n in CORE])
def test_no_python_and_no_pair_joins(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plans {banned}"


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(star.category_revenue(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "product_feed" in line]
    assert scans
    # The tie-break among same-batch duplicates compares every refined column, so those are read;
    # the embedded reviews and the landing lineage are not needed and must be pruned.
    for line in scans:
        assert "reviews" not in line and "source_api" not in line and "ingestion_timestamp" not in line


def test_dedup_limits_rows_before_shuffle(spark, sf001):
    text = plan_text(star.silver_cart_items(spark, sf001))
    assert "WindowGroupLimit" in text
