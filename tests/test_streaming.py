"""Streaming jobs end in the same state as the batch jobs over the same tables."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import reports, star
from shoplake.plans.lake import Lake
from shoplake.sources.feeds import read_table
from shoplake.streaming import jobs
from tests.compare import assert_same_rows


def test_line_totals_equal_batch_trend(spark, sf0001):
    assert_same_rows(jobs.streaming_batch_line_totals(spark, sf0001).collect(), reports.batch_revenue_trend(spark, sf0001).collect())


def test_product_upsert_equals_silver(spark, sf0001):
    want = star.silver_products(spark, sf0001).select("product_id", "stock_quantity", "inventory_risk", "list_price", "batch_id")
    assert_same_rows(jobs.streaming_product_upsert(spark, sf0001).collect(), want.collect())


def test_review_days_count_each_review_once(spark, sf0001):
    got = jobs.streaming_review_daily_counts(spark, sf0001).collect()
    total = sum(r.reviews for r in got)
    feed = read_table(spark, sf0001, "product_feed")
    distinct = feed.where("batch_id RLIKE '^[0-9]{14}$' AND id IS NOT NULL").selectExpr("id", "explode(reviews) AS r").where(
        "r.reviewerEmail IS NOT NULL AND r.date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$'"
    ).selectExpr("id", "r.reviewerEmail AS e", "try_cast(r.date AS timestamp) AS t").where("t IS NOT NULL").distinct().count()
    assert total == distinct


@pytest.mark.parametrize("job,table", [
    ("streaming_batch_line_totals", "cart_feed"), ("streaming_review_daily_counts", "product_feed"),
    ("streaming_product_upsert", "product_feed"), ("streaming_payload_ingest", "api_responses"),
])
def test_goes_on_with_files_that_arrive_after_a_stop(spark, sf0001, tmp_path, job, table):
    """Half of the table comes later, together with copies of rows that were there before the stop."""
    rows = read_table(spark, sf0001, table)
    late = F.pmod(F.hash("batch_id", *[c for c in ("id", "response_id") if c in rows.columns]), F.lit(4))
    lake, folder = Lake.scratch(spark, "test-stream"), f"{tmp_path}/{table}.parquet"
    rows.where(late < 2).repartition(3).write.parquet(folder)
    first = getattr(jobs, job)(spark, str(tmp_path), lake).collect()
    rows.where(late > 0).repartition(2).write.mode("append").parquet(folder)
    got = getattr(jobs, job)(spark, str(tmp_path), lake).collect()
    assert_same_rows(got, getattr(jobs, job)(spark, sf0001).collect())
    assert sorted(map(str, first)) != sorted(map(str, got))
    assert_same_rows(getattr(jobs, job)(spark, str(tmp_path), lake).collect(), got)
