"""Jobs that write one table each, against the same rows computed in one plan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans import layers, reports, star
from shoplake.plans.lake import Lake
from shoplake.plans.pipeline import GOLD_KEYS, Pipeline
from shoplake.sources.feeds import read_feed

KEYED = ["silver_products", "silver_categories", "silver_customers", "silver_carts", "silver_cart_items", "silver_product_reviews", *GOLD_KEYS]
FIRST, SECOND = (dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (10, 11))


def same_rows(got, want):
    assert got.columns == want.columns and [f.dataType for f in got.schema] == [f.dataType for f in want.schema]
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("name", KEYED)
def test_stored_table_equals_the_plan(spark, odd_dir, name):
    assert same_rows(getattr(layers, name)(spark, odd_dir), getattr(star, name)(spark, odd_dir))


@pytest.mark.parametrize("name", ["extract_cart_items", "extract_product_reviews"])
def test_extracted_rows_land_once(spark, odd_dir, name):
    lake = Lake.scratch(spark, "test-extract")
    getattr(layers, name)(spark, odd_dir, lake)
    assert same_rows(getattr(layers, name)(spark, odd_dir, lake), getattr(reports, name)(spark, odd_dir))


def test_second_run_stamps_only_what_changed(spark, sf0001, tmp_path):
    """The first run sees the feed without its newest batch."""
    feed = read_feed(spark, sf0001, "users")
    newest = feed.where("batch_id rlike '^[0-9]{14}$'").agg(F.max("batch_id")).first()[0]
    feed.where(F.col("batch_id") != newest).write.parquet(f"{tmp_path}/user_feed.parquet")
    lake = Lake.scratch(spark, "test-layers", 3)
    table = Pipeline(spark, sf0001, lake).silver_tables["customers"]
    before = {r.customer_id: r for r in layers.silver_customers(spark, str(tmp_path), lake, FIRST).collect()}
    after = {r.customer_id: r for r in layers.silver_customers(spark, sf0001, lake, SECOND).collect()}
    stamps = {r.customer_id: (r.created, r.updated) for r in table.read().select(
        "customer_id", F.unix_timestamp("created_timestamp").alias("created"), F.unix_timestamp("updated_timestamp").alias("updated")).collect()}
    first, second = int(FIRST.timestamp()), int(SECOND.timestamp())
    assert stamps == {i: (first if i in before else second, first if before.get(i) == r else second) for i, r in after.items()}
    assert len(set(stamps.values())) > 1
    malformed = feed.where("not batch_id rlike '^[0-9]{14}$'")
    assert malformed.count() == spark.read.parquet(lake.path("quarantine", "users")).count() > 0
    # An older feed brings nothing back.
    assert {r.customer_id: r for r in layers.silver_customers(spark, str(tmp_path), lake, SECOND).collect()} == after
