"""Jobs that bring one table of a lake up to date from all landed feeds, and return it.

Rows with malformed batch ids go to the quarantine. Refined tables take the
current row of every key through a guarded upsert, so a newer stored row stays;
in tables of the star the last write wins. Keys that were there before keep
their ``created_timestamp``, and rows that don't change their
``updated_timestamp`` too. Nothing is deleted. Without a ``lake``, a job writes
to a new one under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import extract
from shoplake.operators.latest import latest_per_key
from shoplake.plans.erasure import admitted
from shoplake.plans.lake import Lake
from shoplake.plans.pipeline import SILVER, Pipeline
from shoplake.plans.star import Star
from shoplake.session import bucket_count, input_bytes
from shoplake.sources.feeds import FEEDS, Feeds, invalid_rows, table_path, valid_rows


def _lake(spark: SparkSession, source_dir: str, *datasets: str) -> Lake:
    size = sum(input_bytes(spark, table_path(source_dir, FEEDS[d])) for d in datasets)
    return Lake.scratch(spark, "layers", bucket_count(size))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _label(clock: dt.datetime) -> str:
    """The name under which the changes of a run over all batches are kept."""
    return clock.strftime("all-%Y%m%d%H%M%S")


def _refine(spark: SparkSession, source_dir: str, table: str, lake: Lake | None, clock: dt.datetime | None) -> DataFrame:
    dataset, candidates, keys = SILVER[table]
    pipeline = Pipeline(spark, source_dir, lake or _lake(spark, source_dir, dataset))
    feed, clock = admitted(pipeline.lake, dataset, pipeline.feeds.raw(dataset)), clock or _now()
    pipeline.lake.quarantine(invalid_rows(feed), dataset)
    pipeline.silver_tables[table].upsert(latest_per_key(candidates(valid_rows(feed)), keys), clock, _label(clock))
    return pipeline.silver(table)


def _build(spark: SparkSession, source_dir: str, table: str, lake: Lake | None, clock: dt.datetime | None) -> DataFrame:
    pipeline, clock = Pipeline(spark, source_dir, lake or _lake(spark, source_dir, *FEEDS)), clock or _now()
    pipeline.gold_tables[table].upsert(getattr(Star(spark, source_dir), table), clock, _label(clock))
    return pipeline.gold(table)


def _extract(spark: SparkSession, source_dir: str, dataset: str, children: str, rows: DataFrame, lake: Lake | None) -> DataFrame:
    lake = lake or _lake(spark, source_dir, dataset)
    lake.land_batches(rows.hint("rebalance", "batch_id"), children)
    return lake.bronze(children, rows.schema).select(*rows.columns)


def silver_products(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Current typed products: normalised names, net price, inventory risk."""
    return _refine(spark, source_dir, "products", lake, clock)


def silver_categories(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """One current row per lower-cased category slug."""
    return _refine(spark, source_dir, "product_categories", lake, clock)


def silver_customers(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Current customers: full name, flattened address and company, birth date, age group."""
    return _refine(spark, source_dir, "customers", lake, clock)


def silver_carts(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Current cart headers with the source totals and derived discount."""
    return _refine(spark, source_dir, "carts", lake, clock)


def silver_cart_items(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Current cart lines keyed by cart and product."""
    return _refine(spark, source_dir, "cart_items", lake, clock)


def silver_product_reviews(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Current reviews keyed by product, reviewer email and review time."""
    return _refine(spark, source_dir, "product_reviews", lake, clock)


def dim_products(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Product dimension with a readable category name for every slug."""
    return _build(spark, source_dir, "dim_products", lake, clock)


def dim_customers(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Customer dimension."""
    return _build(spark, source_dir, "dim_customers", lake, clock)


def dim_carts(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Cart dimension, carts without lines included."""
    return _build(spark, source_dir, "dim_carts", lake, clock)


def fact_sales(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Sales fact: one row per current cart line, orphans kept."""
    return _build(spark, source_dir, "fact_sales", lake, clock)


def fact_product_reviews(spark: SparkSession, source_dir: str, lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Review fact with a stable hashed review id."""
    return _build(spark, source_dir, "fact_product_reviews", lake, clock)


def extract_cart_items(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every landed cart snapshot exploded into cart lines; each batch replaces its partition."""
    return _extract(spark, source_dir, "carts", "cart_items", extract.cart_items(Feeds(spark, source_dir).carts), lake)


def extract_product_reviews(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every landed product snapshot exploded into embedded reviews; each batch replaces its partition."""
    return _extract(spark, source_dir, "products", "product_reviews", extract.product_reviews(Feeds(spark, source_dir).products), lake)
