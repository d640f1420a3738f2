"""Jobs for business reports, data checks, extraction and history views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import checks, extract, history, reports
from shoplake.plans.star import Star
from shoplake.sources.feeds import FEEDS, Feeds


def brand_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, units and revenue share per brand."""
    return reports.brand_revenue(Star(spark, source_dir).fact_sales)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling products by net revenue in each category."""
    s = Star(spark, source_dir)
    return reports.top_products_per_category(s.fact_sales, s.dim_products)


def category_brand_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and units by category and brand, with subtotals and a grand total."""
    return reports.category_brand_rollup(Star(spark, source_dir).fact_sales)


def country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, carts and net revenue by customer country and state."""
    s = Star(spark, source_dir)
    return reports.country_revenue(s.owned_lines, s.dim_customers)


def age_group_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue and buyers per age group and category."""
    s = Star(spark, source_dir)
    return reports.age_group_category_mix(s.fact_sales, s.dim_customers)


def discount_band_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, gross and net revenue per line discount band."""
    return reports.discount_band_performance(Star(spark, source_dir).silver_cart_items)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts per number of lines, with their average net value."""
    s = Star(spark, source_dir)
    return reports.basket_size_distribution(s.dim_carts, s.silver_cart_items)


def review_rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per category and star rating."""
    return reports.review_rating_distribution(Star(spark, source_dir).fact_product_reviews)


def reviewer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity per reviewer email, case and padding ignored."""
    return reports.reviewer_activity(Star(spark, source_dir).silver_product_reviews)


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart-product keys sent more than once within one batch."""
    return checks.duplicate_sales_lines(Feeds(spark, source_dir).carts)


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose product is missing from the product dimension."""
    s = Star(spark, source_dir)
    return checks.orphan_sales(s.silver_cart_items, s.dim_products)


def orphan_key_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling references across the star schema."""
    s = Star(spark, source_dir)
    return checks.orphan_key_summary(s.fact_sales, s.silver_product_reviews, s.dim_products, s.dim_customers, s.dim_carts)


def cart_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart snapshots whose header totals disagree with their lines."""
    return checks.cart_total_mismatches(Feeds(spark, source_dir).carts)


def invalid_batch_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per dataset and malformed batch id, written unchanged to quarantine tables and counted there."""
    from shoplake.plans.lake import Lake
    from shoplake.sources.feeds import invalid_rows

    f = Feeds(spark, source_dir)
    lake = Lake.scratch(spark, "quarantine")
    for dataset in FEEDS:
        lake.quarantine(invalid_rows(f.raw(dataset)), dataset)
    kept = [spark.read.schema(f.raw(d).schema).parquet(lake.path("quarantine", d)) for d in FEEDS]
    return checks.invalid_batch_rows(kept)


def feed_key_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, repeated and clashing keys per feed and batch."""
    from pyspark.sql import functions as F

    f = Feeds(spark, source_dir)
    parts = [checks.key_quality(f.raw(d), F.col("id").cast("string")) for d in ("products", "users", "carts")]
    parts.append(checks.key_quality(f.raw("product_categories"), F.lower("slug")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_batch_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches landed after a batch with a greater id."""
    f = Feeds(spark, source_dir)
    return checks.late_batch_arrivals(checks.landing_times([f.raw(d) for d in FEEDS]))


def extract_cart_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed cart snapshot exploded into cart lines."""
    return extract.cart_items(Feeds(spark, source_dir).carts)


def extract_product_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed product snapshot exploded into embedded reviews."""
    return extract.product_reviews(Feeds(spark, source_dir).products)


def product_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions over batches."""
    return history.product_history_versions(Feeds(spark, source_dir).products)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer address versions over batches."""
    return history.customer_address_history(Feeds(spark, source_dir).users)


def price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List-price changes between consecutive appearances."""
    return history.price_changes(Feeds(spark, source_dir).products)


def stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock changes between consecutive appearances."""
    return history.stock_movements(Feeds(spark, source_dir).products)


def disappeared_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, customers and carts absent from their dataset's latest batch."""
    f = Feeds(spark, source_dir)
    return history.disappeared_entities([f.products, f.users, f.carts])


def batch_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts, lines, net value and customers per cart batch."""
    return history.batch_revenue_trend(Feeds(spark, source_dir).carts)


def sales_point_in_time_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current line with product attributes as of the line's batch."""
    s = Star(spark, source_dir)
    return history.sales_point_in_time_attributes(s.silver_cart_items, s.feeds.products)


def customer_first_seen_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer cohorts by first batch and their cart activity later."""
    f = Feeds(spark, source_dir)
    return history.customer_first_seen_cohorts(f.users, f.carts)


def cart_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and value change of each cart between consecutive snapshots."""
    return history.cart_snapshot_changes(Feeds(spark, source_dir).carts)


def line_price_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart lines priced differently from the catalog at the time, per product."""
    s = Star(spark, source_dir)
    asof = history.sales_point_in_time_attributes(s.silver_cart_items, s.feeds.products)
    return history.line_price_deviations(s.silver_cart_items, asof)
