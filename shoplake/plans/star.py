"""Jobs for the silver layer, the star schema and the analytic views.

``Star`` wires the layers of one source folder together lazily, so a job asks
only for what it needs and Spark plans the whole chain at once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import refine, star, views
from shoplake.sources.feeds import Feeds

# Load date stamped on sales lines as snapshot_date.
SNAPSHOT_DATE = dt.date(2026, 3, 10)


class Star:
    """Silver state, dimensions, facts and views over all valid batches of a source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, snapshot_date: dt.date = SNAPSHOT_DATE):
        self.spark = spark
        self.feeds = Feeds(spark, source_dir)
        self.snapshot_date = snapshot_date

    @cached_property
    def silver_products(self) -> DataFrame:
        return refine.silver_products(self.feeds.products)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return refine.silver_categories(self.feeds.categories)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return refine.silver_customers(self.feeds.users)

    @cached_property
    def silver_carts(self) -> DataFrame:
        return refine.silver_carts(self.feeds.carts)

    @cached_property
    def silver_cart_items(self) -> DataFrame:
        return refine.silver_cart_items(self.feeds.carts)

    @cached_property
    def silver_product_reviews(self) -> DataFrame:
        return refine.silver_product_reviews(self.feeds.products)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.silver_products, self.silver_categories)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.silver_customers)

    @cached_property
    def dim_carts(self) -> DataFrame:
        return star.dim_carts(self.silver_carts)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.silver_cart_items, self.dim_carts, self.dim_products, self.snapshot_date)

    @cached_property
    def owned_lines(self) -> DataFrame:
        """Sales lines with their owner only: the fact's measures without the product join."""
        return star.owned_lines(self.silver_cart_items, self.dim_carts)

    @cached_property
    def fact_product_reviews(self) -> DataFrame:
        return star.fact_product_reviews(self.silver_product_reviews, self.dim_products)

    @cached_property
    def ref_inventory_status(self) -> DataFrame:
        return star.ref_inventory_status(self.spark)

    @cached_property
    def category_revenue(self) -> DataFrame:
        return views.category_revenue(self.fact_sales)

    @cached_property
    def customer_value(self) -> DataFrame:
        return views.customer_value(self.dim_customers, self.owned_lines)

    @cached_property
    def inventory_risk_report(self) -> DataFrame:
        # The fact's product id and measures are the refined line's own, so the lines serve directly.
        return views.inventory_risk_report(self.dim_products, self.silver_cart_items, self.ref_inventory_status)

    @cached_property
    def product_review_health(self) -> DataFrame:
        # Ratings and labels of the review fact are the refined review's own.
        return views.product_review_health(self.dim_products, self.silver_product_reviews)


def named(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a view of the session under ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current typed products: normalised names, net price, inventory risk."""
    return Star(spark, source_dir).silver_products


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per lower-cased category slug."""
    return Star(spark, source_dir).silver_categories


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers: full name, flattened address and company, birth date, age group."""
    return Star(spark, source_dir).silver_customers


def silver_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current cart headers with the source totals and derived discount."""
    return Star(spark, source_dir).silver_carts


def silver_cart_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current cart lines keyed by cart and product."""
    return Star(spark, source_dir).silver_cart_items


def silver_product_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current reviews keyed by product, reviewer email and review time."""
    return Star(spark, source_dir).silver_product_reviews


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with a readable category name for every slug."""
    return Star(spark, source_dir).dim_products


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension."""
    return Star(spark, source_dir).dim_customers


def dim_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart dimension, carts without lines included."""
    return Star(spark, source_dir).dim_carts


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per current cart line, orphans kept."""
    return Star(spark, source_dir).fact_sales


def fact_product_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact with a stable hashed review id."""
    return Star(spark, source_dir).fact_product_reviews


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product category. Also queryable by name in the session."""
    return named(Star(spark, source_dir).category_revenue, "category_revenue")


def customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value and segment per customer, including customers who never bought. Also queryable by name in the session."""
    return named(Star(spark, source_dir).customer_value, "customer_value")


def inventory_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock risk, replenishment priority and sales per product. Also queryable by name in the session."""
    return named(Star(spark, source_dir).inventory_risk_report, "inventory_risk_report")


def product_review_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review health per product. Also queryable by name in the session."""
    return named(Star(spark, source_dir).product_review_health, "product_review_health")


def category_revenue_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue with positions by net revenue, highest first."""
    return views.category_revenue_ranked(Star(spark, source_dir).category_revenue)


def customer_value_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer value with positions by net revenue, highest first."""
    return views.customer_value_ranked(Star(spark, source_dir).customer_value)


def replenishment_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory risk report as a work queue: most urgent first, then revenue at stake."""
    return views.replenishment_queue(Star(spark, source_dir).inventory_risk_report)


def review_health_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review health from the worst average rating, unrated products first."""
    return views.review_health_ranked(Star(spark, source_dir).product_review_health)
