"""Jobs for basket mining, identity resolution, estimates and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import approx, baskets, history, identity, models
from shoplake.plans.lake import Lake
from shoplake.plans.star import Star
from shoplake.sources.feeds import Feeds


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least five carts, with confidences."""
    return baskets.pair_affinity(Star(spark, source_dir).silver_cart_items)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets held by at least 0.1% of carts with lines."""
    return baskets.frequent_itemsets(Star(spark, source_dir).silver_cart_items)


def co_purchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of products on the co-purchase graph."""
    return baskets.co_purchase_rank(Star(spark, source_dir).silver_cart_items)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked by shared email or phone, transitively."""
    return identity.clusters(Feeds(spark, source_dir).users)


def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge customer records of one person; the survivor owns all of that person's carts and sales.

    Writes ``customer_merges``, which maps every id to the surviving one, and the
    carts and sales under surviving ids.
    """
    s = Star(spark, source_dir)
    lake = Lake.scratch(spark, "merge")
    members = lake.overwrite("control", "customer_merges", identity.clusters(s.feeds.users))
    lake.overwrite("gold", "dim_carts", identity.with_surviving_owner(s.dim_carts, members))
    sales = lake.overwrite("gold", "fact_sales", identity.with_surviving_owner(s.fact_sales, members))
    return identity.merged_customers(members, s.silver_customers, sales)


def approx_distinct_customers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per category."""
    return approx.distinct_customers_estimate(Star(spark, source_dir).fact_sales)


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile net price per category."""
    return approx.price_quantiles(Star(spark, source_dir).dim_products)


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with more than 1% of all units sold."""
    return approx.heavy_hitters(Star(spark, source_dir).silver_cart_items)


def review_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review sentiment predicted from comment text; held-out rows marked."""
    s = Star(spark, source_dir)
    from shoplake.functions import review_id

    reviews = s.silver_product_reviews.withColumn(
        "review_id", review_id("product_id", "reviewer_email", "review_timestamp")
    )
    return models.sentiment_model(reviews.select("review_id", "product_id", "review_comment", "sentiment_label"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural segments from recency, frequency and monetary value of carts."""
    s = Star(spark, source_dir)
    return models.customer_segments(models.rfm_features(s.dim_customers, s.feeds.carts))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per product forecast for the next batch."""
    f = Feeds(spark, source_dir)
    return models.demand_forecast(f.carts, f.products)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products that a customer has not bought yet, by collaborative filtering."""
    s = Star(spark, source_dir)
    return models.recommendations(s.owned_lines, s.dim_customers)


def stockout_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of LOW_STOCK at each product's next appearance."""
    f = Feeds(spark, source_dir)
    rows = history.product_rows_per_batch(f.products)
    return models.stockout_model(rows, models.units_per_batch(f.carts))
