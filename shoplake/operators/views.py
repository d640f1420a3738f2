"""The four analytic views over the star schema, and their ranked forms.

Sales are aggregated per key before joining to the dimension (both are unique
on the key, so this equals joining first), which keeps the join one-to-one and
lets partial aggregation collapse hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import exact_sum, round2, safe_ratio
from shoplake.operators.ordering import with_position


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per category; lines of unknown products form one group with null slug and name."""
    agg = sales.groupBy("category_slug", "category_name").agg(
        F.count_distinct("cart_id").alias("carts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products_sold"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        exact_sum("line_gross_amount").alias("_gross"),
        exact_sum("line_discount_amount").alias("_discount"),
        exact_sum("line_net_amount").alias("_net"),
        exact_sum("gross_margin_proxy").alias("_margin"),
    )
    return agg.select(
        "category_slug",
        "category_name",
        "carts",
        "customers",
        "products_sold",
        "units_sold",
        round2("_gross").alias("gross_revenue"),
        round2("_discount").alias("discount_amount"),
        round2("_net").alias("net_revenue"),
        round2("_margin").alias("gross_margin_proxy"),
        round2(safe_ratio("_net", "carts")).alias("revenue_per_cart"),
        round2(safe_ratio("_discount", "_gross") * 100).alias("effective_discount_pct"),
    )


def value_segment(net_revenue) -> Column:
    """VIP from 3000, GROWTH from 1000, STANDARD above 0, else NO_PURCHASE (on rounded revenue)."""
    r = F.col(net_revenue) if isinstance(net_revenue, str) else net_revenue
    return (
        F.when(r >= 3000, F.lit("VIP"))
        .when(r >= 1000, F.lit("GROWTH"))
        .when(r > 0, F.lit("STANDARD"))
        .otherwise(F.lit("NO_PURCHASE"))
    )


def customer_value(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Value per dimension customer, zeros for customers who never bought."""
    per_customer = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("cart_id").alias("_carts"),
        F.count_distinct("product_id").alias("_products"),
        F.sum("quantity").cast("bigint").alias("_units"),
        exact_sum("line_net_amount").alias("_net"),
        exact_sum("line_discount_amount").alias("_discount"),
    )
    joined = customers.select(
        "customer_id", "customer_name", "gender", "age_group", "city", "state", "country"
    ).join(per_customer, "customer_id", "left")
    net = F.coalesce(round2("_net"), F.lit(0.0))
    return joined.select(
        "customer_id",
        "customer_name",
        "gender",
        "age_group",
        "city",
        "state",
        "country",
        F.coalesce("_carts", F.lit(0)).cast("bigint").alias("carts"),
        F.coalesce("_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_purchased"),
        net.alias("net_revenue"),
        F.coalesce(round2("_discount"), F.lit(0.0)).alias("discount_amount"),
        F.coalesce(round2(safe_ratio("_net", "_carts")), F.lit(0.0)).alias("avg_order_value"),
        value_segment(net).alias("customer_value_segment"),
    )


def inventory_risk_report(products: DataFrame, sales: DataFrame, reference: DataFrame) -> DataFrame:
    """Every product with its risk, replenishment priority and action, and what it sold."""
    per_product = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("_units"),
        exact_sum("line_net_amount").alias("_net"),
    )
    ref = F.broadcast(
        reference.select(
            "inventory_risk",
            F.col("priority").alias("replenishment_priority"),
            F.col("action").alias("recommended_action"),
        )
    )
    joined = products.join(per_product, "product_id", "left").join(ref, "inventory_risk", "left")
    return joined.select(
        "product_id",
        "product_name",
        "category_slug",
        "category_name",
        "brand_name",
        "stock_quantity",
        "inventory_risk",
        "replenishment_priority",
        "recommended_action",
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(round2("_net"), F.lit(0.0)).alias("net_revenue"),
        "rating",
        "availability_status",
    )


def review_health(avg_rating: Column, review_count: Column) -> Column:
    """NO_REVIEWS without rows; else HEALTHY from an average of 4, WATCH from 3, else QUALITY_RISK."""
    a, n = avg_rating, review_count
    return (
        F.when(n == 0, F.lit("NO_REVIEWS"))
        .when(a >= 4, F.lit("HEALTHY"))
        .when(a >= 3, F.lit("WATCH"))
        .otherwise(F.lit("QUALITY_RISK"))
    )


def product_review_health(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count, average rating, sentiment counts and a health class per product."""
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_count"),
        F.avg("review_rating").alias("_avg"),
        F.count_if(F.col("sentiment_label") == "POSITIVE").alias("_pos"),
        F.count_if(F.col("sentiment_label") == "NEUTRAL").alias("_neu"),
        F.count_if(F.col("sentiment_label") == "NEGATIVE").alias("_neg"),
    )
    joined = products.select(
        "product_id", "product_name", "category_slug", "category_name", "brand_name"
    ).join(per_product, "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        "category_slug",
        "category_name",
        "brand_name",
        F.coalesce("_count", F.lit(0)).cast("bigint").alias("review_count"),
        round2("_avg").alias("avg_review_rating"),
        F.coalesce("_pos", F.lit(0)).cast("bigint").alias("positive_reviews"),
        F.coalesce("_neu", F.lit(0)).cast("bigint").alias("neutral_reviews"),
        F.coalesce("_neg", F.lit(0)).cast("bigint").alias("negative_reviews"),
        review_health(F.col("_avg"), F.coalesce("_count", F.lit(0))).alias("review_health"),
    )


def category_revenue_ranked(report: DataFrame) -> DataFrame:
    return with_position(
        report,
        [
            F.col("net_revenue").desc_nulls_last(),
            F.col("category_slug").asc_nulls_last(),
            F.col("category_name").asc_nulls_last(),
        ],
    )


def customer_value_ranked(report: DataFrame) -> DataFrame:
    return with_position(report, [F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()])


def replenishment_queue(report: DataFrame) -> DataFrame:
    return with_position(
        report,
        [
            F.col("replenishment_priority").asc_nulls_last(),
            F.col("net_revenue").desc_nulls_last(),
            F.col("product_id").asc_nulls_last(),
        ],
    )


def review_health_ranked(report: DataFrame) -> DataFrame:
    return with_position(
        report, [F.col("avg_review_rating").asc_nulls_first(), F.col("product_id").asc_nulls_last()]
    )
