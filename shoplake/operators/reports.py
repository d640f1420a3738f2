"""Business reports over the star schema.

Where a report groups by a dimension attribute, sales are first reduced to one
row per dimension key (partial aggregation collapses hot keys before the
shuffle), so the join that follows is between aggregates, not raw lines. Reports
that only need line columns read the refined cart lines directly: the sales
fact has exactly one row per refined line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import discount_band, exact_sum, round2, safe_ratio


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result once to the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def brand_revenue(sales: DataFrame) -> DataFrame:
    """Products, units, net revenue and share of all net revenue per brand (unknown products: null)."""
    per_brand = materialize(
        sales.groupBy("brand_name").agg(
            F.count_distinct("product_id").alias("products"),
            F.sum("quantity").cast("bigint").alias("units"),
            exact_sum("line_net_amount").alias("_net"),
        )
    )
    total = per_brand.agg(F.sum("_net")).first()[0]
    share = round2(safe_ratio(F.col("_net"), F.lit(total).cast("decimal(38,6)")) * 100) if total else F.lit(None)
    return per_brand.select(
        "brand_name",
        "products",
        "units",
        round2("_net").alias("net_revenue"),
        share.cast("double").alias("share_pct"),
    )


def top_products_per_category(sales: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by net revenue in each category (ties by product id), named as in the dimension."""
    per_product = (
        sales.where(F.col("category_slug").isNotNull())
        .groupBy("category_slug", "product_id")
        .agg(exact_sum("line_net_amount").alias("_net"), F.sum("quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("category_slug").orderBy(F.col("_net").desc_nulls_last(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "category_slug",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        round2("_net").alias("net_revenue"),
        "units",
    )


def category_brand_rollup(sales: DataFrame) -> DataFrame:
    """Lines, units and net revenue by category and brand, with category subtotals and a grand total."""
    agg = sales.rollup("category_slug", "brand_name").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        exact_sum("line_net_amount").alias("_net"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return agg.select(
        level.cast("int").alias("level"),
        "category_slug",
        "brand_name",
        "lines",
        "units",
        round2("_net").alias("net_revenue"),
    )


def country_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, carts and net revenue by customer country and state (matched customers only).

    Sales are reduced to one row per customer and cart before the join. The
    lines of a cart without a current owner can name several customers; such a
    cart counts once in a state.
    """
    per_cart = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "cart_id").agg(
        exact_sum("line_net_amount").alias("_net")
    )
    joined = per_cart.join(customers.select("customer_id", "country", "state"), "customer_id", "inner")
    agg = joined.groupBy("country", "state").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("cart_id").alias("carts"),
        F.sum("_net").alias("_net"),
    )
    return agg.select("country", "state", "customers", "carts", round2("_net").alias("net_revenue"))


def age_group_category_mix(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue and distinct buyers per customer age group and product category."""
    per_pair = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "category_slug").agg(
        F.sum("quantity").cast("bigint").alias("_units"),
        exact_sum("line_net_amount").alias("_net"),
    )
    joined = per_pair.join(customers.select("customer_id", "age_group"), "customer_id", "inner")
    agg = joined.groupBy("age_group", "category_slug").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_net").alias("_net"),
    )
    return agg.select("age_group", "category_slug", "customers", "units", round2("_net").alias("net_revenue"))


def discount_band_performance(lines: DataFrame) -> DataFrame:
    """Lines, units, gross and net revenue per line discount band."""
    agg = lines.groupBy(discount_band("line_discount_pct").alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        exact_sum("line_gross_amount").alias("_gross"),
        exact_sum("line_net_amount").alias("_net"),
    )
    return agg.select(
        "band", "lines", "units", round2("_gross").alias("gross_revenue"), round2("_net").alias("net_revenue")
    )


def basket_size_distribution(carts: DataFrame, lines: DataFrame) -> DataFrame:
    """How many carts hold 0, 1, 2, ... lines, and their average net value."""
    per_cart = lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        exact_sum("line_net_amount").alias("_net"),
    )
    sized = carts.select("cart_id").join(per_cart, "cart_id", "left").select(
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("_net", F.lit(0).cast("decimal(30,6)")).alias("_net"),
    )
    agg = sized.groupBy("lines").agg(F.count(F.lit(1)).alias("carts"), F.avg("_net").alias("_avg"))
    return agg.select("lines", "carts", round2("_avg").alias("avg_net"))


def review_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per category and star rating, with the rating's share of the category."""
    agg = reviews.groupBy("category_slug", "review_rating").agg(F.count(F.lit(1)).alias("reviews"))
    per_category = Window.partitionBy("category_slug")
    share = safe_ratio(F.col("reviews"), F.sum("reviews").over(per_category)) * 100
    return agg.select("category_slug", "review_rating", "reviews", round2(share).alias("share_pct"))


def trimmed_lower(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer email (case and padding ignored): reviews, products, average rating, active period."""
    agg = reviews.groupBy(trimmed_lower("reviewer_email").alias("reviewer")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.avg("review_rating").alias("_avg"),
        F.min("review_timestamp").alias("first_review"),
        F.max("review_timestamp").alias("last_review"),
    )
    return agg.select(
        "reviewer", "reviews", "products", round2("_avg").alias("avg_rating"), "first_review", "last_review"
    )
