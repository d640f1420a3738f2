"""Gold star schema: three dimensions, two facts and the inventory reference.

Dimensions and facts are built from current (silver) state, never from the
incoming batch alone, so a rerun of any batch rebuilds the same rows.

Join strategy is left to Spark with adaptive execution: a side whose runtime
size falls under the broadcast threshold is broadcast after its size has been
measured, larger ones are sort-merge joined, and a hot product key (one best
seller referenced by carts everywhere) is split across tasks by the adaptive
skew-join rule, which may split the preserved side of a left outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import category_label, gross_margin_proxy, review_id, sales_line_id

DIM_PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_description", "category_slug", "category_name",
    "brand_name", "sku", "list_price", "discount_pct", "net_unit_price", "rating",
    "stock_quantity", "availability_status", "inventory_risk", "minimum_order_quantity",
    "warranty_information", "shipping_information", "return_policy", "weight", "width",
    "height", "depth", "thumbnail_url",
]

DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "gender", "age", "age_group",
    "birth_date", "city", "state", "country", "postal_code", "company_name",
    "company_department", "job_title",
]

DIM_CART_COLUMNS = [
    "cart_id", "customer_id", "cart_gross_amount", "cart_net_amount", "cart_discount_amount",
    "cart_discount_pct", "total_products", "total_quantity",
]

FACT_SALES_COLUMNS = [
    "sales_line_id", "cart_id", "customer_id", "product_id", "product_name", "category_slug",
    "category_name", "brand_name", "unit_price", "quantity", "line_gross_amount",
    "line_discount_pct", "line_discount_amount", "line_net_amount", "stock_quantity",
    "inventory_risk", "snapshot_date", "gross_margin_proxy",
]

FACT_REVIEW_COLUMNS = [
    "review_id", "product_id", "product_name", "category_slug", "category_name", "brand_name",
    "review_rating", "sentiment_label", "review_timestamp", "reviewer_name", "reviewer_email",
]

# Replenishment reference: risk band, stock bounds, priority and recommended action.
INVENTORY_STATUS_ROWS = [
    ("LOW_STOCK", 0, 10, 1, "Reorder immediately"),
    ("WATCH", 11, 50, 2, "Monitor demand and supplier lead time"),
    ("HEALTHY", 51, None, 3, "No immediate replenishment action"),
]
INVENTORY_STATUS_SCHEMA = "inventory_risk string, min_stock bigint, max_stock bigint, priority bigint, action string"


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products with a readable category name for every slug; unknown categories kept."""
    names = categories.select("category_slug", F.col("category_name").alias("_looked_up"))
    joined = products.join(names, "category_slug", "left")
    return joined.withColumn("category_name", category_label("_looked_up", "category_slug")).select(
        *DIM_PRODUCT_COLUMNS
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select(*DIM_CUSTOMER_COLUMNS)


def dim_carts(carts: DataFrame) -> DataFrame:
    return carts.select(*DIM_CART_COLUMNS)


def fact_sales(items: DataFrame, carts: DataFrame, products: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """One row per current cart line, with the cart's owner and the product's attributes.

    Lines of unknown carts keep their own customer; lines of unknown products
    (orphans) keep their own name and carry null product attributes.
    """
    owners = carts.select("cart_id", F.col("customer_id").alias("_owner"))
    # A widened key, so that products and lines are dealt out for this join alone: where the products still lie as
    # they were deduplicated, adaptive execution can't split a best seller, and one task sorts all of its lines.
    attrs = products.select(
        F.col("product_id").cast("bigint").alias("_product"),
        F.col("product_name").alias("_dim_name"),
        "category_slug",
        "category_name",
        "brand_name",
        "stock_quantity",
        "inventory_risk",
    )
    lines = items.join(owners, "cart_id", "left")
    joined = lines.join(attrs, lines["product_id"].cast("bigint") == attrs["_product"], "left")
    return joined.select(
        sales_line_id("cart_id", "product_id").alias("sales_line_id"),
        "cart_id",
        F.coalesce("_owner", "customer_id").alias("customer_id"),
        "product_id",
        F.coalesce("_dim_name", "product_name").alias("product_name"),
        "category_slug",
        "category_name",
        "brand_name",
        "unit_price",
        "quantity",
        "line_gross_amount",
        "line_discount_pct",
        "line_discount_amount",
        "line_net_amount",
        "stock_quantity",
        "inventory_risk",
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        gross_margin_proxy("line_net_amount").alias("gross_margin_proxy"),
    )


def owned_lines(items: DataFrame, carts: DataFrame) -> DataFrame:
    """Current cart lines with the cart owner as in the sales fact, without product attributes.

    For reports that only need who bought what, this skips the product join.
    """
    owners = carts.select("cart_id", F.col("customer_id").alias("_owner"))
    return items.join(owners, "cart_id", "left").select(
        "cart_id",
        F.coalesce("_owner", "customer_id").alias("customer_id"),
        "product_id",
        "quantity",
        "line_gross_amount",
        "line_discount_pct",
        "line_discount_amount",
        "line_net_amount",
    )


def fact_product_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per current review with a stable hashed id and the product's attributes."""
    attrs = products.select(
        "product_id",
        F.col("product_name").alias("_dim_name"),
        F.col("category_slug").alias("_dim_slug"),
        "category_name",
        "brand_name",
    )
    joined = reviews.join(attrs, "product_id", "left")
    return joined.select(
        review_id("product_id", "reviewer_email", "review_timestamp").alias("review_id"),
        "product_id",
        F.coalesce("_dim_name", "product_name").alias("product_name"),
        F.coalesce("_dim_slug", "category_slug").alias("category_slug"),
        "category_name",
        "brand_name",
        "review_rating",
        "sentiment_label",
        "review_timestamp",
        "reviewer_name",
        "reviewer_email",
    )


def ref_inventory_status(spark: SparkSession) -> DataFrame:
    """The three-row replenishment reference (fixed size, safe to broadcast)."""
    return spark.createDataFrame(INVENTORY_STATUS_ROWS, INVENTORY_STATUS_SCHEMA)
