"""Silver refinement: typed, cleaned current state per business key.

Each refinement has two halves. ``*_candidates`` derives the typed output
columns of every feed row of valid batches (one row per key per row of the
feed); ``silver_*`` keeps the current row per key over all batches given. The
incremental pipeline feeds the candidates of one batch to a guarded upsert;
running all batches at once gives the same state in one plan.

Casts are lenient by default: a value that does not fit its type becomes null
(and a null key drops the row). ``strict=True`` makes such a value fail the
job instead, for runs that must stop on bad input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import (
    age_group,
    blank_to_default,
    discount_pct,
    full_name,
    inventory_risk,
    net_unit_price,
    parse_iso_instant,
    parse_ymd_date,
    sentiment_label,
    title_case,
)
from shoplake.operators.latest import latest_per_key

PRODUCT_KEY = ["product_id"]
CATEGORY_KEY = ["category_slug"]
CUSTOMER_KEY = ["customer_id"]
CART_KEY = ["cart_id"]
CART_ITEM_KEY = ["cart_id", "product_id"]
REVIEW_KEY = ["product_id", "reviewer_email", "review_timestamp"]


def _int(c: str, strict: bool = False):
    """An integer column: a value that does not fit becomes null, or with ``strict`` fails the job.

    Strictness does not depend on the session's ANSI setting.
    """
    col = F.col(c)
    lenient = col.try_cast("int")
    if not strict:
        return lenient
    message = F.concat(F.lit(f"{c} does not fit an integer: "), col.cast("string"))
    return F.when(col.isNotNull() & lenient.isNull(), F.raise_error(message)).otherwise(lenient)


def product_candidates(products: DataFrame, strict: bool = False) -> DataFrame:
    """Typed product rows with normalised names, net price and inventory risk."""
    return products.select(
        _int("id", strict).alias("product_id"),
        title_case("title").alias("product_name"),
        F.col("description").alias("product_description"),
        F.lower("category").alias("category_slug"),
        blank_to_default("brand").alias("brand_name"),
        "sku",
        F.col("price").alias("list_price"),
        F.col("discountPercentage").alias("discount_pct"),
        net_unit_price("price", "discountPercentage").alias("net_unit_price"),
        "rating",
        _int("stock", strict).alias("stock_quantity"),
        F.col("availabilityStatus").alias("availability_status"),
        _int("minimumOrderQuantity", strict).alias("minimum_order_quantity"),
        F.col("warrantyInformation").alias("warranty_information"),
        F.col("shippingInformation").alias("shipping_information"),
        F.col("returnPolicy").alias("return_policy"),
        "weight",
        F.col("dimensions.width").alias("width"),
        F.col("dimensions.height").alias("height"),
        F.col("dimensions.depth").alias("depth"),
        F.col("thumbnail").alias("thumbnail_url"),
        "tags",
        inventory_risk("stock").alias("inventory_risk"),
        "batch_id",
    ).where(F.col("product_id").isNotNull())


def category_candidates(categories: DataFrame) -> DataFrame:
    """Categories keyed by lower-cased slug, with a title-cased name."""
    return categories.where(F.col("slug").isNotNull()).select(
        F.lower("slug").alias("category_slug"),
        title_case("name").alias("category_name"),
        F.col("url").alias("category_url"),
        "batch_id",
    )


def customer_candidates(users: DataFrame, strict: bool = False) -> DataFrame:
    """Customers with full name, flattened address and company, birth date and age group."""
    return users.select(
        _int("id", strict).alias("customer_id"),
        full_name("firstName", "lastName").alias("customer_name"),
        "email",
        "phone",
        "gender",
        _int("age", strict).alias("age"),
        parse_ymd_date("birthDate").alias("birth_date"),
        F.col("address.city").alias("city"),
        F.col("address.state").alias("state"),
        F.col("address.country").alias("country"),
        F.col("address.postalCode").alias("postal_code"),
        F.col("company.name").alias("company_name"),
        F.col("company.department").alias("company_department"),
        F.col("company.title").alias("job_title"),
        age_group("age").alias("age_group"),
        "batch_id",
    ).where(F.col("customer_id").isNotNull())


def cart_candidates(carts: DataFrame, strict: bool = False) -> DataFrame:
    """Cart headers with the source's totals and the derived discount."""
    gross, net = F.col("total"), F.col("discountedTotal")
    return carts.select(
        _int("id", strict).alias("cart_id"),
        _int("userId", strict).alias("customer_id"),
        gross.alias("cart_gross_amount"),
        net.alias("cart_net_amount"),
        _int("totalProducts", strict).alias("total_products"),
        _int("totalQuantity", strict).alias("total_quantity"),
        (gross - net).alias("cart_discount_amount"),
        discount_pct(gross, net).alias("cart_discount_pct"),
        "batch_id",
    ).where(F.col("cart_id").isNotNull())


def cart_item_candidates(carts: DataFrame, strict: bool = False) -> DataFrame:
    """One row per cart line with both ids present; the line's own totals."""
    lines = carts.where(F.col("id").isNotNull()).select(
        "id", "userId", "batch_id", F.explode("products").alias("line")
    )
    gross, net = F.col("line.total"), F.col("line.discountedTotal")
    return lines.select(
        _int("id", strict).alias("cart_id"),
        _int("line.id", strict).alias("product_id"),
        _int("userId", strict).alias("customer_id"),
        F.col("line.title").alias("product_name"),
        F.col("line.price").alias("unit_price"),
        _int("line.quantity", strict).alias("quantity"),
        gross.alias("line_gross_amount"),
        F.col("line.discountPercentage").alias("line_discount_pct"),
        net.alias("line_net_amount"),
        (gross - net).alias("line_discount_amount"),
        "batch_id",
    ).where(F.col("cart_id").isNotNull() & F.col("product_id").isNotNull())


def review_candidates(products: DataFrame, strict: bool = False) -> DataFrame:
    """One row per embedded review of a product row, with a sentiment label."""
    reviews = products.where(F.col("id").isNotNull()).select(
        "id", "title", "category", "batch_id", F.explode("reviews").alias("r")
    )
    return reviews.select(
        _int("id", strict).alias("product_id"),
        F.col("r.reviewerEmail").alias("reviewer_email"),
        parse_iso_instant("r.date").alias("review_timestamp"),
        F.col("title").alias("product_name"),
        F.lower("category").alias("category_slug"),
        _int("r.rating", strict).alias("review_rating"),
        F.col("r.comment").alias("review_comment"),
        F.col("r.reviewerName").alias("reviewer_name"),
        sentiment_label("r.rating").alias("sentiment_label"),
        "batch_id",
    ).where(F.col("product_id").isNotNull() & F.col("reviewer_email").isNotNull())


def silver_products(products: DataFrame, strict: bool = False) -> DataFrame:
    return latest_per_key(product_candidates(products, strict), PRODUCT_KEY)


def silver_categories(categories: DataFrame) -> DataFrame:
    return latest_per_key(category_candidates(categories), CATEGORY_KEY)


def silver_customers(users: DataFrame, strict: bool = False) -> DataFrame:
    return latest_per_key(customer_candidates(users, strict), CUSTOMER_KEY)


def silver_carts(carts: DataFrame, strict: bool = False) -> DataFrame:
    return latest_per_key(cart_candidates(carts, strict), CART_KEY)


def silver_cart_items(carts: DataFrame, strict: bool = False) -> DataFrame:
    return latest_per_key(cart_item_candidates(carts, strict), CART_ITEM_KEY)


def silver_product_reviews(products: DataFrame, strict: bool = False) -> DataFrame:
    return latest_per_key(review_candidates(products, strict), REVIEW_KEY)
