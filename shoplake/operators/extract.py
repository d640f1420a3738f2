"""Child rows of nested feed records: cart lines and product reviews.

A parent without children still gives one row with the child fields null, so
that no parent disappears from the child table. Repeated parents give repeated
children; deduplication happens later, in the refinement step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE = ["batch_id", "ingestion_timestamp", "source_api", "dataset_name"]


def cart_items(carts: DataFrame) -> DataFrame:
    """One row per element of ``products``: cart header, line fields and the cart's lineage."""
    line = F.explode_outer("products").alias("line")
    return carts.select(
        F.col("id").alias("cartId"),
        "userId",
        F.col("total").alias("cartTotal"),
        F.col("discountedTotal").alias("cartDiscountedTotal"),
        "totalProducts",
        "totalQuantity",
        *LINEAGE,
        line,
    ).select(
        "cartId",
        "userId",
        "cartTotal",
        "cartDiscountedTotal",
        "totalProducts",
        "totalQuantity",
        F.col("line.id").alias("productId"),
        F.col("line.title").alias("title"),
        F.col("line.price").alias("price"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.total").alias("lineTotal"),
        F.col("line.discountPercentage").alias("discountPercentage"),
        F.col("line.discountedTotal").alias("lineDiscountedTotal"),
        *LINEAGE,
    )


def product_reviews(products: DataFrame) -> DataFrame:
    """One row per element of ``reviews``, with product id, title, category and lineage."""
    review = F.explode_outer("reviews").alias("review")
    return products.select(
        F.col("id").alias("productId"),
        F.col("title").alias("productTitle"),
        "category",
        *LINEAGE,
        review,
    ).select(
        "productId",
        "productTitle",
        "category",
        F.col("review.rating").alias("reviewRating"),
        F.col("review.comment").alias("reviewComment"),
        F.col("review.date").alias("reviewDate"),
        F.col("review.reviewerName").alias("reviewerName"),
        F.col("review.reviewerEmail").alias("reviewerEmail"),
        *LINEAGE,
    )
