"""Cheap estimates with stated error: distinct customers, price quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_customers_estimate(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per category (relative standard deviation ``rsd``)."""
    return sales.groupBy("category_slug").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def price_quantiles(products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile net unit price per category; rank error at most n / accuracy."""
    priced = products.where(F.col("net_unit_price").isNotNull())
    agg = priced.groupBy("category_slug").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_unit_price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("category_slug", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitters(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units exceed ``share`` of all units.

    Per-product sums are combined map-side, so a best seller costs one row per
    task; the result is exact, which is within any stated error bound.
    """
    per_product = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("units_estimate"))
        .checkpoint(eager=True)
    )
    total = per_product.agg(F.coalesce(F.sum("units_estimate"), F.lit(0.0))).first()[0]
    return per_product.where(F.col("units_estimate") > F.lit(share * float(total)))
