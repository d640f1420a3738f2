"""Data checks: duplicates, orphans, malformed batches, key quality, late landings, totals.

Checks count; they never change data. Orphan checks reduce the referring side
to one row per key before joining the dimension's keys, so a key that holds a
large share of the rows costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import round2, sales_line_id
from shoplake.functions.keys import row_fingerprint
from shoplake.functions.batch import is_valid_batch_id


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once, with how many rows carry them."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    return counted.where(F.col("records") > 1)


def duplicate_sales_lines(carts: DataFrame) -> DataFrame:
    """(batch, cart-product key) pairs sent more than once in one batch, before any deduplication."""
    lines = carts.where(F.col("id").isNotNull()).select(
        "batch_id", "id", F.explode("products.id").alias("product_id")
    )
    keyed = lines.where(F.col("product_id").isNotNull()).select(
        "batch_id", sales_line_id("id", "product_id").alias("sales_line_id")
    )
    return duplicate_keys(keyed, ["batch_id", "sales_line_id"])


def orphan_count(referring: DataFrame, key: str, dimension: DataFrame, dim_key: str | None = None) -> DataFrame:
    """One row: referring rows and those whose key is null or has no dimension row."""
    dim_key = dim_key or key
    per_key = referring.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    known = dimension.select(F.col(dim_key).alias("_k")).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(known, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
    )


def orphan_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines whose product has no dimension row (a null product counts)."""
    return orphan_count(sales, "product_id", products).select(F.col("orphans").alias("orphan_sales"))


def orphan_key_summary(
    sales: DataFrame, reviews: DataFrame, products: DataFrame, customers: DataFrame, carts: DataFrame
) -> DataFrame:
    """Dangling references across the star schema, one row per relation."""
    relations = [
        ("fact_sales.product_id", sales, "product_id", products),
        ("fact_sales.customer_id", sales, "customer_id", customers),
        ("fact_sales.cart_id", sales, "cart_id", carts),
        ("fact_product_reviews.product_id", reviews, "product_id", products),
        ("dim_carts.customer_id", carts, "customer_id", customers),
    ]
    parts = [
        orphan_count(ref, key, dim).select(F.lit(name).alias("relation"), "rows", "orphans")
        for name, ref, key, dim in relations
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_batch_rows(feeds: list[DataFrame]) -> DataFrame:
    """Count of quarantined rows per dataset and malformed batch id, over several feeds."""
    parts = [f.where(~is_valid_batch_id("batch_id")).select("dataset_name", "batch_id") for f in feeds]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("dataset_name", "batch_id").agg(F.count(F.lit(1)).alias("rows"))


def key_quality(feed: DataFrame, key) -> DataFrame:
    """Rows, null keys, exact repeats and clashing keys per dataset and batch of one feed.

    Rows are compared by fingerprint, so only the fingerprint, the key and the
    batch are shuffled, never the rows' text and nested arrays.
    """
    keyed = feed.select("dataset_name", "batch_id", key.alias("_key"), *row_fingerprint(*feed.columns))
    distinct_rows = keyed.groupBy("dataset_name", "batch_id", "_key", "_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy("dataset_name", "batch_id", "_key").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.groupBy("dataset_name", "batch_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("_key").isNotNull() & (F.col("_distinct") >= 2)).cast("bigint").alias("clashing_keys"),
    )


def landing_times(feeds: list[DataFrame]) -> DataFrame:
    """Landing time (latest ingestion) of each valid batch per dataset."""
    parts = [
        f.where(is_valid_batch_id("batch_id")).groupBy("dataset_name", "batch_id").agg(
            F.max("ingestion_timestamp").alias("landed_at")
        )
        for f in feeds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_batch_arrivals(landed: DataFrame) -> DataFrame:
    """Batches landed after a batch with a greater id of the same dataset.

    The greatest batch id landed strictly earlier than a batch is a running
    maximum in landing order; when it exceeds the batch's own id, the batch
    was overtaken, and that id is the greatest batch that overtook it.
    """
    micros = F.unix_micros("landed_at")
    earlier = (
        Window.partitionBy("dataset_name").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    )
    marked = landed.withColumn("_earlier_max", F.max("batch_id").over(earlier))
    return marked.where(F.col("_earlier_max") > F.col("batch_id")).select(
        "dataset_name", "batch_id", F.col("_earlier_max").alias("overtaken_by"), "landed_at"
    )


def lines_total() -> Column:
    """Sum of a cart's own line totals, 0 without lines."""
    zero = F.lit(0).cast("decimal(30,6)")
    total = F.aggregate("products", zero, lambda acc, x: (acc + F.coalesce(x["total"].cast("decimal(30,6)"), zero)).cast("decimal(30,6)"))
    return round2(F.coalesce(total, zero))


def lines_quantity() -> Column:
    """Sum of a cart's own line quantities, 0 without lines."""
    none = F.lit(0).cast("bigint")
    return F.coalesce(F.aggregate("products", none, lambda acc, x: acc + F.coalesce(x["quantity"].cast("bigint"), none)), none)


def totals_differ(total: Column, of_lines: Column, quantity: Column, quantity_of_lines: Column) -> Column:
    """Whether header and lines disagree; a missing header value does."""
    return total.isNull() | quantity.isNull() | (F.abs(total - of_lines) > 0.005) | (quantity != quantity_of_lines)


def cart_total_mismatches(carts: DataFrame) -> DataFrame:
    """Distinct cart snapshots whose header totals disagree with their own lines.

    Repeated rows are dropped by fingerprint after the per-row sums are taken,
    so the shuffle carries the six compared values rather than whole rows.
    """
    distinct = carts.where(F.col("id").isNotNull()).select("*", *row_fingerprint(*carts.columns))
    checked = distinct.select(
        F.col("id").alias("cart_id"),
        "batch_id",
        F.col("total").alias("header_total"),
        lines_total().alias("lines_total"),
        F.col("totalQuantity").alias("header_quantity"),
        lines_quantity().alias("lines_quantity"),
        "_fp1",
        "_fp2",
    ).dropDuplicates(["batch_id", "_fp1", "_fp2"]).drop("_fp1", "_fp2")
    return checked.where(totals_differ(*[F.col(c) for c in ("header_total", "lines_total", "header_quantity", "lines_quantity")]))
