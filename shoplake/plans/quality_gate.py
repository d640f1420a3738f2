"""Expectations for the rows of each feed: failing rows are set aside, bad batches raise an alert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import parse_ymd_date
from shoplake.operators import checks
from shoplake.session import scratch_dir
from shoplake.sources.feeds import Feeds

#: A batch raises an alert when more than this share of its rows fails an expectation.
ALERT_PERCENT = 5


def expectations() -> dict[str, dict[str, Column]]:
    """What a row of each dataset must meet; null counts as not met. ``owner`` is the cart's known customer."""
    return {
        "products": {
            "key_present": F.col("id").isNotNull(),
            "price_positive": (F.col("price") > 0) & ~F.isnan("price"),
            "discount_in_range": F.col("discountPercentage").between(0, 100),
            "stock_not_negative": F.col("stock") >= 0,
        },
        "users": {
            "key_present": F.col("id").isNotNull(),
            "email_present": F.col("email").rlike(r"(?U)\S"),
            "birth_date_readable": parse_ymd_date("birthDate").isNotNull(),
        },
        "carts": {
            "key_present": F.col("id").isNotNull(),
            "owner_known": F.col("owner").isNotNull(),
            "totals_match": ~checks.totals_differ(F.col("total"), checks.lines_total(), F.col("totalQuantity"), checks.lines_quantity()),
        },
        "product_categories": {"key_present": F.col("slug").isNotNull()},
    }


def split(rows: DataFrame, expected: dict[str, Column], path: str) -> DataFrame:
    """Write ``rows`` to ``path``/quarantine, with the expectations they fail, or ``path``/clean; return the counts per batch."""
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(met, F.lit(False)), F.lit(name)) for name, met in expected.items()]))
    judged = rows.withColumn("failed_expectations", failed).drop("owner")
    judged.where(F.size("failed_expectations") > 0).write.parquet(f"{path}/quarantine")
    judged.where(F.size("failed_expectations") == 0).drop("failed_expectations").write.parquet(f"{path}/clean")

    bad, good = (rows.sparkSession.read.parquet(f"{path}/{part}") for part in ("quarantine", "clean"))
    checked = bad.select("batch_id").unionByName(good.select("batch_id")).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_checked"))
    reasons = bad.select("batch_id", F.explode("failed_expectations").alias("expectation")).groupBy("batch_id", "expectation").agg(F.count(F.lit(1)).alias("rows_failed"))
    every = checked.withColumn("expectation", F.explode(F.array(*[F.lit(name) for name in expected])))
    return every.join(reasons, ["batch_id", "expectation"], "left").withColumn("rows_failed", F.coalesce("rows_failed", F.lit(0).cast("bigint")))


def batch_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check all batches of all feeds; one row per dataset, batch and expectation.

    The rows themselves lie in a quarantine and a clean table for each dataset,
    beside the report, in a new folder under the checkpoint folder.
    """
    at = scratch_dir(spark, "quality-gate")
    feeds = Feeds(spark, source_dir)
    owners = feeds.users.where("id is not null").select(F.col("id").alias("owner")).distinct()
    parts = []
    for dataset, expected in expectations().items():
        rows = feeds.valid(dataset)
        if dataset == "carts":
            rows = rows.join(owners, F.col("userId") == F.col("owner"), "left")
        parts.append(split(rows, expected, f"{at}/{dataset}").select(F.lit(dataset).alias("dataset"), "batch_id", "expectation", "rows_checked", "rows_failed"))
    report = reduce(DataFrame.unionByName, parts)
    report.withColumn("alert", 100 * F.col("rows_failed") > ALERT_PERCENT * F.col("rows_checked")).write.parquet(f"{at}/report")
    return spark.read.parquet(f"{at}/report")
