"""Version histories kept incrementally in the lake.

Closed versions are written once, into a partition named for the batch that
closed them, and never rewritten; only the open (current) versions, one per
key, are re-snapshotted as batches arrive. Batches apply in id order. Applying
a batch twice changes nothing, and a run stopped between its writes is safe to
repeat: the closed partition of a batch is kept once complete, and the list
of applied batches is written last. A batch older than one already applied
cannot be merged without reopening closed versions, so it is refused and the
history is rebuilt instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.history import (
    ADDRESS_TRACKED,
    PRODUCT_TRACKED,
    customer_rows_per_batch,
    merge_versions,
    product_rows_per_batch,
    version_table,
    versions,
)
from shoplake.plans.lake import Lake
from shoplake.session import bucket_count, input_bytes
from shoplake.sources.feeds import Feeds


class OutOfOrderBatch(RuntimeError):
    """A batch older than the newest applied one; the history must be rebuilt."""


class VersionHistory:
    """A type-2 history of ``tracked`` columns per ``key`` in one lake."""

    def __init__(self, lake: Lake, name: str, key: str, tracked: Sequence[str]):
        self.lake, self.name, self.key, self.tracked = lake, name, key, list(tracked)

    @property
    def closed_path(self) -> str:
        return f"{self.lake.path('history', self.name)}/closed"

    def applied(self) -> list[str]:
        df = self.lake.read("history", f"{self.name}_applied")
        return [] if df is None else sorted(r.batch_id for r in df.collect())

    def apply(self, batch_id: str, rows: DataFrame) -> None:
        done = self.applied()
        if batch_id in done:
            return
        if done and batch_id < done[-1]:
            raise OutOfOrderBatch(f"batch {batch_id} is older than applied batch {done[-1]}")
        current = self.lake.read("history", f"{self.name}_current")
        closed, opened = merge_versions(current, rows, self.key, self.tracked, batch_id)
        partition = f"{self.closed_path}/valid_to_batch={batch_id}"
        if not self.lake.exists(f"{partition}/_SUCCESS"):
            closed.drop("valid_to_batch").write.mode("overwrite").parquet(partition)
        self.lake.commit("history", f"{self.name}_current", opened, bucket_by=[self.key])
        marker = self.lake.spark.createDataFrame([(b,) for b in done + [batch_id]], "batch_id string")
        self.lake.commit("history", f"{self.name}_applied", marker)

    def bulk_load(self, rows: DataFrame) -> None:
        """Build an empty history from many batches in one plan.

        ``rows`` holds one row per key and batch (with ``batch_id``). The result
        is the state that applying those batches one by one would leave.
        """
        if self.applied():
            raise RuntimeError(f"history {self.name} already holds batches; merge new ones with apply()")
        all_versions = versions(rows, self.key, self.tracked)
        closed = all_versions.where(F.col("valid_to_batch").isNotNull())
        (
            closed.select(self.key, "version", "valid_from_batch", *self.tracked, "valid_to_batch")
            .write.partitionBy("valid_to_batch")
            .parquet(self.closed_path)
        )
        current = all_versions.where(F.col("valid_to_batch").isNull()).select(
            self.key, "version", "valid_from_batch", *self.tracked
        )
        self.lake.commit("history", f"{self.name}_current", current, bucket_by=[self.key])
        self.lake.commit("history", f"{self.name}_applied", rows.select("batch_id").distinct())

    def table(self, closed_schema: str) -> DataFrame:
        spark = self.lake.spark
        current = self.lake.read("history", f"{self.name}_current")
        closed = (
            spark.read.schema(closed_schema).parquet(self.closed_path)
            if self.lake.exists(self.closed_path)
            else spark.createDataFrame([], closed_schema)
        )
        if current is None:
            current = closed.drop("valid_to_batch").limit(0)
        return version_table(closed, current, self.key, self.tracked)


PRODUCT_CLOSED_SCHEMA = (
    "product_id int, version int, valid_from_batch string, product_name string, category_slug string, "
    "brand_name string, list_price double, discount_pct double, stock_quantity int, valid_to_batch string"
)


CUSTOMER_CLOSED_SCHEMA = (
    "customer_id int, version int, valid_from_batch string, city string, state string, country string, "
    "postal_code string, valid_to_batch string"
)


def build_history(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    key: str,
    tracked: list[str],
    closed_schema: str,
    buckets: int | None = None,
) -> DataFrame:
    """Bulk-load every batch but the newest into a fresh history, merge the newest, and return it.

    This is how the history is run: one plan for the backlog, then one merge per new batch.
    """
    lake = Lake.scratch(spark, f"{name}-history", buckets)
    rows = rows.select(key, "batch_id", *tracked).checkpoint(eager=True)
    history = VersionHistory(lake, name, key, tracked)
    batches = sorted(r.batch_id for r in rows.select("batch_id").distinct().collect())
    if batches:
        newest = batches[-1]
        if len(batches) > 1:
            history.bulk_load(rows.where(F.col("batch_id") < newest))
        history.apply(newest, rows.where(F.col("batch_id") == newest).drop("batch_id"))
    return history.table(closed_schema)


def product_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions over batches, merged batch by batch into a history table."""
    rows = product_rows_per_batch(Feeds(spark, source_dir).products)
    buckets = bucket_count(input_bytes(spark, source_dir))
    return build_history(spark, rows, "products", "product_id", PRODUCT_TRACKED, PRODUCT_CLOSED_SCHEMA, buckets)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer address versions over batches, merged batch by batch into a history table."""
    rows = customer_rows_per_batch(Feeds(spark, source_dir).users)
    buckets = bucket_count(input_bytes(spark, source_dir))
    return build_history(spark, rows, "customers", "customer_id", ADDRESS_TRACKED, CUSTOMER_CLOSED_SCHEMA, buckets)
