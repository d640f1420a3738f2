"""What each batch does to keyed state, computed without replaying it.

Applying batches one at a time with the batch guard, the batch id stored for
a key before batch ``b`` is the greatest batch id among the batches applied
earlier that held the key. So a key in ``b`` is inserted when no earlier
batch held it, ignored when the stored id is greater than ``b``, and updated
otherwise. "Earlier" is landing order: latest ingestion time, then batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_changes(feeds: list[DataFrame]) -> DataFrame:
    """Per dataset and batch: keys inserted, updated and ignored as stale."""
    parts = []
    for feed in feeds:
        landed = feed.groupBy("dataset_name", "batch_id").agg(F.max("ingestion_timestamp").alias("_landed"))
        keys = feed.where(F.col("id").isNotNull()).select("dataset_name", "batch_id", "id").distinct()
        parts.append(keys.join(landed, ["dataset_name", "batch_id"]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    before = (
        Window.partitionBy("dataset_name", "id")
        .orderBy("_landed", "batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = rows.withColumn("_stored", F.max("batch_id").over(before))
    return marked.groupBy("dataset_name", "batch_id").agg(
        F.count_if(F.col("_stored").isNull()).cast("bigint").alias("inserted"),
        F.count_if(F.col("_stored").isNotNull() & (F.col("_stored") <= F.col("batch_id"))).cast("bigint").alias("updated"),
        F.count_if(F.col("_stored") > F.col("batch_id")).cast("bigint").alias("ignored"),
    )
