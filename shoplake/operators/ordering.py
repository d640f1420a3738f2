"""Explicit positions in a total order, computed without a single-task window.

A window with no partition sends every row to one task, which does not hold
for reports that grow with the data (one row per customer or product). Here
the rows are range-partitioned and sorted on the order, written once as a
checkpoint so the partitioning is fixed, counted per partition, and numbered
as the partition's offset plus the row's place inside it. Only one number per
partition ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` numbering the rows from 1 in ``order`` (which should be total)."""
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    fixed = marked.checkpoint(eager=True)
    counts = dict(fixed.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return fixed.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("int"))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return fixed.withColumn(name, (offset + local + 1).cast("int")).drop("_pid", "_mid")
