"""The batch ledger: which batches are open, which are done.

A ledger row is ``(batch_id, status, created_timestamp, updated_timestamp)``
with status ``in_progress`` or ``completed``. The clock is always an argument,
so a run can be replayed with the same timestamps.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.batch import is_valid_batch_id
from shoplake.operators.ordering import with_position

LEDGER_SCHEMA = "batch_id string, status string, created_timestamp timestamp, updated_timestamp timestamp"
OPEN = "in_progress"
_BATCH_ID = re.compile(r"[0-9]{14}")
DONE = "completed"


def valid_ids(batch_ids: Sequence[str]) -> list[str]:
    """The ids that are exactly 14 digits; others are refused."""
    return [b for b in batch_ids if isinstance(b, str) and _BATCH_ID.fullmatch(b)]


def open_batches(spark: SparkSession, ledger: DataFrame, batch_ids: Sequence[str], clock: dt.datetime) -> DataFrame:
    """The ledger after opening the given batches; already-open or malformed ids change nothing."""
    ids = valid_ids(batch_ids)
    if not ids:
        return ledger
    wanted = spark.createDataFrame([(b,) for b in dict.fromkeys(ids)], "batch_id string")
    already_open = ledger.where(F.col("status") == OPEN).select("batch_id")
    new_rows = wanted.join(already_open, "batch_id", "left_anti").select(
        "batch_id",
        F.lit(OPEN).alias("status"),
        F.lit(clock).cast("timestamp").alias("created_timestamp"),
        F.lit(clock).cast("timestamp").alias("updated_timestamp"),
    )
    return ledger.unionByName(new_rows)


def complete_batches(ledger: DataFrame, batch_ids: Sequence[str], clock: dt.datetime) -> DataFrame:
    """Every open row of the given batches becomes completed, stamped with the clock."""
    hit = F.col("batch_id").isin(list(batch_ids)) & (F.col("status") == OPEN)
    return ledger.select(
        "batch_id",
        F.when(hit, F.lit(DONE)).otherwise(F.col("status")).alias("status"),
        "created_timestamp",
        F.when(hit, F.lit(clock).cast("timestamp")).otherwise(F.col("updated_timestamp")).alias("updated_timestamp"),
    )


def clock_batch_id(clock: dt.datetime) -> str:
    """The clock in UTC as ``yyyyMMddHHmmss``."""
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc)
    return clock.strftime("%Y%m%d%H%M%S")


def next_batch(spark: SparkSession, ledger: DataFrame | None, clock: dt.datetime) -> DataFrame:
    """The newest open batch (by creation time, then id), else a new id from the clock."""
    fresh = spark.createDataFrame([(clock_batch_id(clock),)], "batch_id string").select(
        "batch_id", F.lit(True).alias("is_new"), F.lit(None).cast("timestamp").alias("_created"), F.lit(1).alias("_rank")
    )
    if ledger is None:
        return fresh.select("batch_id", "is_new")
    candidates = ledger.where(F.col("status") == OPEN).select(
        "batch_id", F.lit(False).alias("is_new"), F.col("created_timestamp").alias("_created"), F.lit(0).alias("_rank")
    )
    chosen = candidates.unionByName(fresh).orderBy(
        F.col("_rank").asc(), F.col("_created").desc_nulls_last(), F.col("batch_id").desc()
    ).limit(1)
    return chosen.select("batch_id", "is_new")


def history(ledger: DataFrame) -> DataFrame:
    """Every ledger row, numbered from the newest batch id."""
    return with_position(
        ledger,
        [F.col("batch_id").desc_nulls_last(), F.col("created_timestamp").desc_nulls_last(), F.col("status").asc_nulls_last()],
    )


def audit(ledger: DataFrame) -> DataFrame:
    """Per batch id: row counts by status, id well-formedness, first creation and last update."""
    return ledger.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == OPEN).cast("bigint").alias("open_rows"),
        F.count_if(F.col("status") == DONE).cast("bigint").alias("completed_rows"),
        F.first(is_valid_batch_id("batch_id")).alias("well_formed"),
        F.min("created_timestamp").alias("first_created"),
        F.max("updated_timestamp").alias("last_updated"),
    )
