"""Current state per key.

Each key keeps the row of its greatest batch id, whatever order batches land
in. When that batch holds the key more than once, the tie is broken by the
output columns in order, ascending with nulls last, so the choice is total and
reruns pick the same row.

Planned as ``row_number() = 1`` over a window partitioned by the key: Spark
inserts a partial ``WindowGroupLimit`` before the shuffle, so even a key that
holds a large share of the rows ships at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tie_break_order(df: DataFrame, keys: Sequence[str], batch_col: str = "batch_id") -> list:
    """Batch id descending, then every other column in order, ascending, nulls last."""
    rest = [c for c in df.columns if c not in keys and c != batch_col]
    return [F.col(batch_col).desc()] + [F.col(c).asc_nulls_last() for c in rest]


def latest_per_key(df: DataFrame, keys: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """One row per key: the greatest batch, ties by the remaining columns."""
    w = Window.partitionBy(*keys).orderBy(*tie_break_order(df, keys, batch_col))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key_in_batch(df: DataFrame, keys: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """One row per key and batch, ties broken as in :func:`latest_per_key`."""
    all_keys = list(keys) + [batch_col]
    order = [F.col(c).asc_nulls_last() for c in df.columns if c not in all_keys]
    w = Window.partitionBy(*all_keys).orderBy(*order) if order else Window.partitionBy(*all_keys).orderBy(F.lit(1))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_row(df: DataFrame, keys: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """The same choice as :func:`latest_per_key`, as an aggregation: ``min`` over an ordering struct.

    The struct leads with the negated batch number (greatest batch first) and
    then, per remaining column, a null flag and the value (ascending, nulls
    last). ``min`` is associative, so partial results combine in any order:
    map-side before a shuffle, across micro-batches in a streaming state
    store, or over a log of earlier answers.
    """
    rest = [c for c in df.columns if c not in keys and c != batch_col]
    fields = [(-F.col(batch_col).cast("bigint")).alias("_order")]
    for i, c in enumerate(rest):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    fields.append(F.col(batch_col).alias(batch_col))
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    picked = {c: F.col(f"_best.{c}").alias(c) for c in rest + [batch_col]}
    return agg.select(*[F.col(c) if c in keys else picked[c] for c in df.columns])
