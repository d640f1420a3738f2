"""Keyed tables on plain Parquet, stored in parts by the hash of the key.

An upsert first works out which rows are new or differ, then rewrites only the
parts that hold them, with Spark's dynamic partition overwrite; all other parts
keep their files. What a batch changed is written down before the table is
touched and stays on record, so that tables built on this one can be brought up
to date from it, even if the run stops in between and has to be repeated.

A driver lost in the moment in which finished parts are moved into place can
leave some of them missing; the landed batches then restore the table. Where the
catalog has a table format with MERGE, that is the better home for these tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.plans.lake import Lake

AUDIT = ("created_timestamp", "updated_timestamp")
#: Parts of a table in a lake that doesn't size them.
PARTS = 4


class DuplicateKeyError(ValueError):
    """The rows to upsert hold a key more than once, so the upsert would be ambiguous."""


def same_key(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], nullable: bool = False) -> Column:
    """Whether the paired columns are equal; with ``nullable``, two nulls are."""
    return reduce(lambda a, b: a & b, [left[x].eqNullSafe(right[y]) if nullable else left[x] == right[y] for x, y in pairs])


def matching(rows: DataFrame, others: DataFrame, on: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The rows that have a partner in ``others`` (with ``left_anti``, that have none), nulls being equal."""
    keys = others.select(*[F.col(c).alias(f"other_{c}") for c in on])
    return rows.join(keys, same_key(rows, keys, [(c, f"other_{c}") for c in on], nullable=True), how)


def correct(lake: Lake, path: str, by: Sequence[str], wrong: Callable[[DataFrame], DataFrame], right: Callable[[DataFrame], DataFrame]) -> int:
    """Correct stored rows in place; returns how many were ``wrong``.

    The table at ``path`` is partitioned by the columns ``by``, of which the last
    tells all partitions apart. Those that hold wrong rows are replaced by what
    ``right`` makes of their rows; the others keep their files.
    """
    if not lake.exists(path):
        return 0
    read = lake.spark.read
    fields = read.parquet(path).schema.fields
    stored = read.schema(StructType([StructField(f.name, StringType() if f.name in by else f.dataType) for f in fields])).parquet(path)
    found = wrong(stored).groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()
    if not found:
        return 0
    rows = right(stored.where(F.col(by[-1]).isin([r[by[-1]] for r in found])))
    filled = {r[0] for r in rows.select(by[-1]).distinct().collect()}
    rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    # Dynamic overwrite leaves partitions alone that get no rows.
    nothing = lake.spark.createDataFrame([], stored.drop(*by).schema)
    for r in found:
        if r[by[-1]] not in filled:
            nothing.write.mode("overwrite").parquet("/".join([path, *[f"{c}={r[c]}" for c in by]]))
    return sum(r.n for r in found)


class KeyedTable:
    """One row per key; ``guarded`` tables never let a row of an older ``batch_id`` replace a newer one."""

    def __init__(self, lake: Lake, layer: str, name: str, keys: Sequence[str], guarded: bool = False, nullable: bool = False):
        self.lake, self.keys, self.guarded, self.nullable = lake, list(keys), guarded, nullable
        self.path, self.change_path = lake.path(layer, name), lake.path("changes", f"{layer}_{name}")
        self.parts = lake.buckets or PARTS

    def read(self) -> DataFrame | None:
        """The table with its audit timestamps, or None if it was never written."""
        stored = self._stored()
        return None if stored is None else stored.drop("part")

    def _stored(self) -> DataFrame | None:
        return self.lake.spark.read.parquet(self.path) if self.lake.exists(self.path) else None

    def changes(self, batch_id: str) -> DataFrame:
        """(keys, inserted) of the rows that the batch added or altered, over all its runs."""
        path = f"{self.change_path}/applied={batch_id}"
        if not self.lake.exists(path):
            return self.read().where("false").select(*self.keys, F.lit(True).alias("inserted"))
        rows = self.lake.spark.read.parquet(path).where("inserted or altered")
        return rows.groupBy(*self.keys).agg(F.max("inserted").alias("inserted"))

    def upsert(self, source: DataFrame, clock: dt.datetime, batch_id: str, guarded: bool | None = None) -> DataFrame:
        """Take in ``source``, which holds each key once; returns the rows that were stored.

        Rows equal to the stored ones are left alone and keep their timestamps;
        a newer batch id alone is stored, but is no alteration. ``guarded=False``
        lets rows of older batches come back.
        """
        if not self.lake.exists(self.path):
            # A part without rows holds the columns, also for a table that starts empty.
            now = F.lit(clock).cast("timestamp")
            source.limit(0).select("*", *[now.alias(c) for c in AUDIT]).write.mode("overwrite").parquet(f"{self.path}/part=-1")
        run = f"{self.change_path}/applied={batch_id}/run={uuid.uuid4().hex}"
        self._differing(source, clock, self.guarded if guarded is None else guarded).write.parquet(run)
        changed = self.lake.spark.read.parquet(run)
        parts = changed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*self.keys)).alias("keys")).collect()
        if any(r.n > r.keys for r in parts):
            raise DuplicateKeyError(f"rows to upsert into {self.path} repeat a key; deduplicate them first")
        if not parts:
            return changed
        stored = self._stored().where(F.col("part").isin([r.part for r in parts]))
        kept = stored.join(changed, same_key(stored, changed, [(k, k) for k in self.keys], self.nullable), "left_anti")
        rows = kept.unionByName(changed.select(*stored.columns))
        rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)
        return changed

    def keep(self, wanted: Callable[[DataFrame], DataFrame], unwanted: Callable[[DataFrame], DataFrame]) -> int:
        """Take the ``unwanted`` rows out and keep the ``wanted`` ones; returns how many went."""
        return correct(self.lake, self.path, ["part"], unwanted, wanted)

    def _differing(self, source: DataFrame, clock: dt.datetime, guarded: bool) -> DataFrame:
        """The rows of ``source`` to store, with timestamps, ``part``, ``inserted`` and ``altered``."""
        now = F.lit(clock).cast("timestamp")
        values = [c for c in source.columns if c not in self.keys]
        new = source.withColumn("part", F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int"))
        old = self._stored().where("part >= 0")
        old = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
        both = new.join(old, same_key(new, old, [(k, f"old_{k}") for k in [*self.keys, "part"]], self.nullable), "left")
        inserted = F.col("old_part").isNull()
        differs = lambda columns: reduce(lambda a, c: a | ~F.col(c).eqNullSafe(F.col(f"old_{c}")), columns, F.lit(False))
        newer = F.col("batch_id") >= F.col("old_batch_id") if guarded else F.lit(True)
        return both.where(inserted | newer & differs(values)).select(
            *source.columns, F.coalesce("old_created_timestamp", now).alias(AUDIT[0]), now.alias(AUDIT[1]), "part",
            inserted.alias("inserted"), (~inserted & differs([c for c in values if c != "batch_id"])).alias("altered"),
        )


def touched(rows: DataFrame, *changes: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """The rows that match at least one of the changes on its columns, nulls being equal."""
    out = rows
    for i, (changed, on) in enumerate(changes):
        keys = changed.select(*[F.col(c).alias(f"hit{i}_{c}") for c in on], F.lit(True).alias(f"hit{i}")).distinct()
        out = out.join(keys, same_key(out, keys, [(c, f"hit{i}_{c}") for c in on], nullable=True), "left")
    hit = reduce(lambda a, b: a | b, [F.col(f"hit{i}").isNotNull() for i in range(len(changes))])
    return out.where(hit).select(*rows.columns)
