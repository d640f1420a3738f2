"""Lake storage on plain Parquet: bronze partitions, small versioned tables, ledger, quarantine.

Layout under a root folder::

    bronze/<table>/batch_id=<id>/...      one partition per batch, replaced whole
    quarantine/<table>/...                rows with malformed batch ids, as they came
    <layer>/<table>/v=<n>/...             versioned tables, one complete snapshot per commit
    <layer>/<table>/part=<n>/...          refined tables and the star schema, see ``keyed``
    control/batch_ledger/v=<n>/...        the batch ledger, versioned the same way

A versioned table is committed by writing its next state as a new snapshot folder;
Spark's committer marks it with ``_SUCCESS`` when every task has finished, and
readers take the newest marked snapshot. A run that stops part-way leaves an
unmarked folder that nothing reads, so resuming simply writes the next snapshot.
Nothing is ever deleted; folder numbers only grow.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.operators import ledger as ledger_ops
from shoplake.session import scratch_dir


class Lake:
    """Tables of one lake root.

    ``buckets`` is the number of parts of keyed tables. Versioned tables with a
    key are stored in as many buckets of it (and registered as external catalog
    tables of the session), so a merge shuffles only the incoming rows. Without
    the catalog entry (a new session) the same folders read as plain Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._prefix = "shoplake_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str, buckets: int | None = None) -> "Lake":
        """A new, empty lake under the session's checkpoint folder."""
        return cls(spark, scratch_dir(spark, purpose), buckets)

    # -- file system -------------------------------------------------------

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # -- bronze: batch partitions -------------------------------------------

    def replace_batch(self, df: DataFrame, table: str, batch_id: str) -> None:
        """Replace one batch partition with ``df`` (which may be empty)."""
        ledger_ops.valid_ids([batch_id]) or _refuse(batch_id)
        target = f"{self.path('bronze', table)}/batch_id={batch_id}"
        rows = df.drop("batch_id") if "batch_id" in df.columns else df
        rows.write.mode("overwrite").parquet(target)

    def land_batches(self, df: DataFrame, table: str) -> None:
        """Replace every batch partition present in ``df``, leaving other batches as they are."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path("bronze", table))
        )

    def bronze(self, table: str, schema: StructType) -> DataFrame:
        """A bronze table with ``batch_id`` read back as text."""
        fields = [f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", StringType())]
        path = self.path("bronze", table)
        if not self.exists(path):
            return self.spark.createDataFrame([], StructType(fields))
        return self.spark.read.schema(StructType(fields)).parquet(path)

    def bronze_batch(self, table: str, schema: StructType, batch_id: str) -> DataFrame:
        return self.bronze(table, schema).where(F.col("batch_id") == batch_id)

    def quarantine(self, df: DataFrame, table: str) -> None:
        """Keep rows with malformed batch ids, unchanged, out of every layer."""
        df.write.mode("overwrite").parquet(self.path("quarantine", table))

    # -- versioned keyed tables ----------------------------------------------

    def _versions(self, layer: str, table: str) -> list[int]:
        out = []
        for name in self._children(self.path(layer, table)):
            if name.startswith("v="):
                out.append(int(name[2:]))
        return sorted(out)

    def committed_version(self, layer: str, table: str) -> int | None:
        """Number of the newest snapshot marked complete, or None."""
        base = self.path(layer, table)
        for v in reversed(self._versions(layer, table)):
            if self.exists(f"{base}/v={v:08d}/_SUCCESS"):
                return v
        return None

    def _registered(self, name: str) -> bool:
        try:
            return self.spark.catalog.tableExists(name)
        except Exception:
            return False

    def _catalog_name(self, layer: str, table: str, version: int) -> str:
        return f"{self._prefix}_{layer}_{table}_v{version:08d}"

    def read(self, layer: str, table: str) -> DataFrame | None:
        """The newest committed snapshot, or None for a table never written."""
        v = self.committed_version(layer, table)
        if v is None:
            return None
        name = self._catalog_name(layer, table, v)
        if self.buckets and self._registered(name):
            return self.spark.table(name)
        return self.spark.read.parquet(f"{self.path(layer, table)}/v={v:08d}")

    def commit(self, layer: str, table: str, df: DataFrame, bucket_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's next snapshot and return it as read back."""
        versions = self._versions(layer, table)
        nxt = (versions[-1] + 1) if versions else 1
        target = f"{self.path(layer, table)}/v={nxt:08d}"
        if self.buckets and bucket_by:
            name = self._catalog_name(layer, table, nxt)
            try:
                (
                    df.write.mode("errorifexists")
                    .bucketBy(self.buckets, *bucket_by)
                    .sortBy(*bucket_by)
                    .option("path", target)
                    .saveAsTable(name)
                )
            except AnalysisException:
                # The catalog refused the table before any row was written: keep a plain snapshot under the
                # next number (an unfinished folder here has no completion marker and is never read).
                nxt += 1
                target = f"{self.path(layer, table)}/v={nxt:08d}"
            else:
                if versions:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(layer, table, versions[-1])}")
                return self.spark.table(name)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def overwrite(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        return self.commit(layer, table, df)

    # -- ledger ----------------------------------------------------------------

    def ledger(self) -> DataFrame | None:
        return self.read("control", "batch_ledger")

    def ledger_init(self, rows: DataFrame | None = None) -> DataFrame:
        """Create the ledger if absent (never clearing an existing one)."""
        current = self.ledger()
        if current is not None:
            return current
        if rows is None:
            rows = self.spark.createDataFrame([], ledger_ops.LEDGER_SCHEMA)
        return self.commit("control", "batch_ledger", rows)

    def ledger_open(self, batch_ids: Sequence[str], clock: dt.datetime) -> DataFrame:
        current = self.ledger_init()
        nxt = ledger_ops.open_batches(self.spark, current, batch_ids, clock)
        return self.commit("control", "batch_ledger", nxt)

    def ledger_complete(self, batch_ids: Sequence[str], clock: dt.datetime) -> DataFrame:
        current = self.ledger_init()
        return self.commit("control", "batch_ledger", ledger_ops.complete_batches(current, batch_ids, clock))


def _refuse(batch_id: str):
    raise ValueError(f"batch id {batch_id!r} is not 14 digits (yyyyMMddHHmmss); refusing to write it")
