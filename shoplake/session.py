"""Session helpers: where lineage-cutting checkpoints and scratch tables go.

Checkpoints and intermediate tables live under the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared storage on a cluster. Only
when the setting is missing on a local master (tests, a laptop) does the
library create a private folder for itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="shoplake-checkpoints-")
        sc.setCheckpointDir(local)
        spark.conf.set("spark.checkpoint.dir", local)
        return local
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage for this cluster")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shoplake/{purpose}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it from there, which cuts its lineage.

    Spark deletes the shuffle files of the write as soon as it ends, not when the
    garbage collector finds them unused, so a job of many steps needs disk for
    its largest step and not for all of them.
    """
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
    return spark.read.parquet(path)


def cluster_settings(input_bytes: int, executor_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark SQL settings sized for reading ``input_bytes`` on ``executor_cores`` cores in total.

    Adaptive execution re-plans at every shuffle: it coalesces small shuffle
    partitions, splits skewed ones (a hot customer or product), and turns a
    sort-merge join into a broadcast only after measuring the smaller side.
    The initial shuffle partition count is sized so each holds about
    ``partition_bytes`` before coalescing, and never fewer than two per core.
    Nothing here is applied automatically; a job's entry point may set these
    on its own session.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        # Keyed streaming state (one row per product or review) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set the given SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder and not a single file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's own summary."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def bucket_count(total_bytes: int, bytes_per_bucket: int = 256 << 20) -> int:
    """Buckets for keyed tables fed by ``total_bytes`` of input: about 256 MB each, at least 2."""
    return max(2, -(-total_bytes // bytes_per_bucket))
