"""Document lengths from flat token files that have no index.

A token file is a run of fixed-width ids with a separator after each document.
A stream may be cut into shards anywhere, and shards are read in blocks, so a
file may be of any size. Each block is searched for separators in one array
operation; a document that began in an earlier block gets the tokens since the
last separator from a running scan over the blocks' totals.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

#: Bytes of a file that a task reads at once.
BLOCK_BYTES = 64 << 20
#: Tasks that the blocks are dealt to, at most.
MOST_TASKS = 10_000


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, start, size in zip(*(c.to_pylist() for c in batch.columns)):
            files, path = pyarrow.fs.FileSystem.from_uri(urllib.parse.quote(shard, safe=":/@"))
            with files.open_input_file(path) as file:
                tokens = file.read_at(size, start)
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([start], pa.int64()), pa.array([tokens], pa.binary())], ["shard", "start", "tokens"])


def read_shards(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(shard, start, tokens): the files of a stream in blocks of ``block_bytes``, a multiple of the ids' width.

    Spark lists the files, and each task reads only the bytes of its blocks.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("shard"), "length")
    blocks = files.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("start"), "length")
    sized = blocks.select("shard", "start", F.least(F.lit(block_bytes), F.col("length") - F.col("start")).cast("long").alias("size"))
    return sized.repartition(min(max(sized.count(), 1), MOST_TASKS)).mapInArrow(_read, "shard string, start long, tokens binary")


def write_shard_files(documents: DataFrame, path: str, separator: int, width: int = 2, most: int = 10_000) -> None:
    """Write ``tokens``, the encoded ids of each document, as shards of up to ``most`` documents.

    Spark ends rows in text, so every byte of the separator must be below 128.
    """
    mark = separator.to_bytes(width, "little").decode("ascii")
    documents.select(F.col("tokens").cast("string")).write.option("lineSep", mark).option("maxRecordsPerFile", most).text(path)


def count(shards: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """(shard, document, n_tokens): each document by the shard in which it ends and its number there, from 0.

    Separators don't count. Tokens after the last separator of the stream are a
    document of their own. Empty documents have 0 tokens; empty shards none. A
    null shard counts as empty. A shard may come in several rows that differ in
    ``start``; without that column the names of shards must differ.
    """
    checkpoint_root(shards.sparkSession)
    start = F.col("start") if "start" in shards.columns else F.lit(0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, begin, tokens in zip(*batch.columns):
                data = np.frombuffer(tokens.as_buffer() if tokens.is_valid else b"", dtype=f"<u{width}")
                at = np.flatnonzero(data == separator)
                lengths = np.diff(at, prepend=-1) - 1
                rest = len(data) - (int(at[-1]) + 1 if len(at) else 0)
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([begin.as_py()], pa.int64()), pa.array([len(data)], pa.int64()), pa.array([rest], pa.int64()), pa.array([lengths], pa.list_(pa.int64()))], ["shard", "start", "size", "rest", "lengths"])

    scanned = shards.select("shard", start.cast("long").alias("start"), "tokens").mapInArrow(scan, "shard string, start long, size long, rest long, lengths array<long>").checkpoint()
    order = Window.orderBy("shard", "start")  # one narrow row per block
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("shard").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = scanned.select("shard", "start", F.coalesce(F.sum(F.size("lengths")).over(earlier), F.lit(0)).alias("ended"), "rest", (F.size("lengths") > 0).alias("cut"), F.sum("size").over(order).alias("end"), F.lead("shard").over(order).isNull().alias("last"))
    closed = F.when(F.col("cut"), F.col("end") - F.col("rest"))
    places = ends.withColumn("open", F.coalesce(F.lag("end").over(order), F.lit(0)) - F.coalesce(F.max(closed).over(before), F.lit(0)))
    joined = scanned.select("shard", "start", "lengths").join(places, ["shard", "start"])
    stitched = F.transform("lengths", lambda n, i: F.when(i == 0, n + F.col("open")).otherwise(n))
    left = F.col("rest") + F.when(F.col("cut"), 0).otherwise(F.col("open"))
    every = F.when(F.col("last") & (left > 0), F.concat(stitched, F.array(left))).otherwise(stitched)
    return joined.select("shard", "ended", F.posexplode(every).alias("place", "n_tokens")).select("shard", (F.col("ended") + F.col("place")).alias("document"), "n_tokens")
