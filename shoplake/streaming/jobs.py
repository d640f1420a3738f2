"""Streaming jobs.

Each job follows the folder of a table as a file stream and keeps a result
current. One run takes in all files that have arrived and ends; called again
with the same lake, say on a schedule, a job goes on with what came since. The
lake holds its progress and state, so it also goes on after a stop.

Redelivered rows are dropped on their identity, which Spark's state store keeps
where no table does. ``foreachBatch`` writes each micro-batch's output under its
own epoch folder, replacing it whole if Spark replays the epoch after a failure,
or upserts it, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions import parse_iso_instant, round2, utc_date
from shoplake.functions.batch import is_valid_batch_id
from shoplake.functions.keys import row_fingerprint
from shoplake.operators.latest import best_row, latest_per_key
from shoplake.operators.refine import PRODUCT_KEY, product_candidates
from shoplake.plans.keyed import KeyedTable, matching
from shoplake.plans.lake import Lake
from shoplake.session import bucket_count, input_bytes, is_folder
from shoplake.sources import payloads
from shoplake.sources.feeds import read_table, table_path

#: Files that one micro-batch takes in, at most.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table of the source folder as a stream of its files."""
    reader = spark.readStream.schema(read_table(spark, source_dir, table).schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    path = table_path(source_dir, table)
    if is_folder(spark, path):
        return reader.parquet(path)
    # Streams read folders; a table kept in a single file is picked from the folder around it.
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(source_dir)


def run_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    lake: Lake,
    name: str,
    shape: Callable[[DataFrame], DataFrame],
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Stream what has arrived in ``table`` since the last run of ``name`` in the lake through ``shape`` into ``handle``."""
    query = (
        shape(table_stream(spark, source_dir, table))
        .writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", f"{lake.root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_epoch(df: DataFrame, lake: Lake, table: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Replace this epoch's output (and only it) under ``stream/<table>``."""
    out = df.withColumn("epoch", F.lit(epoch))
    cols = (partition_by or []) + ["epoch"]
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(lake.path("stream", table))
    )


def read_epochs(lake: Lake, table: str, schema: str | StructType) -> DataFrame:
    path = lake.path("stream", table)
    if not lake.exists(path):
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.schema(schema).parquet(path)


# -- cart line totals per batch -------------------------------------------------------------

ROW_SCHEMA = "_fp1 bigint, _fp2 bigint, id bigint, userId bigint, lines int, net decimal(30,6), batch_id string, epoch int"


def batch_line_totals(rows: DataFrame) -> DataFrame:
    """Carts, lines, net line value and customers per batch over distinct rows."""
    agg = rows.groupBy("batch_id").agg(
        F.count_distinct("id").alias("carts"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("net").alias("_net"),
        F.count_distinct("userId").alias("customers"),
    )
    return agg.select("batch_id", "carts", "lines", round2("_net").alias("net_total"), "customers")


def streaming_batch_line_totals(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per-batch cart, line and net totals kept current from the cart feed read as a stream."""
    lake = lake or Lake.scratch(spark, "stream-line-totals")
    cols = read_table(spark, source_dir, "cart_feed").columns
    zero = F.lit(0).cast("decimal(30,6)")

    def shape(stream: DataFrame) -> DataFrame:
        net = F.aggregate(
            "products",
            zero,
            lambda acc, x: (acc + F.coalesce(x["discountedTotal"].cast("decimal(30,6)"), zero)).cast("decimal(30,6)"),
        )
        has_net = F.coalesce(F.exists("products", lambda x: x["discountedTotal"].isNotNull()), F.lit(False))
        summary = stream.where(is_valid_batch_id("batch_id")).select(
            *row_fingerprint(*cols),
            "id",
            "userId",
            F.coalesce(F.array_size("products"), F.lit(0)).alias("lines"),
            F.when(has_net, net).alias("net"),
            "batch_id",
        )
        # Rows equal in every column are one row, whichever micro-batch brings them.
        return summary.dropDuplicates(["batch_id", "_fp1", "_fp2"])

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, lake, "cart_rows", epoch, partition_by=["batch_id"])
        touched = [r.batch_id for r in batch.select("batch_id").distinct().collect()]
        if not touched:
            return
        rows = read_epochs(lake, "cart_rows", ROW_SCHEMA).where(F.col("batch_id").isin(touched))
        fresh = batch_line_totals(rows)
        current = lake.read("stream", "batch_line_totals")
        kept = current.where(~F.col("batch_id").isin(touched)) if current is not None else None
        lake.commit("stream", "batch_line_totals", fresh if kept is None else kept.unionByName(fresh))

    run_stream(spark, source_dir, "cart_feed", lake, "batch_line_totals", shape, handle)
    return lake.read("stream", "batch_line_totals")


# -- review counts per UTC day ---------------------------------------------------------------

REVIEW_KEY = ["id", "email", "instant"]
REVIEW_SCHEMA = "id bigint, email string, instant timestamp, rating bigint, batch_id string, epoch int"


def review_rows(feed: DataFrame) -> DataFrame:
    """One row per embedded review with a readable instant, from rows of valid batches."""
    return (
        feed.where(is_valid_batch_id("batch_id") & F.col("id").isNotNull())
        .select("id", "batch_id", F.explode("reviews").alias("r"))
        .select(
            "id",
            F.col("r.reviewerEmail").alias("email"),
            parse_iso_instant("r.date").alias("instant"),
            F.col("r.rating").alias("rating"),
            "batch_id",
        )
        .where(F.col("email").isNotNull() & F.col("instant").isNotNull())
    )


def streaming_review_daily_counts(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Distinct reviews and average rating per UTC review day, from the product feed as a stream.

    Copies of a review keep the rating of the greatest batch, ties by the lower rating.
    """
    lake = lake or Lake.scratch(spark, "stream-review-days")

    def handle(changed: DataFrame, epoch: int) -> None:
        write_epoch(changed, lake, "reviews", epoch)

    run_stream(spark, source_dir, "product_feed", lake, "review_daily_counts", lambda s: best_row(review_rows(s), REVIEW_KEY), handle, output_mode="update")
    state = best_row(read_epochs(lake, "reviews", REVIEW_SCHEMA).drop("epoch"), REVIEW_KEY)
    per_day = state.groupBy(utc_date("instant").alias("review_date")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("_avg")
    )
    return per_day.select("review_date", "reviews", round2("_avg").alias("avg_rating"))


# -- current products ------------------------------------------------------------------------


def streaming_product_upsert(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current product table kept from the product feed as a stream.

    Each micro-batch is upserted with the batch guard, so rows of an older batch
    never displace newer ones. Rows with a malformed batch id are quarantined.
    """
    lake = lake or Lake.scratch(spark, "stream-products", bucket_count(input_bytes(spark, table_path(source_dir, "product_feed"))))
    table = KeyedTable(lake, "silver", "products", PRODUCT_KEY, guarded=True)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.where(~is_valid_batch_id("batch_id")), lake, "product_quarantine", epoch)
        rows = product_candidates(batch.where(is_valid_batch_id("batch_id")))
        stored = table.read()
        if stored is not None:
            # One feed batch may come in several micro-batches; which of its rows for a product counts doesn't depend on that.
            rows = rows.unionByName(matching(stored.select(*rows.columns), rows, PRODUCT_KEY))
        table.upsert(latest_per_key(rows, PRODUCT_KEY), dt.datetime.now(dt.timezone.utc), f"epoch-{epoch}")

    run_stream(spark, source_dir, "product_feed", lake, "product_upsert", lambda s: s, handle)
    return table.read().select("product_id", "stock_quantity", "inventory_risk", "list_price", "batch_id")


# -- API responses ---------------------------------------------------------------------------

COUNT_SCHEMA = "response_id bigint, dataset string, batch_id string, records bigint, epoch int"


def streaming_payload_ingest(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land API responses as they arrive; keep per dataset and batch response and record counts.

    A response id is seen once: the state store drops redeliveries, in the same
    or any later micro-batch.
    """
    lake = lake or Lake.scratch(spark, "stream-payloads")

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.where(~is_valid_batch_id("batch_id")), lake, "quarantine", epoch)
        usable = payloads.parse(batch.where(is_valid_batch_id("batch_id") & (F.col("http_status") == 200)))
        records = payloads.records(usable).select(
            "response_id",
            "position",
            F.to_json("record").alias("record"),
            F.col("fetched_at").alias("ingestion_timestamp"),
            F.col("request_url").alias("source_api"),
            F.col("dataset").alias("dataset_name"),
            "batch_id",
        )
        write_epoch(records, lake, "records", epoch, partition_by=["batch_id"])
        counts = usable.select(
            "response_id",
            "dataset",
            "batch_id",
            F.coalesce(F.array_size(payloads.record_array(F.col("_v"), F.col("dataset"))), F.lit(0)).cast("bigint").alias("records"),
        )
        write_epoch(counts, lake, "responses", epoch)

    run_stream(spark, source_dir, "api_responses", lake, "payload_ingest", lambda s: s.dropDuplicates(["response_id"]), handle)
    seen = read_epochs(lake, "responses", COUNT_SCHEMA)
    return seen.groupBy("dataset", "batch_id").agg(
        F.count_distinct("response_id").alias("responses"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
    )
