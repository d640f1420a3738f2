"""Jobs over landed API responses: audit, unwrap, schema inference, conforming and landing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructField, StructType

from shoplake.functions.batch import is_valid_batch_id
from shoplake.plans.lake import Lake
from shoplake.plans.pipeline import run_concurrently
from shoplake.session import checkpoint_root
from shoplake.sources import payloads
from shoplake.sources.feeds import read_table

# Landing time stamped on records landed by the payload jobs.
LANDING_CLOCK = dt.datetime(2026, 3, 10, 2, 0, 0, tzinfo=dt.timezone.utc)


class NewFieldsError(RuntimeError):
    """A batch brings fields, at any depth, that the landed table has never had."""


class BodyTooLargeError(RuntimeError):
    """A response body is JSON, but larger than can be parsed; its records would be lost."""


def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_responses")


def payload_fetch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses by status, unusable bodies and records per batch and dataset."""
    return payloads.fetch_audit(responses(spark, source_dir))


def unwrap_payload_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every usable response, whatever its envelope."""
    return payloads.unwrap_records(responses(spark, source_dir))


def infer_payload_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Widened type of every field path per dataset and batch."""
    recs = payloads.unwrap(responses(spark, source_dir)).select("dataset", "batch_id", "record")
    return payloads.infer_paths(recs, ["dataset", "batch_id"])


def batch_schemas(records: DataFrame) -> dict[str, str]:
    """The merged schema of each batch's records, as Spark writes it (one short text per batch)."""
    merged = records.groupBy("batch_id").agg(F.schema_of_variant_agg("record").alias("_s"))
    return {r.batch_id: r._s for r in merged.collect()}


def batch_types(records: DataFrame) -> dict[str, str]:
    """Spark DDL type of the records of each batch."""
    return {batch: payloads.spark_type_of(schema) for batch, schema in batch_schemas(records).items()}


def conformed(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Records coerced to their batch's type, kept as JSON text of the coerced value."""
    expr = F.lit(None).cast("string")
    for ddl in sorted(set(types.values())):
        batches = [b for b, t in types.items() if t == ddl]
        expr = F.when(F.col("batch_id").isin(batches), F.to_json(payloads.conform(F.col("record"), ddl), {"ignoreNullFields": "false"})).otherwise(expr)
    return records.withColumn("conformed", expr)


def conform_payload_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record coerced to the schema inferred over its dataset and batch."""
    recs = payloads.unwrap(responses(spark, source_dir))
    parts = []
    for dataset in payloads.ENVELOPE_KEYS:
        of_dataset = recs.where(F.col("dataset") == dataset)
        parts.append(conformed(of_dataset, batch_types(of_dataset)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("response_id", "position", "batch_id", "dataset", F.col("conformed").alias("record"))


def refuse_too_large(parsed: DataFrame) -> None:
    """Fail if a usable response is too large to parse, naming up to ten of them."""
    lost = parsed.where("_too_large and http_status = 200").select("response_id").limit(10).collect()
    if lost:
        raise BodyTooLargeError(f"responses {sorted(r.response_id for r in lost)} are too large to parse; request them in pages")


@dataclass
class Outcome:
    """What became of a batch: landed, or refused for the new fields."""

    batch_id: str
    records: int
    new_fields: list[str]


def land_payloads(
    spark: SparkSession,
    lake: Lake,
    all_responses: DataFrame,
    dataset: str,
    batch_ids: list[str] | None = None,
    on_new_fields: str = "fail",
    clock: dt.datetime = LANDING_CLOCK,
) -> list[Outcome]:
    """Land the records of each batch of one dataset, typed and nested, into ``bronze/<dataset>_records``.

    Malformed batch ids are quarantined. Bodies are parsed once for all
    batches; each batch is typed on its own records and replaces its own
    partition, see :func:`read_records` for reading them as one table.
    ``bronze/<dataset>_landings`` counts each batch's responses, those skipped
    included, ``bronze/<dataset>_fields`` keeps its fields at every depth and
    ``bronze/<dataset>_types`` its type. Batches are taken in the order in which
    they were fetched. When one brings fields that no landed batch had,
    ``on_new_fields="fail"`` raises with their names and lands nothing,
    ``"refuse"`` leaves out that batch alone, and ``"evolve"`` lands it. A body
    too large to parse fails the landing.
    """
    checkpoint_root(spark)
    of_dataset = all_responses.where(F.col("dataset") == dataset)
    lake.quarantine(of_dataset.where(~is_valid_batch_id("batch_id")), f"{dataset}_responses")
    valid = payloads.valid_responses(of_dataset)
    if batch_ids is not None:
        valid = valid.where(F.col("batch_id").isin(batch_ids))
    parsed = payloads.parse(valid).checkpoint()
    refuse_too_large(parsed)
    recs = payloads.records(parsed)
    schemas, counts = batch_schemas(recs), payloads.audit(parsed)
    fields = {r.batch_id: r.paths for r in payloads.field_paths(recs.select("batch_id", "record"), ["batch_id"]).groupBy("batch_id").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()}
    fetched = parsed.groupBy("batch_id").agg(F.max("fetched_at").alias("at")).join(counts.select("batch_id", "records"), "batch_id")
    order = {r.batch_id: r.records for r in fetched.orderBy("at", "batch_id").collect()}

    stored = lake.bronze(f"{dataset}_fields", StructType.fromDDL("field string"))
    known, outcomes = {r.field for r in stored.select("field").distinct().collect()}, []
    for batch_id in [*order, *(b for b in batch_ids or () if b not in order)]:
        own = fields.get(batch_id, [])
        new = [f for f in own if f not in known] if known and on_new_fields != "evolve" else []
        if new and on_new_fields == "fail":
            raise NewFieldsError(f"batch {batch_id} of {dataset} brings new fields {new}; the table has {sorted(known)}")
        outcomes.append(Outcome(batch_id, order.get(batch_id, 0), new))
        known.update(own if not new else [])

    landed = [o.batch_id for o in outcomes if not o.new_fields]
    lineage = [
        "response_id", "position", payloads.record_id(F.col("record")).alias("record_id"), F.lit(clock).cast("timestamp").alias("ingestion_timestamp"),
        F.col("request_url").alias("source_api"), F.lit(dataset).alias("dataset_name"), "batch_id",
    ]
    for schema in sorted({schemas[b] for b in landed if b in schemas}):
        alike = [b for b in landed if schemas.get(b) == schema]
        typed = payloads.conform(F.col("record"), payloads.spark_type_of(schema)).alias("record")
        lake.land_batches(recs.where(F.col("batch_id").isin(alike)).select(*lineage, typed).hint("rebalance", "batch_id"), f"{dataset}_records")
    for batch_id in landed:
        if batch_id not in schemas:
            lake.replace_batch(spark.createDataFrame([], RECORD_LINEAGE), f"{dataset}_records", batch_id)
    rows = [(b, f) for b in landed for f in fields.get(b, ())]
    lake.land_batches(spark.createDataFrame(rows, "batch_id string, field string"), f"{dataset}_fields")
    types = [(b, payloads.known_type_of(schemas.get(b, "VOID"))) for b in landed]
    lake.land_batches(spark.createDataFrame(types, "batch_id string, type string"), f"{dataset}_types")
    lake.land_batches(counts.where(F.col("batch_id").isin(landed)), f"{dataset}_landings")
    return outcomes


RECORD_LINEAGE = (
    "response_id bigint, position int, record_id bigint, ingestion_timestamp timestamp, source_api string, dataset_name string, batch_id string"
)


def read_records(lake: Lake, dataset: str) -> DataFrame:
    """All landed records of a dataset with their lineage; ``record`` has every field that any batch had, at any depth.

    Fields that a batch didn't have are null in its records.
    """
    types = {r.batch_id: DataType.fromDDL(r.type) for r in lake.bronze(f"{dataset}_types", StructType.fromDDL("type string")).collect()}
    want = payloads.storable(reduce(payloads.merged_type, types.values(), NullType()))
    lineage = StructType.fromDDL(RECORD_LINEAGE)
    out = lake.spark.createDataFrame([], StructType([*lineage, StructField("record", want)]))
    for have in {t.json(): t for t in types.values()}.values():
        alike = [b for b, t in types.items() if t == have]
        table = lake.bronze(f"{dataset}_records", StructType([*lineage, StructField("record", payloads.storable(have))]))
        rows = table.where(F.col("batch_id").isin(alike))
        out = out.unionByName(rows.withColumn("record", payloads.widened(F.col("record"), have, want)))
    return out


def ingest(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    lake = Lake.scratch(spark, f"ingest-{dataset}")
    all_responses = responses(spark, source_dir)
    landed = land_payloads(spark, lake, all_responses, dataset, on_new_fields="evolve")
    if landed:
        land_payloads(spark, lake, all_responses, dataset, batch_ids=[landed[0].batch_id], on_new_fields="evolve")
    return read_records(lake, dataset).select("batch_id", "response_id", "position", "record_id", "source_api", "dataset_name")


def strict_payload_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every dataset's batches, refusing those with fields that the stored table lacks; one row says what became of each."""
    lake, all_responses = Lake.scratch(spark, "strict-landing"), responses(spark, source_dir)
    datasets = list(payloads.ENVELOPE_KEYS)
    outcomes = run_concurrently([lambda d=d: land_payloads(spark, lake, all_responses, d, on_new_fields="refuse") for d in datasets])
    rows = [(d, o.batch_id, "refused" if o.new_fields else "landed", o.records, o.new_fields) for d, of in zip(datasets, outcomes) for o in of if o.records]
    return spark.createDataFrame(rows, "dataset string, batch_id string, outcome string, records bigint, new_fields array<string>")


def ingest_product_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every batch of product responses as records with lineage, idempotently."""
    return ingest(spark, source_dir, "products")


def ingest_category_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every batch of category responses as records with lineage, idempotently."""
    return ingest(spark, source_dir, "product_categories")


def ingest_user_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every batch of user responses as records with lineage, idempotently."""
    return ingest(spark, source_dir, "users")


def ingest_cart_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every batch of cart responses as records with lineage, idempotently."""
    return ingest(spark, source_dir, "carts")
