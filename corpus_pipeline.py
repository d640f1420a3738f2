"""Prepares a text corpus for training: each stage takes the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import jobs, lines, mixing, near_copies, pieces, quality
from shoplake.llm.word_columns import GAPS
from shoplake.session import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    trusted = quality.trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge(docs, quality.fit(docs, trusted)).where("kept").select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that came before; one of which nothing is left goes."""
    left = lines.remove(docs).where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(GAPS)) != ""))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_``, a name for each text and id: ids may be null, or stand for several texts."""
    return docs.withColumn("row_", F.xxhash64("doc_id", "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, that with the least id; texts without words stay."""
    rows = _named(docs)
    groups = near_copies.groups(rows, key="row_").select(F.col("doc_id").alias("row_"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_")
    kept = rows.select("row_", "doc_id").join(groups, "row_").groupBy("component_id").agg(F.min(order)["row_"].alias("row_"))
    return rows.dropDuplicates(["row_"]).join(kept, "row_", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole number of times."""
    rows = _named(docs)
    taken = mixing.mix(rows, jobs.MIX_WEIGHTS, key="row_").where("taken > 0").withColumnRenamed("doc_id", "row_")
    times = taken.groupBy("row_").agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("times_")).where("times_ > 0")
    return rows.join(times, "row_").withColumn("times_", F.explode(F.sequence(F.lit(1), F.col("times_")))).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, the token ids, and the text that they decode to."""
    model = pieces.read_model(jobs.piece_model())
    return pieces.decode(pieces.encode(docs, model), model)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-copy dedup", one_of_each_group),
    ("source mixing", mixed_sources),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    at = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{at}/{number}")
        docs = spark.read.parquet(f"{at}/{number}")
    return docs
