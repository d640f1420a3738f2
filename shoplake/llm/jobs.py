"""Corpus jobs: each reads the tables in a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import clusters, fingerprints, language, lines, mixing, near_copies, negatives, personal, pieces, quality, repeats, warc
from shoplake.session import scratch_dir

#: Weights of the sources in code-point order, in turn.
MIX_WEIGHTS = (5.0, 2.0, 1.0)


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited forms, as text, with likenesses."""
    compared = fingerprints.compare_edited(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text("fingerprint").alias("fingerprint"),
        fingerprints.as_text("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next",
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed by weight."""
    return mixing.mix(spark.read.parquet(f"{source_dir}/documents.parquet"), MIX_WEIGHTS)


def piece_encoding(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of all documents."""
    model = pieces.read_model(piece_model(tokenizer_dir))
    encoded = pieces.encode(spark.read.parquet(f"{source_dir}/documents.parquet"), model)
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    trusted = quality.trusted_ids(spark.read.parquet(f"{source_dir}/labels.parquet"))
    return quality.judge(docs, quality.fit(docs, trusted)).drop("document")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all documents, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's record."""
    path = scratch_dir(spark, "warc")
    warc.write(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    found = warc.pages(warc.read(spark, path)).select("page_id", F.octet_length("payload").cast("long").alias("bytes"), "digest", "record_type", "refers_to")
    stored = found.where("record_type = 'response'").groupBy("digest").agg(F.max("bytes").alias("stored_bytes"))
    revisits = found.where("record_type = 'revisit'").join(stored, "digest").withColumn("bytes", F.col("stored_bytes")).drop("stored_bytes")
    every = found.where("record_type = 'response'").unionByName(revisits)
    return every.select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, and the one kept of each."""
    return near_copies.groups(spark.read.parquet(f"{source_dir}/documents.parquet"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of all documents without the passages that earlier ones hold."""
    left = repeats.remove(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that an earlier line repeats: doc_id, n_lines, n_removed, text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return lines.remove(docs).select("doc_id", "n_lines", "n_removed", "text")


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hardest negatives of every hundredth embedding; every seventh has its label moved on by one, as noise."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(rows.withColumn("label", noisy), F.col("vec_id") % 100 == 0, factor=256)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with the digest of its centroid."""
    found = clusters.cluster(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, the digest of what goes by form, and all spans."""
    found = personal.find(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{personal.KINDS[kind]}")
    by_form = personal.as_text(F.filter("spans", lambda s: s["kind"] < 4))
    return found.select("doc_id", *map(of_kind, range(4)), F.sha2(by_form.cast("binary"), 256).alias("base_sha256"), personal.as_text(F.col("spans")).alias("spans"))
