"""Quality rules: simple text statistics, and likeness to a trusted collection.

Words and pairs of adjacent words are hashed to a fixed number of buckets. Two
multinomials over the buckets are counted, one over trusted documents and one
over the whole corpus; a document's score is the mean log-likelihood ratio of
its n-grams under the two. Every document whose score reaches the threshold is
kept: the verdict is the same in each run, with nothing drawn at random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm import word_columns

BUCKETS = 1 << 14
#: A document as likely under the corpus as under the trusted texts scores 0.
THRESHOLD = -0.1
#: Trusted documents used at most, those with the least hash of their id.
TRUSTED_ROWS = 20_000
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50


def _ngrams() -> list[Column]:
    """Buckets of the words and word pairs in the array column ``hashed``."""
    return [F.transform("hashed", lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")), F.transform(word_columns.runs("hashed", 2), lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"))]


def trusted_ids(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """doc_id of documents labelled good and not toxic, ``rows`` at most: the least by hash."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def fit(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> list[float]:
    """Log ratio of trusted to corpus frequency for each bucket, each count raised by one.

    The corpus counts cover every document. ``trusted`` (doc_id) is a bounded
    sample, small enough for every task to hold. Without any trusted document
    all ratios are 0 and the score rejects nothing.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text")).join(F.broadcast(ids), F.col("doc_id") == F.col("trusted_id"), "left")
    hashed = rows.select(F.col("trusted_id").isNotNull().cast("int").alias("good"), word_columns.hashes(word_columns.words("text")).alias("hashed"))
    counts = (
        hashed.select("good", F.explode(F.concat(*_ngrams())).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    )
    n_all, n_good = [1] * BUCKETS, [1] * BUCKETS
    for bucket, n, good in counts.collect():  # one row per bucket
        n_all[bucket] += n
        n_good[bucket] += good
    if sum(n_good) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(n_all) / sum(n_good))
    return [round(math.log(g / a) + shift, 3) for g, a in zip(n_good, n_all)]


def judge(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Statistics and verdict per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept, document.

    ``document`` is the row as it came, for callers that go on with the kept ones.
    ``n_repeat_words`` counts words that lie in a window of three words found
    more than once in the text. A null, empty or blank text has no words, fails
    the base rules and is not kept. Repeated rows are judged alike.
    """
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<float>")
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(word_columns.GAPS)) != "")
    counted = rows.select(
        "doc_id",
        F.char_length(F.translate("text", word_columns.GAPS, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), "document",
        word_columns.hashes(word_columns.words("text")).alias("hashed"),
    )
    # Each window's hash with the window's place in the lower bits: sorting brings equal windows together.
    bits = F.ceil(F.log2(F.size("hashed") + 2)).cast("int")
    windows = counted.select(
        "*",
        bits.alias("bits"),
        F.aggregate(F.concat(*_ngrams()), F.lit(0.0), lambda total, x: total + F.get(table, x)).alias("total"),
        word_columns.runs("hashed", 3).alias("windows"),
    ).withColumn("placed", F.sort_array(F.transform("windows", lambda x, i: F.call_function("shiftleft", x, F.col("bits")).bitwiseOR(i.cast("long")))))
    same = lambda x, y: F.call_function("shiftright", x, F.col("bits")) == F.call_function("shiftright", y, F.col("bits"))
    again = F.filter("placed", lambda x, i: F.coalesce(same(x, F.get("placed", i + 1)), F.lit(False)) | F.coalesce(same(x, F.get("placed", i - 1)), F.lit(False)))
    place_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    repeats = windows.withColumn("again", again).withColumn("starts", F.sort_array(F.transform("again", lambda x: x.bitwiseAND(place_mask))))
    covered = F.aggregate(
        F.transform("starts", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("starts", i + 1) - x, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    n_words = F.size("hashed").cast("long")
    n_grams = F.greatest(2 * n_words - 1, F.lit(1))
    stats = repeats.select(
        "doc_id", n_words.alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), (F.col("total") / n_grams).alias("score"), "document",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return word_columns.settled(stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "score", (~failed & (F.col("score") >= threshold)).alias("kept"), "document",
    ))
