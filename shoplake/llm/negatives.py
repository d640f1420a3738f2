"""Hard negatives: rows of another label that an anchor finds nearly as like as its positives.

Scores are inner products of whole numbers. Components are raised by a constant,
so that none is negative, and those of several candidates are packed into
separate fields of one wide number (Kronecker substitution). One multiplication
by an anchor's component then serves all of them, and no field can overflow into
the next, so each candidate's exact score is read off the sum. The wide numbers
are held in doubles, exact up to 53 bits, which leaves the products to BLAS.

Anchors are compared with all rows in blocks: a task holds one block of anchors
and one of candidates, and sends on a few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm import vectors

#: Candidates and anchors that meet in one task, at most (on average: rows are dealt by hash).
CANDIDATES = 1 << 16
ANCHORS = 1 << 13
#: Scores held at once.
SCORES = 1 << 21


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of two tables of whole numbers, one row an anchor."""
    width = max(anchors.shape[1], candidates.shape[1])
    a, b = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (anchors, candidates))
    up_a, up_b = vectors.largest(a), vectors.largest(b)
    bits = max((width * 4 * up_a * up_b).bit_length(), 1)
    fields = 53 // bits
    if not fields:  # a single product is too wide for a double
        return vectors.big(a) @ vectors.big(b).T
    groups = -(-len(b) // fields)
    raised = np.zeros((groups * fields, width))
    raised[: len(b)] = b + up_b
    packed = (raised.reshape(groups, fields, width) * 2.0 ** (bits * np.arange(fields))[:, None]).sum(axis=1)
    sums = ((a + up_a) @ packed.T).astype(np.int64)
    unpacked = (sums[:, :, None] >> (bits * np.arange(fields)) & (1 << bits) - 1).reshape(len(a), -1)[:, : len(b)]
    raise_a, raise_b = (v.sum(axis=1).astype(np.int64) for v in (a, b))
    return unpacked - up_b * raise_a[:, None] - up_a * raise_b - width * up_a * up_b


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, earlier ones first among equals."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.argsort(-scores[at], kind="stable")][:count]


def _scored(anchors: pa.Table, rows: pa.Table, factor: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(place of the anchor, its scores, ids, labels) for all rows, which are in order of their id and hold each id once."""
    ids, mark = rows["id"].to_numpy(), rows["mark"].to_numpy()
    order = np.lexsort((mark, ids))
    order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] - 1))]
    ids, labels = ids[order], rows["label"].to_numpy()[order]
    held, sought = vectors.scaled(rows["vector"], factor)[order], vectors.scaled(anchors["vector"], factor)
    step = max(SCORES // max(len(ids), 1), 1)
    for lo in range(0, len(sought), step):
        for i, scores in enumerate(products(sought[lo : lo + step], held), lo):
            yield i, scores, ids, labels


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names), names)


def mine(df: DataFrame, is_anchor: Column, factor: int, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The hardest negatives of each anchor and positive.

    A row's score is the inner product of floor(factor * x) over its and the
    anchor's components; higher scores come first, ties by smaller id. The
    anchor's positives are its first ``positives`` other rows of the same label.
    Negatives have another label and a score from ``least_percent`` percent of
    the positive's up to the positive's own; the first ``negatives`` of them are
    returned. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Rows take no part if their id, label or vector is null or a component is
    null or not finite. Of rows with equal ids one counts, always the same.
    Shorter vectors count as ending in zeros. A score beyond 64 bits fails.
    """
    spark = df.sparkSession
    kept = df.select(df[key].cast("long").alias("id"), df[label].cast("long").alias("label"), df[vector].alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    kept = kept.where(F.col("id").isNotNull() & F.col("label").isNotNull() & vectors.usable("vector"))
    kept = kept.withColumn("mark", F.xxhash64("label", "vector", "is_anchor"))
    anchors = kept.where("is_anchor").groupBy("id").agg(F.min_by(F.struct("label", "vector"), "mark").alias("row")).select("id", "row.*")

    n_rows, n_anchors = kept.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    spread = min(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows >> 10)
    wide, high = max(-(-n_rows // CANDIDATES), spread, 1), max(-(-n_anchors // ANCHORS), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = kept.select("id", "label", "vector", "mark", F.pmod(F.xxhash64("id"), F.lit(wide)).cast("int").alias("x"), every(high).alias("y"))

    def compared(sought: DataFrame, found: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        own = [F.col(c).alias(c) for c in sought.columns]  # anew, to tell them from the candidates' columns
        dealt = sought.select(*own, F.pmod(F.xxhash64("id"), F.lit(high)).cast("int").alias("y"), every(wide).alias("x"))
        return dealt.groupBy("x", "y").cogroup(candidates.groupBy("x", "y")).applyInArrow(found, schema)

    def first(rows: DataFrame, count: int, of: list[str], score: str, other: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc(score), other)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def alike(sought: pa.Table, rows: pa.Table) -> pa.Table:
        out, own, own_label = [], sought["id"].to_numpy(), sought["label"].to_numpy()
        for i, scores, ids, labels in _scored(sought, rows, factor):
            same = np.flatnonzero((labels == own_label[i]) & (ids != own[i]))
            out += [(own[i], ids[j], scores[j]) for j in same[best(scores[same], positives)]]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    pairs = first(compared(anchors, alike, "anchor_id long, positive_id long, positive_score long"), positives, ["anchor_id"], "positive_score", "positive_id")
    liked = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def hard(sought: pa.Table, rows: pa.Table) -> pa.Table:
        out, own, own_label, liked_by = [], sought["id"].to_numpy(), sought["label"].to_numpy(), sought["positives"].to_pylist()
        for i, scores, ids, labels in _scored(sought, rows, factor):
            top = max(p["positive_score"] for p in liked_by[i])
            low = min(p["positive_score"] for p in liked_by[i])
            near = np.flatnonzero((scores <= top) & (100 * scores >= least_percent * low) & (labels != own_label[i]))
            for p in liked_by[i]:
                score = p["positive_score"]
                fit = near[(scores[near] <= score) & (100 * scores[near] >= least_percent * score)]
                out += [(own[i], p["positive_id"], score, ids[j], scores[j]) for j in fit[best(scores[fit], negatives)]]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = compared(anchors.join(liked, "id"), hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
