"""Mix the documents of several sources to target shares of the corpus.

Each source gets a budget of words. Its documents are put in a hash-random
order and taken until the budget is spent; a source whose budget exceeds its
size is passed over again. The order is cut into ranges of the hash key, so
the running sum of words is a window inside each range plus the total of the
ranges before it: a source that holds most of the corpus is spread over many
tasks, and a rerun takes the same words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: No source is repeated more often than this.
MOST_PASSES = 3
#: Documents in one range of the hash order, on average.
RANGE_ROWS = 50_000


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the weights in turn, to the sources in code-point order, null last.

    ``sources`` has one row per source, a set that people weigh by hand.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    picked = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sources.select("source", picked.alias("weight"))


def targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, weight, source_size).

    The targets share the sum of all sizes by weight. A target stops at
    ``MOST_PASSES`` times its source's size, and what is left over goes to the
    other sources by weight until none is above its limit. Seen in the order of
    limit per weight, a source is limited exactly if its limit lies below what
    it would get were all sources before it limited.
    """
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onward)
    leveled = sizes.withColumn("limit", F.col("source_size") * MOST_PASSES).withColumn("level", level)
    free = F.col("limit") > F.col("level") * F.col("weight")
    shared = F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return leveled.select(
        "source", "source_size",
        F.when(free, F.least(shared * F.col("weight"), F.col("limit").cast("double"))).otherwise(F.col("limit").cast("double")).alias("target"),
    )


def mix(docs: DataFrame, weights: tuple[float, ...] | DataFrame, seed: int = 0, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken.

    ``weights`` is a table (source, weight) that names every source, or numbers
    given in turn to the sources in code-point order. A null or blank text has
    size 0 and nothing is taken from it; a null source is a source of its own.
    Repeated rows count as documents of their own. ``taken`` sums to each
    source's target rounded down: the document on which the budget ends is
    taken in part, and repeats count again. An empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(key).alias("doc_id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
        F.xxhash64(text).alias("tie"),
    ).checkpoint()
    bits = max(0, math.ceil(math.log2(max(sized.count(), 1) / RANGE_ROWS)))
    draw_range: Column = F.shiftrightunsigned("draw", 64 - bits) if bits else F.lit(0).cast("long")
    rows = sized.withColumn("range", draw_range)

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    if not isinstance(weights, DataFrame):
        weights = cycled_weights(sizes, weights)
    budgets = _match(sizes, weights, "source").select("source", "weight", "source_size")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    plan = _match(starts, targets(budgets), "source")

    ahead = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("range_start") - F.col("ahead")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return _match(placed, plan, "source", "range").select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _match(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join in which null keys are equal; the keys come once."""
    right = right.select(*[F.col(c).alias(f"right_{c}") if c in keys else F.col(c) for c in right.columns])
    same = [left[k].eqNullSafe(right[f"right_{k}"]) for k in keys]
    return left.join(right, same).drop(*[f"right_{k}" for k in keys])
