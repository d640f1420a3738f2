"""Connected components of a graph given as a table of edges.

Alternates two steps that hang every node's neighbours on their least member:
first the larger neighbours, then the smaller. The number of rounds grows with
the logarithm of the longest chain, each round is a few aggregations and joins
on narrow rows, and rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a, b): the least node it is linked with, itself included.

    Edges with a null end are left out; an edge from a node to itself makes it
    a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    pairs, before = known.where("a <> b"), None
    while True:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(pairs.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = moved.union(lowest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(pairs.select(F.col("a").alias("node"), "b"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))
