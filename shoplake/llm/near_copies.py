"""Near-copies of documents: b-bit MinHash, bands, and exact confirmation.

A document is the set of its five-word shingles. Equal sets are one from the
start. Of every other set 128 minima are taken: four adjacent ones make a band,
sets that agree in a band are candidates, and the low four bits of all minima,
packed in eight longs, estimate their similarity by counting bits.

Large groups of similar texts are not compared pair by pair. First each set
meets the least one of every band it shares; the confirmed links already join
most of a group. Then only sets that share a band and are still in different
components meet, so no link that could join two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import fingerprints, word_arrays
from shoplake.operators.components import connected_components
from shoplake.session import checkpoint_root, scratch_dir, store

SHINGLE = 5
MINIMA, BAND = 128, 4
#: Links have 100 * shared shingles >= PERCENT * all shingles of the two.
PERCENT = 75
#: Estimates scatter by 0.04; a true link falls below this once in a million.
LEAST_ESTIMATE = 0.55

#: Bands of up to so many different sets are joined pair by pair, larger ones compared in blocks.
SMALL_BAND = 48
#: A block has about so many texts and bytes, or fewer; a longer text makes its block larger.
BLOCK_ROWS, BLOCK_BYTES = 1024, 16 << 20

_draw = np.random.default_rng(11)
_FLIP = _draw.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_TIMES = _draw.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first document, bounds, hashes): each document's distinct shingles, sorted, for blocks of documents.

    A text with fewer words than a shingle has one, all its words; a text without words has none.
    """
    for lo, words in word_arrays.blocks(texts, lower=True):
        hashes, first = words.hashes(), words.first
        count = np.diff(first)
        doc = words.doc_of_word()
        full = word_arrays.runs(hashes, SHINGLE)
        inside = doc[: len(full)] == doc[SHINGLE - 1 :] if len(full) else np.zeros(0, bool)
        value, owner = full[inside], doc[: len(full)][inside]
        short = np.flatnonzero((count > 0) & (count < SHINGLE))
        if len(short):
            alone = []
            for d in short:
                h = np.uint64(count[d])
                for x in hashes[first[d] : first[d + 1]]:
                    h = word_arrays.mix(np.array([h ^ x]))[0]
                alone.append(h)
            value, owner = np.append(value, np.array(alone, np.uint64)), np.append(owner, short)
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        yield lo, np.searchsorted(owner[new], np.arange(len(count) + 1)), value[new]


def _signatures(bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(band keys, packed low bits) of the non-empty sets between ``bounds``."""
    x = (values >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((MINIMA, len(bounds) - 1), np.uint32)
    for i in range(MINIMA):
        minima[i] = np.minimum.reduceat((x ^ _FLIP[i]) * _TIMES[i], bounds[:-1])
    keys = np.empty((len(bounds) - 1, MINIMA // BAND), np.uint64)
    for b in range(MINIMA // BAND):
        key = np.full(len(bounds) - 1, b, np.uint64)
        for row in minima[b * BAND : (b + 1) * BAND]:
            key = word_arrays.mix(key ^ row)
        keys[:, b] = key
    low = (minima & np.uint32(15)).astype(np.uint64).T.reshape(len(bounds) - 1, MINIMA // 16, 16)
    packed = np.bitwise_or.reduce(low << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)
    return keys.view(np.int64), packed.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "digest", "bands", "low_bits"]
    for batch in batches:
        for lo, bounds, values in shingle_sets(batch.column(1)):
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            digest = np.zeros(len(n), np.uint64)
            keys, packed = np.zeros((0, MINIMA // BAND), np.int64), np.zeros((0, MINIMA // 16), np.int64)
            if len(some):
                edges = np.append(bounds[:-1][some], bounds[-1])
                digest[some] = np.add.reduceat(word_arrays.mix(values), edges[:-1])
                keys, packed = _signatures(edges, values)
            lists = lambda x: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((n > 0) * x.shape[1])]).astype(np.int32)), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, len(n)), pa.array(n), pa.array(digest.view(np.int64)), lists(keys), lists(packed)], names)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, a_text, b_text) whose full sets are similar enough."""
    for batch in batches:
        linked = np.zeros(len(batch), bool)
        sides = []
        for column in (2, 3):
            parts = [(np.repeat(np.arange(len(bounds) - 1) + lo, np.diff(bounds)), values) for lo, bounds, values in shingle_sets(batch.column(column))]
            sides.append((np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])) if parts else (np.zeros(0, int), np.zeros(0, np.uint64)))
        row, value = np.concatenate([s[0] for s in sides]), np.concatenate([s[1] for s in sides])
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        both = np.bincount(row[1:][(value[1:] == value[:-1]) & (row[1:] == row[:-1])], minlength=len(batch))
        every = np.bincount(row, minlength=len(batch)) - both
        linked = 100 * both >= PERCENT * every
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(linked)), batch.column(1).filter(pa.array(linked))], ["a", "b"])


def _shared_counts(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many shingles each set of one side shares with each of the other, by a product of 0/1 matrices.

    A side is (bounds, values) of its sets. Columns are taken a few thousand at
    a time, so long texts don't make the matrices larger.
    """
    rows = [np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) for bounds, _ in (one, other)]
    both = np.intersect1d(one[1], other[1])
    out = np.zeros((len(one[0]) - 1, len(other[0]) - 1), np.float32)
    places = [np.searchsorted(both, values) if len(both) else np.zeros(len(values), int) for _, values in (one, other)]
    known = [both[np.minimum(p, len(both) - 1)] == v if len(both) else np.zeros(len(v), bool) for p, (_, v) in zip(places, (one, other))]
    for lo in range(0, len(both), 4096):
        held = []
        for r, p, k, n in zip(rows, places, known, out.shape):
            some = k & (p >= lo) & (p < lo + 4096)
            matrix = np.zeros((n, min(4096, len(both) - lo)), np.float32)
            matrix[r[some], p[some] - lo] = 1
            held.append(matrix)
        out += held[0] @ held[1].T
    return out


def _whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, values) of the shingle sets of all texts."""
    parts = [(bounds, values) for _, bounds, values in shingle_sets(texts)]
    sizes = np.concatenate([np.zeros(1, np.int64), *[np.diff(bounds) for bounds, _ in parts]])
    return np.cumsum(sizes), np.concatenate([np.zeros(0, np.uint64), *[values for _, values in parts]])


def _compared(table: pa.Table) -> pa.Table:
    """The links (a, b) between the outsiders and the members of a pair of blocks."""
    side = table.column("outside").to_numpy()
    ids, part = table.column("doc_id").to_numpy(), table.column("part").to_numpy()
    text = table.column("text").combine_chunks()
    one, other = np.flatnonzero(side), np.flatnonzero(~side)
    sets = [_whole(text.take(pa.array(x))) for x in (one, other)]
    both = _shared_counts(*sets)
    every = np.diff(sets[0][0])[:, None] + np.diff(sets[1][0])[None, :] - both
    i, j = np.nonzero((100 * both >= PERCENT * every) & (part[one][:, None] != part[other][None, :]))
    a, b = ids[one[i]], ids[other[j]]
    return pa.table({"a": pa.array(np.maximum(a, b), pa.int64()), "b": pa.array(np.minimum(a, b), pa.int64())})


def _in_blocks(members: DataFrame) -> DataFrame:
    """Links (a, b) within large bands of ``n`` texts and ``n_bytes``, found by comparing full sets block by block inside the tasks.

    Every block of a band's outsiders meets every block of its members once, so
    memory is bounded and only links leave a task.
    """
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("n_bytes") / BLOCK_BYTES)).cast("int")
    own, every = F.pmod(F.hash("doc_id"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    held = ["band", "doc_id", "part", "text"]
    outside = members.where("part <> main").select(*held, own.alias("i"), every.alias("j"), F.lit(True).alias("outside"))
    inside = members.where("doc_id <> least").select(*held, every.alias("i"), own.alias("j"), F.lit(False).alias("outside"))
    return outside.unionByName(inside).groupBy("band", "i", "j").applyInArrow(_compared, "a long, b long")


def groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every document; ``kept`` marks the least id of a component.

    A text that is null or has no words has an empty set and is linked with
    nothing. Rows with equal ids are judged as one document. Rows without an id
    are each kept.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    at = scratch_dir(spark, "near-copies")
    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    sketches = store(rows.mapInArrow(_sketch, "doc_id long, n_shingles long, digest long, bands array<long>, low_bits array<long>"), f"{at}/sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    same = store(filled.select("doc_id", "digest", "n_shingles").join(firsts, ["digest", "n_shingles"]).select("doc_id", "first_id"), f"{at}/same")
    distinct = same.where("doc_id = first_id").select("doc_id").distinct()

    members = filled.select("doc_id", F.explode("bands").alias("band")).join(distinct, "doc_id", "left_semi")
    shared = members.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("band", "least")
    buckets = store(members.join(shared, "band").select("band", "least", "doc_id").distinct(), f"{at}/buckets")
    involved = buckets.select("doc_id").distinct()
    texts = store(rows.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumn("size", F.octet_length("text")), f"{at}/texts")
    low_bits = filled.select("doc_id", "low_bits").dropDuplicates(["doc_id"])

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that the packed bits and then the full sets confirm."""
        sides = [low_bits.select(F.col("doc_id").alias(s), F.col("low_bits").alias(f"{s}_bits")) for s in "ab"]
        alike = fingerprints.likeness(F.col("a_bits"), F.col("b_bits"), MINIMA) >= LEAST_ESTIMATE
        likely = pairs.join(sides[0], "a").join(sides[1], "b").where(alike).select("a", "b")
        full = likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
        return store(full.select("a", "b", "a_text", "b_text").mapInArrow(_confirm, "a long, b long"), f"{at}/{name}")

    near = links(buckets.where("doc_id > least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct(), "near")
    parts = connected_components(near)
    placed = buckets.join(parts.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select("band", "least", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.mode("part", True).alias("main"), F.count(F.lit(1)).alias("n")).where("low < high").select("band", "main", "n")
    apart = placed.join(split, "band").checkpoint()
    # One of the two lies outside the band's main component, so the main one isn't compared with itself.
    # Pairs with the least of their band have met already.
    few = apart.where(F.col("n") <= SMALL_BAND)
    left = few.where("part <> main").select("band", "main", F.col("doc_id").alias("one"), F.col("part").alias("one_part"))
    right = few.where("doc_id <> least").select("band", F.col("doc_id").alias("other"), F.col("part").alias("other_part"))
    meet = left.join(right, "band").where("one_part <> other_part and (other_part = main or one > other)")
    pairs = meet.select(F.greatest("one", "other").alias("a"), F.least("one", "other").alias("b"))
    many = apart.where(F.col("n") > SMALL_BAND)
    sizes = many.join(texts.select("doc_id", "size"), "doc_id").groupBy("band").agg(F.sum("size").alias("n_bytes"))
    large = store(_in_blocks(many.join(sizes, "band").join(texts, "doc_id")), f"{at}/large")
    found = connected_components(near.union(links(pairs.distinct(), "rest")).union(large))

    joined = same.distinct().join(found, F.col("first_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "first_id").alias("part"))
    by_id = joined.groupBy("doc_id").agg(F.min("part").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles").join(by_id, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
