"""Lloyd's k-means on whole numbers, with a heap of bounds for each cluster.

A vector keeps its centroid as long as it is surely nearer to it than to any
other. When a vector is assigned, the gap between its second nearest and its
nearest centroid goes into its cluster's heap. Each round adds to the cluster's
drift how far its own centroid and the farthest-moving other one went, the most
by which the gap can have shrunk. Gaps are stored with the drift at that time
added, so entries never need to be updated: vectors whose entry is no longer
above the drift are popped from the heap and measured against all centroids, and
the others are not looked at.

Vectors lie in blocks of one row, each with its own heaps and its sums by
cluster. A round reads the blocks, writes them anew to shared storage, and adds
up the sums, so a lost executor costs no more than a part of a round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import vectors
from shoplake.session import scratch_dir

#: Part of a distance that is taken off a gap, more than rounding can add to it.
SLACK = 1e-9
BLOCK = "ids array<long>, points binary, bytes int, cluster binary, gaps array<double>, members array<int>, sizes array<int>, counts array<long>, sums array<long>, distances array<long>"


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row a point."""
    most = max(vectors.largest(points), vectors.largest(centroids))
    if 4 * most * most * max(points.shape[1], 1) >= vectors.EXACT:
        points, centroids = vectors.big(points), vectors.big(centroids)
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(axis=1)


class _Block:
    """Some vectors with their clusters and heaps; ``row`` is what is stored of it."""

    def __init__(self, ids: pa.Array, points: np.ndarray, k: int):
        self.ids, self.points = ids, points
        self.cluster = np.full(len(points), -1, np.int32)
        self.heaps = [[] for _ in range(k)]
        self.counts, self.sums = np.zeros(k, np.int64), np.zeros((k, points.shape[1]), np.int64)

    @classmethod
    def read(cls, row: dict, ids: pa.Array, k: int, width: int) -> _Block:
        block = cls(ids, np.frombuffer(row["points"], f"<i{row['bytes']}").reshape(-1, width).astype(np.float64), k)
        block.cluster = np.frombuffer(row["cluster"], "<i4").copy()
        entries = iter(zip(row["gaps"], row["members"]))
        block.heaps = [[next(entries) for _ in range(size)] for size in row["sizes"]]
        block.counts, block.sums = np.array(row["counts"]), np.array(row["sums"]).reshape(k, width)
        return block

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Take the vectors out of the heaps whose gap the drift has used up."""
        out = []
        for heap, limit in zip(self.heaps, drift):
            while heap and heap[0][0] <= limit:
                out.append(heapq.heappop(heap)[1])
        return np.array(out, np.int64)

    def assign(self, at: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Measure these vectors against all centroids; of equally near ones the first counts."""
        if not len(at):
            return
        far = squared(self.points[at], centroids)
        nearest, roots = far.argmin(axis=1), np.sqrt(far.astype(np.float64))
        own = roots[np.arange(len(at)), nearest]
        roots[np.arange(len(at)), nearest] = np.inf
        second = np.minimum(roots.min(axis=1), 1e300)
        gaps = second - own - SLACK * (second + own) + drift[nearest]
        for i, c, gap in zip(at.tolist(), nearest.tolist(), gaps.tolist()):
            heapq.heappush(self.heaps[c], (gap, i))
        moved = at[self.cluster[at] != nearest]
        old, self.cluster[at] = self.cluster[moved], nearest
        for clusters, sign in ((old, -1), (self.cluster[moved], 1)):
            known = clusters >= 0
            np.add.at(self.counts, clusters[known], sign)
            for c in np.unique(clusters[known]):
                self.sums[c] += sign * self.points[moved[clusters == c]].astype(np.int64).sum(axis=0)

    def row(self, centroids: np.ndarray | None) -> pa.RecordBatch:
        """The block to store; with ``centroids`` also the distance of each vector from its own."""
        most = vectors.largest(self.points)
        size = next(s for s in (2, 4, 8) if s == 8 or most < 1 << 8 * s - 1)
        distances = []
        if centroids is not None:
            apart = vectors.big(self.points - centroids[self.cluster]) if most >= 1 << 22 else (self.points - centroids[self.cluster]).astype(np.int64)
            distances = (apart * apart).sum(axis=1)
        gaps, members = zip(*[e for heap in self.heaps for e in heap])
        held = [gaps, members, [len(h) for h in self.heaps], self.counts, self.sums.ravel(), distances]
        kinds = [pa.float64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, k)) for v, k in zip(held, kinds)]
        ids = pa.ListArray.from_arrays(pa.array([0, len(self.ids)], pa.int32()), self.ids)
        first = [ids, pa.array([self.points.astype(f"<i{size}").tobytes()]), pa.array([size], pa.int32()), pa.array([self.cluster.astype("<i4").tobytes()])]
        return pa.RecordBatch.from_arrays([*first, *lists], [f.split()[0] for f in BLOCK.split(", ")])


def _first_centroids(rows: DataFrame, k: int, seed: int, factor: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hashes; vectors without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    chosen = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return vectors.scaled(pa.array([r.vector for r in chosen], pa.list_(pa.float64())), factor)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cluster(df: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, factor: int = 1024, seed: int = 3,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``k`` centroids.

    Components x count as floor(factor * x). Centroids start as the vectors with
    the smallest SHA-256 of ``<seed>:<id>``. Each round assigns all vectors to the
    nearest centroid, the first of equally near ones, and moves each centroid to
    the mean of its vectors, rounded down; one without vectors stays. Returns
    vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid (array of long).

    Vectors that are null, not ``width`` long, or have a component that is null
    or not finite are left out. Every row counts, also with a null or repeated
    id. With fewer than ``k`` vectors there are as many centroids as vectors.
    Scaled components are exact up to 2**53.
    """
    spark = df.sparkSession
    rows = df.select(df[key].cast("long").alias("id"), df[vector].alias("vector")).where((F.size("vector") == width) & vectors.usable("vector"))
    centroids = _first_centroids(rows, k, seed, factor)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    k, at = len(centroids), scratch_dir(spark, "clusters")

    def begun(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = _Block(batch.column(0), vectors.scaled(batch.column(1), factor), k)
                block.assign(np.arange(batch.num_rows), centroids, drift)
                yield block.row(centroids if last else None)

    def gone_on(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.drop_columns(["ids"]).slice(i, 1).to_pylist()
                block = _Block.read(row, batch.column(0)[i].values, k, width)
                block.assign(block.expired(drift), centroids, drift)
                yield block.row(centroids if last else None)

    drift = np.zeros(k)
    for n in range(rounds + 1):
        source, step = (rows, begun) if n == 0 else (spark.read.parquet(f"{at}/{n - 1}"), gone_on)
        source.mapInArrow(lambda batches, c=centroids, d=drift, f=step: f(batches, c, d, n == rounds), BLOCK).write.parquet(f"{at}/{n}")
        if n:
            _remove(spark, f"{at}/{n - 1}")
        if n == rounds:
            break
        totals = _totals(spark.read.parquet(f"{at}/{n}"), F.concat("counts", "sums"))
        means = centroids.copy()
        for c in range(k):
            if totals[c]:
                means[c] = [s // totals[c] for s in totals[k + c * width : k + (c + 1) * width]]
        went = np.sqrt(((means - centroids) ** 2).sum(axis=1)) * (1 + SLACK)
        others = np.array([np.delete(went, c).max(initial=0) for c in range(k)])
        centroids, drift = means, drift + went + others

    final = spark.read.parquet(f"{at}/{rounds}")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, own, distances in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(np.frombuffer(own.as_py(), "<i4")), distances.values], ["vec_id", "cluster", "distance"])

    found = final.select("ids", "cluster", "distances").mapInArrow(listed, result)
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    of = [F.struct(F.lit(inertia.get(c, 0)).cast("long").alias("cluster_inertia"), F.array(*[F.lit(int(x)).cast("long") for x in centroids[c]]).alias("centroid")) for c in range(k)]
    joined = found.join(F.broadcast(spark.range(1).select(F.posexplode(F.array(*of)).alias("cluster", "own"))), "cluster")
    return joined.select("vec_id", "cluster", "distance", "own.cluster_inertia", F.lit(sum(inertia.values())).cast("long").alias("inertia"), "own.centroid")


def _totals(blocks: DataFrame, numbers: Column) -> list[int]:
    """Sums of the arrays' entries, place by place."""
    entries = blocks.select(F.posexplode(numbers).alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"))
    return [int(r.total) for r in entries.orderBy("at").collect()]
