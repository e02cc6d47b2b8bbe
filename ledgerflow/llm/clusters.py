"""Exact k-means on integer vectors with bounds that spare most distances.

Each vector remembers its centroid, the second nearest one, an upper bound on its distance
to the first and a lower bound on that to all others. Where the bounds settle that nothing
changed, no distance is computed. Otherwise the search starts at the closer of the two
remembered centroids and walks along its neighbours, nearest first. A centroid can only beat
the second best one found so far if it lies within the sum of both distances, so this ball
shrinks while the search goes on. The distances of those that remain are compared as integers.

Vectors and bounds are a Spark table, written once a round; only centroids and their sums,
whose size doesn't depend on the number of vectors, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import fix, read_corpus
from ledgerflow.llm.vectors import integer_vectors, joined, matrix

#: Relative room for rounding in bounds; what they can't settle is decided by integers.
SLACK = 1e-6
STATE = "key {key}, vector array<int>, cluster int, second int, upper double, lower double"


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the centroid beside it."""
    away = vectors - centroids
    return np.einsum("ij,ij->i", away, away)


class Neighbours:
    """Centroids with, for each, all others sorted by their distance to it."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        away = centroids[:, None, :] - centroids[None, :, :]
        self.between = np.sqrt((away * away).sum(axis=2).astype(np.float64))
        order = np.argsort(self.between, axis=1, kind="stable")
        others = order != np.arange(len(centroids))[:, None]
        self.order = order[others].reshape(len(centroids), -1)
        self.half = np.take_along_axis(self.between, self.order[:, :1], axis=1)[:, 0] / 2 if len(centroids) > 1 else np.full(1, np.inf)

    def assign(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring each vector's centroids and bounds up to date, in place; of equally near centroids the smallest number wins."""

        def open_(at: np.ndarray) -> np.ndarray:
            return at[upper[at] * (1 + SLACK) + SLACK >= np.maximum(lower[at], self.half[first[at]])]

        at = open_(np.arange(len(vectors)))
        near = squared(vectors[at], self.centroids[first[at]])
        upper[at] = np.sqrt(near)
        still = np.isin(at, open_(at), assume_unique=True)
        at, near = at[still], near[still]
        if not len(at) or len(self.centroids) == 1:
            return
        one, two = first[at], second[at]
        far = squared(vectors[at], self.centroids[two])
        swap = (far < near) | (far == near) & (two < one)
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        start, reach = one.copy(), np.sqrt(near)
        known = np.stack([one, two])
        live = np.arange(len(at))
        for rank in range(self.order.shape[1]):
            other = self.order[start[live], rank]
            inside = self.between[start[live], other] <= (reach[live] + np.sqrt(far[live])) * (1 + SLACK) + SLACK
            live, other = live[inside], other[inside]
            if not len(live):
                break
            new = (other != known[0, live]) & (other != known[1, live])
            now, other = live[new], other[new]
            distance = squared(vectors[at[now]], self.centroids[other])
            wins = (distance < near[now]) | (distance == near[now]) & (other < one[now])
            next_ = ~wins & (distance < far[now])
            beaten = now[wins]
            two[beaten], far[beaten] = one[beaten], near[beaten]
            one[beaten], near[beaten] = other[wins], distance[wins]
            two[now[next_]], far[now[next_]] = other[next_], distance[next_]
        first[at], second[at] = one, two
        upper[at], lower[at] = np.sqrt(near), np.sqrt(far)


def _assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The table after each vector found its nearest centroid; ``moved`` is how far each centroid went since."""
    count, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Neighbours(centroids)
        others = [np.delete(moved, k).max(initial=0.0) for k in range(count)] if moved is not None else []
        others = np.array(others)  # how far any centroid but each one went
        for batch in batches:
            first, second, upper, lower = (np.array(batch.column(k).to_numpy(zero_copy_only=False)) for k in range(2, 6))
            if moved is not None:
                upper += moved[first]
                lower -= others[first]
            search.assign(matrix(batch.column(1), dims), first, second, upper, lower)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (first, second, upper, lower))],
                                             names=batch.schema.names)

    return state.mapInArrow(run, STATE.format(key=state.schema["key"].dataType.simpleString()))


def _sums(state: DataFrame, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Component sums and number of each cluster's vectors, added up in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((shape[0], shape[1] + 1), np.int64)
        for batch in batches:
            cluster = batch.column(0).to_numpy()
            np.add.at(sums[:, 1:], cluster, matrix(batch.column(1), shape[1]))
            sums[:, 0] += np.bincount(cluster, minlength=shape[0])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    rows = state.select("cluster", "vector").mapInArrow(run, "place long, total long")
    table, sums = rows.groupBy("place").agg(F.sum("total").alias("total")).toPandas(), np.zeros((shape[0], shape[1] + 1), np.int64)
    sums.ravel()[table["place"].to_numpy()] = table["total"].to_numpy()
    return sums[:, 1:], sums[:, 0]


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", dims: int = 64, clusters: int = 40,
                    rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``(key, cluster, distance)`` for each usable vector, and the final centroids.

    The first centroids are the vectors whose ``seed:key`` has the smallest SHA-256 in
    hexadecimal; with fewer vectors than ``clusters`` there are fewer. Each round assigns all
    vectors and moves each centroid that has some to the floor of their mean; at the end
    vectors are assigned once more. ``distance`` is squared. Which vectors are usable says
    ``integer_vectors``; without any the result is empty. Rows that repeat a key count
    each for themselves, a null key hashes as an empty one. Other columns are not read.
    """
    named = integer_vectors(rows, key, vector, dims)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    start = [r.vector for r in named.orderBy(drawn, "vector").limit(clusters).select("vector").collect()]
    centroids = np.array(start, np.int64).reshape(-1, dims)
    if not start:
        return named.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    state = named.select("key", "vector", F.lit(0).alias("cluster"), F.lit(min(1, len(start) - 1)).alias("second"),
                         F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    moved = None
    for _ in range(rounds):
        state = fix(_assigned(state, centroids, moved), "clusters")
        sums, sizes = _sums(state, centroids.shape)
        after = np.where(sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids)
        moved, centroids = np.sqrt(squared(after, centroids).astype(np.float64)), after
    state = _assigned(state, centroids, moved)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = squared(matrix(batch.column(2), dims), centroids[batch.column(1).to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distance)], ["key", "cluster", "distance"])

    kind = state.schema["key"].dataType.simpleString()
    found = state.select("key", "cluster", "vector").mapInArrow(measure, f"key {kind}, cluster int, distance long")
    return found.withColumnRenamed("key", key), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster, with the inertia of the cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(read_corpus(spark, root, "embeddings"))
    found = fix(found, "clusters")
    digests = [(k, hashlib.sha256(joined(c).encode()).hexdigest()) for k, c in enumerate(centroids)]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    total = found.agg(F.sum("distance")).first()[0]
    return found.join(F.broadcast(inertia), "cluster").select(  # one row for each of a fixed number of centroids
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
