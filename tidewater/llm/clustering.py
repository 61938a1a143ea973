"""Cluster vectors around centroids, each vector finding its nearest one exactly.

Centroids are sorted by the mean of their components. A vector starts at its
own mean and scans outward: two vectors are at least as far apart as their
means and their deviations from them say, so most centroids are rejected by two
numbers, and all once the means alone are too far apart. The rest are compared
component by component in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_topk import quantised
from tidewater.llm.tables import saved
from tidewater.sources.tables import Tables

CLUSTERS = 8
ROUNDS = 10
LEVELS = 1024
DIMENSIONS = 64
SEED = 3
# Beyond this a squared distance may not fit 64 bits.
MOST = 1 << 24


def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each vector's components, and its distance from the vector that has them all equal."""
    size, sums = vectors.shape[1], vectors.sum(1)
    return sums / size, np.sqrt((size * (vectors * vectors).sum(1) - sums * sums) / size)


class CentroidIndex:
    """Integer centroids, numbered from 0, sorted by their mean."""

    def __init__(self, centroids: np.ndarray):
        means, deviations = _moments(centroids)
        self.number = np.argsort(means, kind="stable")
        self.centroids, self.means, self.deviations = (
            centroids[self.number], means[self.number], deviations[self.number])
        self.compared = 0  # distances computed in full so far

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (the smaller number on ties) and squared distance."""
        if np.abs(vectors).max(initial=0) >= MOST:
            raise OverflowError(f"a quantised component is {MOST} or more")
        k, size = self.centroids.shape
        means, deviations = _moments(vectors)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        owner = np.full(len(vectors), k)
        right = np.searchsorted(self.means, means)
        left, rows = right - 1, np.arange(len(vectors))
        padded = np.concatenate([self.means, [np.inf, -np.inf]])
        while True:
            below, above = means[rows] - padded[left[rows]], padded[right[rows]] - means[rows]
            gap = np.minimum(below, above)
            # Half a unit and a tiny share cover rounding; distances are whole numbers.
            within = lambda bound, of: bound * (1 - 1e-9) - 0.5 <= best[of]
            open_ = np.isfinite(gap) & within(size * gap * gap, rows)
            rows, gap, lower = rows[open_], gap[open_], (below <= above)[open_]
            if not len(rows):
                return owner, best
            at = np.where(lower, left[rows], right[rows])
            left[rows] -= lower
            right[rows] += ~lower
            near = within(size * gap * gap + (deviations[rows] - self.deviations[at]) ** 2, rows)
            tried, at = rows[near], at[near]
            apart = vectors[tried] - self.centroids[at]
            distance = (apart * apart).sum(1)
            self.compared += len(tried)
            better = (distance < best[tried]) | ((distance == best[tried]) & (self.number[at] < owner[tried]))
            best[tried[better]], owner[tried[better]] = distance[better], self.number[at[better]]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 under ``seed``, in that order."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(chance, "values").select("values").limit(clusters).collect()
    return np.array([r["values"] for r in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of their vectors' mean, in exact integers.

    Every task adds up its own vectors, so what is shuffled depends on the
    number of centroids alone. A centroid without vectors stays.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CentroidIndex(centroids)
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            own = _matrix(batch)
            cluster, _ = index.nearest(own)
            np.add.at(sums, cluster, np.column_stack([own, np.ones(len(own), np.int64)]))
        cluster, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel())],
                                         ["cluster", "place", "total"])
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in vectors.select("values").mapInArrow(totals, "cluster long, place long, total long").groupBy(
            "cluster", "place").agg(F.sum("total").alias("total")).collect():
        sums[row.cluster, row.place] = row.total
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def clustered(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, its nearest ``cluster`` and the squared ``distance`` to it."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CentroidIndex(centroids)
        for batch in batches:
            cluster, distance = index.nearest(_matrix(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])
    return vectors.select("vec_id", "values").mapInArrow(label, "vec_id long, cluster int, distance long")


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, levels: int = LEVELS,
                    dimensions: int = DIMENSIONS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster after ``rounds`` rounds, and the centroids.

    Components become floor(``levels`` * x). Vectors without an id, of another
    length than ``dimensions``, or with a NULL or non-finite component are left
    out. Repeated rows count and are returned each time. With fewer vectors than
    ``clusters`` there are fewer centroids; an empty table gives an empty result.
    """
    vectors = saved(quantised(embeddings, levels).where(F.size("values") == dimensions), "cluster-vectors")
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(vectors, centroids)
        if (before == centroids).all():
            break  # further rounds would change nothing
    return clustered(vectors, centroids), centroids


def run_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster, with the inertia and a digest of the cluster's centroid."""
    found, centroids = cluster_vectors(Tables(spark, tables_dir).embeddings)
    found = saved(found, "clustered")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(cluster, own, sum(inertia.values()), digests[cluster]) for cluster, own in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
