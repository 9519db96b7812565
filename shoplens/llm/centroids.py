"""Clusters of vectors around moving centroids, in whole numbers and therefore alike on every run.

For every pair of centroids the plane midway between them is worked out beforehand: a
normal and a threshold, both whole.  On which side a vector lies decides which of the
two is nearer, so a knock-out of one sign test after the other leaves the nearest
centroid; a vector on the plane keeps the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

#: A vector's numbers are multiplied by this and rounded down.
SCALE = 256
#: Size from which a scaled number would take distances out of the range of 64 bits.
LARGEST = 1 << 27
#: Vectors compared in one step.
STEP_ROWS = 4096


class Bisectors:
    """The planes midway between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, for every vector."""
        winner = np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), STEP_ROWS):
            some, best = vectors[at:at + STEP_ROWS], winner[at:at + STEP_ROWS]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", some, self.normals[best, rival])
                best[side > self.thresholds[best, rival]] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64)


def _batches(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        yield batch.column(0), whole_numbers(batch.column(1).flatten().to_numpy().reshape(-1, dimensions))


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids in the middle of the vectors nearest to each, rounded down; those without any stay."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        sums, sizes = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, rows in _batches(batches, dimensions):
            cluster, _ = planes.nearest(rows)
            np.add.at(sums, cluster, rows)
            sizes += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sizes[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "size", "sums"])
    parts = vectors.mapInArrow(add_up, "cluster long, size long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(
        *(F.sum(F.get("sums", F.lit(i))) for i in range(dimensions))).alias("sums"))
    moved = centroids.copy()
    for row in total.collect():  # one row for each cluster
        moved[row.cluster] = np.array(row.sums, np.int64) // row["size"]
    return moved


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = 40,
                    rounds: int = 5, dimensions: int = 64, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Members (vec_id, cluster, distance) and clusters (cluster, size, inertia, centroid).

    Only vectors of ``dimensions`` finite numbers are clustered; others, and those with
    a number of ``LARGEST / SCALE`` or more in size, are left out.  Numbers are scaled
    and rounded down to whole ones, in which distances (squared) and centroids are
    given.  The first centroids are the vectors whose ids have the smallest hashes under
    ``seed``; fewer vectors make fewer clusters, no vectors none.  Rows repeated with one
    id, or without an id, are vectors of their own.  A cluster's inertia is the sum of
    its members' distances.
    """
    within = lambda x: F.coalesce(F.abs(x) * SCALE < LARGEST, F.lit(False))
    rows = vectors.filter((F.size(vector) == dimensions) & F.forall(vector, within)).select(
        F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = whole_numbers(np.array([r.vector for r in first], np.float64).reshape(-1, dimensions))
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for ids, some in _batches(batches, dimensions):
            cluster, distance = planes.nearest(some)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
    members = stored(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "cluster-members")
    sums = {r.cluster: r for r in members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()}
    table = [(i, sums[i].n if i in sums else 0, sums[i].inertia if i in sums else 0, c) for i, c in enumerate(centroids.tolist())]
    return members, vectors.sparkSession.createDataFrame(table, "cluster int, size long, inertia long, centroid array<long>")
