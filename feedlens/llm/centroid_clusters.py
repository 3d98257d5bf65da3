"""Clustering around centroids, with whole numbers throughout.

Vectors are turned into whole numbers, so every distance, sum and comparison is
exact and a run gives the same clusters on any machine and partitioning.

The nearest centroid is found by a tournament of bisectors. The plane half way
between two centroids is kept as a whole-number normal and threshold; the side a
vector lies on says which of the two is nearer. The winner so far meets each
further centroid once, so k centroids take k - 1 tests. A vector on the plane
stays with the smaller number. Only the winner's distance is computed.

A pass over the vectors sends one sum per cluster and task to the shuffle. The
driver holds the centroids and their sums, never vectors.

Vectors that are null, have another length or hold a null, NaN or infinite
component take no part. Repeated rows each count and each get a result; a null id
is kept. With fewer vectors than clusters each vector starts its own; an empty
table gives an empty result. The job fails if a component is too large for exact
64-bit distances (LARGEST after scaling).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.staging import saved
from feedlens.llm.topk_search import quantised, usable

LARGEST = 2**27


class Bisectors:
    """The planes half way between each two of the centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])  # [i, j] points from i to j
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner

    def distances(self, vectors: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[cluster]) ** 2).sum(axis=1)


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, total, count = Bisectors(centroids), np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors = _rows(batch, width)
            cluster = planes.nearest(vectors)
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0)
            count += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": count, "total": list(total)})

    partial = rows.select("v").mapInArrow(sums, "cluster bigint, n bigint, total array<bigint>")
    whole = (
        partial.select("cluster", "n", F.posexplode("total").alias("at", "part"))
        .groupBy("cluster", "at")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(28,0)")).alias("total"))
    )
    moved = centroids.copy()
    for r in whole.filter("n > 0").collect():  # one row per centroid and component
        moved[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return moved


def _assigned(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            vectors = _rows(batch, centroids.shape[1])
            cluster = planes.nearest(vectors)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(planes.distances(vectors, cluster))],
                ["vec_id", "cluster", "distance"],
            )

    return rows.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def _within_range(v: Column) -> Column:
    fits = F.forall(v, lambda x: F.abs(x) <= F.lit(LARGEST))
    return F.when(fits, v).otherwise(F.raise_error(F.lit("A vector component is too large for exact distances")))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64) -> DataFrame:
    """The cluster of every vector (vec_id, embedding) of `width` components.

    Components become floor(scale * x). The `k` vectors whose ids have the
    smallest checksums are the first centroids. Each round assigns all vectors and
    moves the centroids; a last assignment gives the result: vec_id, cluster,
    distance (squared), cluster_inertia, inertia, centroid_sha256."""
    kept = vectors.filter((F.size("embedding") == width) & usable(F.col("embedding")))
    rows = saved(
        kept.select(
            F.col("vec_id").cast("bigint").alias("vec_id"), _within_range(quantised(F.col("embedding"), scale)).alias("v")
        ),
        "whole-number-vectors",
    )
    checksum = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = rows.orderBy(checksum.asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([r["v"] for r in starts], np.int64).reshape(-1, width)
    for _ in range(rounds if len(starts) else 0):
        centroids = _moved(rows, centroids)
    assigned = saved(_assigned(rows, centroids), "assigned-vectors")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = [
        F.struct(
            F.lit(inertia.get(i, 0)).cast("bigint").alias("inertia"),
            F.lit(hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()).alias("digest"),
        )
        for i, centroid in enumerate(centroids.tolist() or [[]])
    ]
    own = F.get(F.array(*facts), F.col("cluster"))
    return assigned.select(
        "vec_id", "cluster", "distance",
        own["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        own["digest"].alias("centroid_sha256"),
    )
