"""Grouping embedding vectors around centroids, in exact whole-number arithmetic.

For two centroids a and b, the points equally far from both form a plane, and

    2 (b - a) . x  >  |b|^2 - |a|^2

says that x lies on b's side.  The normals 2 (b - a) and the thresholds of all
pairs are computed once per round.  Each vector then finds its centroid in a
tournament: the best one so far meets every later one, a single linear test
decides, and a result of zero favours the smaller number.  Only the winner's
distance is ever computed.  Rounds return one sum per centroid and dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import stage
from .vectors import matrix, summed, whole_numbers

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
# Scaled components count up to this size, so that sums of squares stay exact.
LIMIT = 1 << 24


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each point, the smaller one where two are equally near."""
        best = np.zeros(len(points), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        gap = points - self.centroids[numbers]
        return np.einsum("ij,ij->i", gap, gap)

    def sums(self, points: np.ndarray) -> np.ndarray:
        """For each centroid the number of its points and their sum in every dimension."""
        numbers = self.nearest(points)
        found = np.zeros((len(self.centroids), points.shape[1] + 1), dtype=np.int64)
        for number in range(len(self.centroids)):
            own = points[numbers == number]
            found[number] = [len(own), *own.sum(axis=0)]
        return found


def cluster(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = 1,
) -> DataFrame:
    """``vec_id, cluster, distance, centroid, cluster_inertia, inertia`` of every usable vector.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are not read.
    Vectors that are null, have another number of components than ``dimensions``,
    or hold a null or non-finite one are left out.  Each component c becomes
    floor(64 c).  Clusters start as the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; rows without vec_id come last in that order, and rows
    with equal vec_id follow their components.  Fewer usable vectors than
    ``clusters`` give fewer clusters, and none give no rows.  Every round moves
    each centroid to the floor of its vectors' mean; centroids without vectors
    stay.  Repeated rows count each for itself.  ``distance`` is squared; the
    inertias are its sums over the cluster and over all vectors, null where a sum
    exceeds 64 bits.
    """
    spark = vectors.sparkSession
    points = vectors.select("vec_id", whole_numbers("embedding", SCALE, LIMIT).alias("x"))
    points = stage(points.where(F.size("x") == dimensions), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([p.x for p in first], dtype=np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if first else 0):
        sums = summed(points.select("x"), Bisectors(centroids).sums, "long").reshape(len(first), -1)
        counts = sums[:, :1]
        centroids = np.where(counts > 0, sums[:, 1:] // np.maximum(counts, 1), centroids)
    final = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            numbers = final.nearest(x)
            found = [batch.column("vec_id"), pa.array(numbers, pa.int32()), pa.array(final.distances(x, numbers))]
            yield pa.RecordBatch.from_arrays(found, ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    assigned = stage(points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "assigned")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.try_sum("distance")).first()[0]
    about = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    # One row for each cluster.
    about = F.broadcast(about.join(inertia, "cluster"))
    return assigned.join(about, "cluster").select(
        "vec_id", "cluster", "distance", "centroid", "cluster_inertia", F.lit(total).cast("long").alias("inertia")
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding vector, with a SHA-256 of its centroid's components."""
    found = cluster(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
