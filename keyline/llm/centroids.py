"""Exact k-means over integer vectors, with bounds that spare most distances.

Every vector remembers its nearest and second-nearest centroid, an upper bound of its distance to the first and a lower
bound of that to all others.  When centroids have moved, the bounds move with them, and a vector whose bounds stay apart
keeps its centroid.  For any other vector both remembered centroids are measured, and the search starts at the closer
one: its neighbours are taken in order of their distance from it, and none beyond the vector's distance to the start plus
that to its second-best so far can matter, a ball that shrinks with every better find.  Bounds are floating-point numbers
with a margin; centroids that they don't rule out are compared by exact integer distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.staging import staged

CLUSTERS, ROUNDS, LENGTH, SCALE, SEED = 40, 5, 64, 256, 2
#: Greatest size of a component for which distances fit 64 bits.
LARGEST = 1 << 27
#: Share by which bounds must stay apart, far above their rounding errors.
MARGIN = 1e-9

STATE = "cluster int, second int, upper double, lower double, distance long"


@dataclass
class Neighbours:
    """The centroids, and for each one all others by distance."""

    centroids: np.ndarray

    def __post_init__(self):
        count = len(self.centroids)
        apart = np.sqrt(np.stack([_squares(self.centroids, row) for row in self.centroids]).astype(float))
        np.fill_diagonal(apart, -1.0)
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        np.fill_diagonal(apart, np.inf)
        self.apart = np.take_along_axis(apart, self.order, 1)
        self.half_gap = self.apart[:, 0] / 2 if count > 1 else np.full(1, np.inf)


def _squares(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to one centroid."""
    between = points - centroid
    return np.einsum("ij,ij->i", between, between)


def assign(points: np.ndarray, near: Neighbours, state: tuple | None, moved: np.ndarray | None) -> tuple:
    """The new state of vectors: nearest and second-nearest centroid, upper and lower bound.

    ``moved`` has how far each centroid went since ``state`` was found.  Of equally near centroids the first counts.
    """
    count, n = len(near.centroids), len(points)
    if state is None:
        cluster, second = np.zeros(n, np.int64), np.full(n, min(1, count - 1))
        upper, lower = np.full(n, np.inf), np.zeros(n)
    else:
        cluster, second, upper, lower = (column.copy() for column in state)
        upper += moved[cluster]
        farthest = int(moved.argmax())
        others = np.where(cluster == farthest, np.delete(moved, farthest).max(initial=0.0), moved[farthest])
        lower = np.maximum(lower - others, 0.0)
    if count == 1:
        return cluster, second, np.sqrt(_squares(points, near.centroids[0]).astype(float)), np.full(n, np.inf)

    def unsure(rows: np.ndarray) -> np.ndarray:
        return rows[upper[rows] * (1 + MARGIN) >= np.maximum(lower[rows], near.half_gap[cluster[rows]]) * (1 - MARGIN)]

    rows = unsure(np.arange(n))
    exact = np.empty(n, np.int64)
    exact[rows] = _to_own(points[rows], near.centroids, cluster[rows])
    upper[rows] = np.sqrt(exact[rows].astype(float))
    rows = unsure(rows)
    other = _to_own(points[rows], near.centroids, second[rows])
    swap = (other < exact[rows]) | ((other == exact[rows]) & (second[rows] < cluster[rows]))
    start = np.where(swap, second[rows], cluster[rows])
    for centre in np.unique(start).tolist():
        mine = start == centre
        at = rows[mine]
        best = np.minimum(exact[at], other[mine])
        next_best = np.maximum(exact[at], other[mine])
        first, runner_up = np.full(len(at), centre), np.where(swap[mine], cluster[at], second[at])
        to_start = np.sqrt(best.astype(float))
        searching = np.arange(len(at))
        for neighbour, apart in zip(near.order[centre].tolist(), near.apart[centre].tolist()):
            ball = to_start[searching] + np.sqrt(next_best[searching].astype(float))
            searching = searching[apart <= ball * (1 + MARGIN)]
            if not len(searching):
                break
            found = _squares(points[at[searching]], near.centroids[neighbour])
            known = runner_up[searching] == neighbour  # measured before
            closer = ((found < best[searching]) | ((found == best[searching]) & (neighbour < first[searching]))) & ~known
            between = ~closer & ~known & (found < next_best[searching])
            won, placed = searching[closer], searching[between]
            next_best[won], runner_up[won] = best[won], first[won]
            best[won], first[won] = found[closer], neighbour
            next_best[placed], runner_up[placed] = found[between], neighbour
        cluster[at], second[at] = first, runner_up
        upper[at], lower[at] = np.sqrt(best.astype(float)), np.sqrt(next_best.astype(float))
    return cluster, second, upper, lower


def _to_own(points: np.ndarray, centroids: np.ndarray, own: np.ndarray) -> np.ndarray:
    between = points - centroids[own]
    return np.einsum("ij,ij->i", between, between)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def _assigned(vectors: DataFrame, centroids: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``vectors`` with their state for ``centroids``, carried on from the one for ``before``."""
    length = centroids.shape[1]
    moved = None if before is None else np.sqrt(((centroids - before) ** 2).sum(1).astype(float))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = Neighbours(centroids)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch["vector"], length)
            state = None if before is None else tuple(
                batch[name].to_numpy() for name in ("cluster", "second", "upper", "lower"))
            cluster, second, upper, lower = assign(points, near, state, moved)
            distance = _to_own(points, centroids, cluster)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(second, pa.int32()),
                 pa.array(upper), pa.array(lower), pa.array(distance, pa.int64())],
                ["vec_id", "vector", "cluster", "second", "upper", "lower", "distance"])

    return vectors.mapInArrow(work, f"vec_id long, vector array<int>, {STATE}")


def integer_vectors(embeddings: DataFrame, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """Vectors with exactly ``length`` components, none null or not finite, as floor(scale * component)."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * scale >= LARGEST))
    # Wrong vectors become null before they are scaled, whatever order Spark filters in.
    whole = F.when((F.size("embedding") == length) & ~wrong, scaled).cast("array<int>")
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")).where("vector IS NOT NULL")


def _new_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of each cluster's mean; a centroid without vectors stays.  One row per cluster is fetched."""
    sums = [F.sum(F.col("vector")[k].cast("long")).alias(f"s{k}") for k in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, size, *total in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [part // size for part in total]
    return moved


def cluster_vectors(vectors: DataFrame, start: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """k-means over ``vectors`` (vec_id, vector): vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    The ``clusters`` vectors with the smallest values of ``start`` are the first centroids, fewer if there are no more.
    Each round assigns all vectors and moves each centroid to the floor of its vectors' mean; then all are assigned once
    more.  Distances are squared.  Each row is a vector of its own, also if ids repeat or are null.  Each round writes the
    vectors with their bounds, so that a lost executor costs one round at most.
    """
    spark = vectors.sparkSession
    vectors = staged(vectors, "integer_vectors")
    first = vectors.withColumn("start", start).orderBy(F.col("start").asc_nulls_last(), "vector").limit(clusters)
    centroids = np.array([row["vector"] for row in first.select("vector").collect()], np.int64)
    columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], columns)
    before, assigned = None, vectors
    for _ in range(rounds):
        assigned = staged(_assigned(assigned, centroids, before), "centroid_round")
        before, centroids = centroids, _new_centroids(assigned, centroids)
    assigned = staged(_assigned(assigned, centroids, before).select("vec_id", "cluster", "distance"), "centroid_clusters")
    inertia = {row["cluster"]: row["inertia"] for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = spark.createDataFrame(
        [(cluster, part, sum(inertia.values()), centroids[cluster].tolist()) for cluster, part in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(totals), "cluster").select(*(part.split()[0] for part in columns.split(", ")))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with distances and a digest of the cluster's centroid."""
    vectors = integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    start = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return cluster_vectors(vectors, start).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
