"""Grouping of embeddings around centroids, with Orchard's search for the nearest one.

Every centroid has a list of all centroids, nearest first.  The search reads the
list of the closest centroid found so far, moves to the list of a closer one as
soon as it meets it, and skips centroids it has measured before.  It stops where
the list gets strictly further than twice the current distance: nothing beyond
can be closer, and ties are still seen.

Components become whole numbers first, so distances, means and ties are exact
and do not depend on the order of rows.  A round reads the vectors once and
returns one row of sums for each centroid and task; the centroids, a number
fixed by the caller, are all that the driver holds.

Defined results: vectors of another length, with a NULL, NaN or infinite
component, or with one of ``LARGEST`` or more in size, are no usable vectors and
get a NULL cluster; so does a NULL vector.  Of equally near centroids the one
with the smaller number wins.  Repeated vectors count as often as they occur.
An empty table has no centroids and no clusters.  Columns called ``cluster`` or
``distance`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 64
SCALE = 256
#: Squared distances of components below this size fit into 64 bits.
LARGEST = 2.0**19
CLUSTERS = 40
ROUNDS = 5
SEED = 2


def usable(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components of a sensible size."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, lambda x: F.abs(x) < LARGEST), F.lit(False))


def whole_numbers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Usable vectors as rows of whole numbers, ``floor(SCALE * x)``."""
    components = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * components).astype(np.int64).reshape(-1, dimensions)


def first_centroids(rows: DataFrame, key: str, vector: str, count: int = CLUSTERS, seed: int = SEED, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The usable vectors whose keys have the smallest digests, a random choice that any run repeats."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    chosen = rows.where(usable(vector, dimensions)).select(digest.alias("digest"), F.col(vector).alias("vector"))
    chosen = chosen.where("digest IS NOT NULL").orderBy("digest", "vector").limit(count).collect()
    return whole_numbers(pa.array([r.vector for r in chosen], pa.list_(pa.float64())), dimensions)


class NearestCentroid:
    """The centroids and, for each, all centroids in order of their distance from it."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        gaps = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance from it, for all points in step."""
        count = len(self.centroids)
        nearest = np.zeros(len(points), np.int64)
        distance = ((points - self.centroids[0]) ** 2).sum(axis=1)
        reading, place = nearest.copy(), nearest.copy()
        visited = np.zeros((len(points), count), bool)
        visited[:, 0] = True
        searching = np.arange(len(points))
        while len(searching):
            searching = searching[place[searching] < count]
            # Distances are squared, so twice the distance is four times as much.
            near = self.gaps[reading[searching], place[searching]] <= 4 * distance[searching]
            searching = searching[near]
            candidate = self.lists[reading[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, candidate]
            point, candidate = searching[new], candidate[new]
            visited[point, candidate] = True
            found = ((points[point] - self.centroids[candidate]) ** 2).sum(axis=1)
            closer = found < distance[point]
            better = closer | ((found == distance[point]) & (candidate < nearest[point]))
            nearest[point[better]], distance[point[better]] = candidate[better], found[better]
            reading[point[closer]], place[point[closer]] = candidate[closer], 0
        return nearest, distance


def cluster_totals(rows: DataFrame, vector: str, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Of each non-empty cluster: number of vectors, sum of distances and sums of components."""
    dimensions = centroids.shape[1]
    finder = NearestCentroid(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, inertia = (np.zeros(len(centroids), np.int64) for _ in range(2))
        totals = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points = whole_numbers(batch.column(0), dimensions)
            cluster, distance = finder.search(points)
            np.add.at(members, cluster, 1)
            np.add.at(inertia, cluster, distance)
            np.add.at(totals, cluster, points)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "members": members[used], "inertia": inertia[used], "totals": list(totals[used])})

    partial = rows.where(usable(vector, dimensions)).select(vector).mapInArrow(sums, "cluster int, members long, inertia long, totals array<long>")
    totals = F.array(*(F.sum(F.col("totals")[i]) for i in range(dimensions)))
    found = partial.groupBy("cluster").agg(F.sum("members").alias("members"), F.sum("inertia").alias("inertia"), totals.alias("totals"))
    return {r.cluster: (r.members, r.inertia, r.totals) for r in found.collect()}


def refine(rows: DataFrame, vector: str, centroids: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move each centroid to the mean of its vectors, rounded down, ``rounds`` times; empty ones stay."""
    for _ in range(rounds if len(centroids) else 0):
        centroids = centroids.copy()
        for cluster, (members, _, totals) in cluster_totals(rows, vector, centroids).items():
            centroids[cluster] = [total // members for total in totals]
    return centroids


def assign(rows: DataFrame, vector: str, centroids: np.ndarray, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``cluster`` and the squared ``distance`` from its centroid to each row."""
    if not len(centroids):
        return rows.drop("cluster", "distance").withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("long")})
    finder = NearestCentroid(centroids)

    @F.arrow_udf("struct<cluster int, distance long>")
    def nearest(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        cluster, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
        cluster[known], distance[known] = finder.search(whole_numbers(vectors.drop_null(), dimensions))
        return pa.StructArray.from_arrays([pa.array(cluster, mask=~known), pa.array(distance, mask=~known)], ["cluster", "distance"])

    found = nearest(F.when(usable(vector, dimensions), F.col(vector)))
    others = [c for c in rows.columns if c.lower() not in ("cluster", "distance")]
    return rows.withColumn("_nearest", found).select(*others, "_nearest.*")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every usable embedding, with the spread of its cluster and a digest of its centroid."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    centroids = refine(vectors, "embedding", first_centroids(vectors, "vec_id", "embedding"))
    totals = cluster_totals(vectors, "embedding", centroids) if len(centroids) else {}
    inertia = sum(spread for _, spread, _ in totals.values())
    summary = [(cluster, spread, inertia, ",".join(map(str, centroids[cluster].tolist()))) for cluster, (_, spread, _) in totals.items()]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid string")
    placed = assign(vectors, "embedding", centroids).join(F.broadcast(summary), "cluster")
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
