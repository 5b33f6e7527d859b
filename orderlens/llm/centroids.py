"""Clustering of vectors around centroids, each vector's nearest one found by a threshold algorithm.

Every dimension has a list of the centroids, sorted by their value there. From a vector's own value
the lists are walked outward, one step at a time in all dimensions. A centroid met for the first time
has its exact distance taken. The gaps to the next centroid of every list bound the distance of all
centroids not met yet: once their squares add up to more than the best distance, the walk ends.
Distances are whole numbers and the walk goes on while they are equal, so ties are found as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.common import without
from orderlens.llm.vectors import matrix, scaled
from orderlens.session import materialize

# Vectors that walk together; their arrays stay in the processor's cache.
STEP = 1_000


class SortedCentroids:
    """The centroids' sorted list of every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        end = np.full((1, centroids.shape[1]), np.inf)
        self.values = np.concatenate([-end, np.take_along_axis(centroids, self.order, 0), end])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
        steps = [self._walk(vectors[start : start + STEP]) for start in range(0, len(vectors), STEP)]
        return tuple(np.concatenate(part) for part in zip(*steps)) if steps else (np.empty(0, np.int64),) * 2

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dimension, unseen = np.arange(vectors.shape[1]), np.iinfo(np.int64).max
        distances = np.full((len(vectors), len(self.centroids)), unseen)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in dimension], 1)
        below, walking = above - 1, np.arange(len(vectors))
        down, up = vectors - self.values[below, dimension], self.values[above, dimension] - vectors
        while len(walking):
            at = vectors[walking]
            lower = down <= up
            met = self.order[np.where(lower, below, above) - 1, dimension]
            new = np.zeros((len(walking), len(self.centroids)), bool)
            new[np.arange(len(walking))[:, None], met] = True
            row, centroid = np.nonzero(new & (distances[walking] == unseen))
            difference = at[row] - self.centroids[centroid]
            distances[walking[row], centroid] = np.einsum("ij,ij->i", difference, difference)
            below, above = below - lower, above + ~lower
            down, up = at - self.values[below, dimension], self.values[above, dimension] - at
            frontier = np.minimum(down, up)
            # A list that has come to its end has shown all centroids: its gap is infinite.
            on = np.einsum("ij,ij->i", frontier, frontier) <= distances[walking].min(axis=1)
            walking, below, above, down, up = walking[on], below[on], above[on], down[on], up[on]
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(vectors)), best]


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of their vectors' mean, or unchanged without any.

    Each task adds up its own vectors, so one row per centroid and task is shuffled."""
    lists = SortedCentroids(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            values = matrix(batch.column(0))
            cluster, _ = lists.nearest(values)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            n += np.bincount(cluster, minlength=len(n))
            if len(found):
                sums[found] += np.add.reduceat(values[order], starts, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(n)), pa.int32()), pa.array(n), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    out = centroids.copy()
    for row in totals.where("n > 0").collect():  # one number per centroid and dimension
        out[row.cluster, row.pos] = row.total // row.n
    return out


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster`` and ``distance`` (squared) of the nearest centroid; they replace columns of these names."""
    lists, kept = SortedCentroids(centroids), without(vectors, ["cluster", "distance"])
    schema = T.StructType([*kept.schema.fields, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    place = kept.columns.index("vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = lists.nearest(matrix(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=schema.names)

    return kept.mapInArrow(run, schema)


def cluster(vectors: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Move the ``first`` centroids (a row each) for some rounds; returns ``assign``'s rows and the last centroids.

    ``vectors`` has a column ``vector`` of whole numbers, all as long as the centroids, none null;
    squared distances must stay below 2**53. Repeated rows count as often as they occur. An empty
    table leaves the centroids as they are. The same rows give the same result in any order."""
    centroids = first
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return assign(vectors, centroids), centroids


def embedding_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Cluster the embeddings of one length, and measure how tight each cluster and the whole are.

    The first centroids are the vectors whose id, with the seed, has the smallest hashes."""
    embeddings = scaled(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), scale)
    vectors = materialize(embeddings.where(F.size("vector") == dimensions), "vectors")
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters).collect()
    columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not drawn:
        return spark.createDataFrame([], columns)
    assigned, centroids = cluster(vectors, np.array([r.vector for r in drawn], np.int64), rounds)
    assigned = materialize(assigned.drop("vector"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
