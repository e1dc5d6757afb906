"""K-means clusters of vectors in whole numbers, with Orchard's search for the nearest centroid.

Every centroid lists the others by their distance from it. A vector walks along the
list of its nearest centroid so far and changes lists whenever it finds a closer one;
it stops at a centroid more than twice as far from the list's owner as the vector is,
since none from there on can be closer. All sums are whole numbers, so the clusters
don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.sizing import materialize

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
WIDTH = 64


class Centroids:
    """Numbered centroids with each one's neighbours by distance."""

    def __init__(self, points: list[list[int]]):
        self.points = np.array(points, np.int64)
        self.apart = ((self.points[:, None] - self.points) ** 2).sum(axis=2)
        self.neighbours = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (ties: the smaller number) and its squared distance from it."""
        count = len(self.points)
        best, place = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.points[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(vectors), count), bool)
        visited[:, 0] = True
        rows = np.arange(len(vectors))
        while len(rows):
            owner = best[rows]
            other = self.neighbours[owner, place[rows]]
            # Twice the distance, squared. A centroid exactly that far away can still tie.
            near = self.apart[owner, other] <= 4 * distance[rows]
            rows, other = rows[near], other[near]
            place[rows] += 1
            new = ~visited[rows, other]
            asked, other = rows[new], other[new]
            visited[asked, other] = True
            far = ((vectors[asked] - self.points[other]) ** 2).sum(axis=1)
            closer = (far < distance[asked]) | ((far == distance[asked]) & (other < best[asked]))
            jumping = asked[closer]
            best[jumping], distance[jumping], place[jumping] = other[closer], far[closer], 0
            rows = rows[place[rows] < count]
        return best, distance


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    width = len(centroids[0])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        sums = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            points = _matrix(batch, width)
            cluster, _ = search.nearest(points)
            np.add.at(sums, cluster, np.hstack([points, np.ones((len(points), 1), np.int64)]))
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(np.arange(len(sums)), width + 1), "part": np.tile(np.arange(width + 1), len(sums)),
            "total": sums.ravel()})

    # One row per centroid and component, however many vectors there are.
    found = vectors.select("vector").mapInArrow(totals, "cluster bigint, part bigint, total bigint") \
        .groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect()
    sums = {(row.cluster, row.part): row.total for row in found}
    return [[sums[number, part] // sums[number, width] for part in range(width)] if sums.get((number, width)) else old
            for number, old in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every row of ``vectors`` with a vector.

    ``vectors`` (vec_id, vector) holds whole numbers up to 2**26 in size, equally
    many per row. The first centroids are the vectors whose hashed ``seed:vec_id`` is
    least (fewer than ``clusters`` if there are fewer rows with an id). ``distance`` is
    squared; ``inertia`` adds it up over all vectors, ``cluster_inertia`` over those of
    the cluster. Rows without a vector take no part; those without an id can't be a
    first centroid. Repeated rows count each time; without rows the result is empty.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("vec_id", "vector").filter("vector is not null"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [row.vector for row in vectors.filter("vec_id is not null").orderBy(drawn, "vector").limit(clusters).collect()]
    if not centroids:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, "
                                         "inertia bigint, centroid array<bigint>")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            cluster, distance = search.nearest(_matrix(batch, len(centroids[0])))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"))
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    about = spark.createDataFrame([(number, inertia.get(number, 0), sum(inertia.values()), point)
                                   for number, point in enumerate(centroids)],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(about), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def whole_vectors(embeddings: DataFrame, scale: int = SCALE, width: int = WIDTH) -> DataFrame:
    """(vec_id, vector): the embeddings of ``width`` finite components, times ``scale`` and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter((F.size("embedding") == width) & finite) \
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, with a digest of each one's centroid."""
    found = cluster_vectors(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)) \
        .drop("centroid")
