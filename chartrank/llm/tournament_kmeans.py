"""Clusters of vectors around centroids, with a tournament between centroids for each vector.

Which of two centroids is nearer is a matter of the side of their bisector on
which a vector lies. The bisector's normal and threshold are worked out once for
each pair, in whole numbers. A vector then meets the centroids one by one: each
test is one inner product, and its sign says which centroid goes on. Only the
distance to the winner is worked out in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.llm.vectors import scaled, usable
from chartrank.operators.common import materialize
from chartrank.sources.tables import read_table

#: Vectors that meet the centroids at once.
_ROWS = 4096


class Tournament:
    """Finds the nearest of some centroids for whole-number vectors; of equally near ones, the first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        square = (centroids * centroids).sum(axis=1)
        self.normal = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.threshold = square[None, :] - square[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance to it) for each vector."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for at in range(0, len(vectors), _ROWS):
            some, best = vectors[at:at + _ROWS], winner[at:at + _ROWS]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("nd,nd->n", some, self.normal[best, rival]) - self.threshold[best, rival]
                best[side > 0] = rival
        away = vectors - self.centroids[winner]
        return winner, np.einsum("nd,nd->n", away, away)


def _first_centroids(vectors: DataFrame, k: int, seed: int, scale: int, size: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes, in the order of the hashes."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(key.asc_nulls_last(), "embedding").limit(k).select("embedding").toArrow()
    return scaled(chosen["embedding"].combine_chunks(), scale, size) if len(chosen) else np.zeros((0, size), np.int64)


def cluster(vectors: DataFrame, k: int = 16, size: int = 64, scale: int = 64, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance) of each vector, the centroids) after some rounds of k-means.

    Only vectors of exactly ``size`` usable components take part, as
    floor(scale * component). Each round sends one row of sums for each task and
    centroid through the shuffle; the driver gets k rows. A centroid becomes the
    exact floor of its vectors' mean, and stays where it is without vectors.
    Repeated rows count as often as they stand. Fewer than k vectors make fewer
    centroids; without any, there are no rows.
    """
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & usable(F.col("embedding"), scale))
    centroids = _first_centroids(kept, k, seed, scale, size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = scaled(batch["embedding"], scale, size)
            winner, _ = tournament.nearest(rows)
            np.add.at(total, winner, rows)
            count += np.bincount(winner, minlength=len(count))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(count)), "n": count, "total": pa.array(list(total), pa.list_(pa.int64()))})

    for _ in range(rounds if len(centroids) else 0):
        partial = kept.select("embedding").mapInArrow(sums, "cluster long, n long, total array<long>")
        moved = centroids.copy()
        for number, n, *total in partial.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(size)]).where("sum(n) > 0").collect():
            moved[number] = [x // n for x in total]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            winner, distance = tournament.nearest(scaled(batch["embedding"], scale, size))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(winner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark, data_dir: str) -> DataFrame:
    """The cluster of each vector, with how tight it and the whole clustering are and a digest of its centroid."""
    assigned, centroids = cluster(read_table(spark, data_dir, "embeddings"))
    assigned = materialize(assigned)
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    named = spark.createDataFrame([(i, ",".join(map(str, x))) for i, x in enumerate(centroids.tolist())], "cluster int, components string")
    inertia = inertia.join(F.broadcast(named), "cluster").select("cluster", "cluster_inertia", F.sha2("components", 256).alias("centroid_sha256"))
    total = assigned.agg(F.sum("distance").alias("inertia"))
    return assigned.join(F.broadcast(inertia), "cluster").crossJoin(F.broadcast(total)).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
