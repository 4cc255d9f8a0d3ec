"""Points as blocks of plain numbers, for work that goes over the same points many times.

A block holds some thousand vectors, one dimension after the other, so a round of k-means
is a few array operations for each block. Spark keeps the blocks and deals them to its
tasks; each task returns one row of sums for each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centroids = Sequence[tuple[int, Sequence[float]]]


def point_blocks(points: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """The clean vectors of ``points`` as rows of one binary column ``block``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                yield pa.RecordBatch.from_arrays([pa.array([vectors.T.astype("<f8").tobytes()], pa.binary())], ["block"])

    spark = points.sparkSession
    # A round over small tasks would mostly wait for them to start.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    vector = F.array(*[F.get(features, i).cast("double") for i in range(dim)])
    return points.select(vector.alias("features")).coalesce(tasks).mapInArrow(packed, "block binary")


def nearest_of(points: np.ndarray, vectors: np.ndarray, truncate: bool) -> np.ndarray:
    """The place in ``vectors`` of the nearest one to each of ``points`` (a row for each dimension); the first of equals."""
    points = np.trunc(points) if truncate else points
    distances = np.zeros((len(vectors), points.shape[1]))
    for total, vector in zip(distances, vectors):
        for x, y in zip(points, vector):
            apart = x - y
            apart *= apart
            total += apart
    np.sqrt(distances, out=distances)
    return (distances == np.fmin.reduce(distances)).argmax(axis=0)


def block_means(
    blocks: DataFrame, centroids: Centroids, dim: int, truncate: bool = False, prefer: int | None = None, previous: Centroids | None = None
) -> tuple[dict[int, tuple[int, tuple[float, ...]]], int]:
    """One round: ``{cluster_id: (n, mean)}`` of the points nearest to each centroid, and how many of them
    are nearest to one of another id among ``previous``.

    Ties go to ``prefer``, then to the lowest id. With ``truncate``, distances are those between vectors truncated toward zero.
    """

    def ordered(some: Centroids) -> tuple[np.ndarray, np.ndarray]:
        some = sorted(some, key=lambda c: (c[0] != prefer, c[0]))
        vectors = np.array([v for _, v in some], float)
        return np.array([c for c, _ in some]), np.trunc(vectors) if truncate else vectors

    (ids, vectors), before = ordered(centroids), ordered(previous) if previous else None

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dim + 2, len(ids)))
        with np.errstate(invalid="ignore", over="ignore"):
            for block in (block for batch in batches for block in batch.column("block")):
                points = np.frombuffer(block.as_buffer(), "<f8").reshape(dim, -1)
                place = nearest_of(points, vectors, truncate)
                totals[0] += np.bincount(place, minlength=len(ids))
                if before:
                    totals[1] += np.bincount(place, ids[place] != before[0][nearest_of(points, before[1], truncate)], len(ids))
                for total, x in zip(totals[2:], points):
                    total += np.bincount(place, x, len(ids))
        yield pa.RecordBatch.from_arrays([pa.array([totals.ravel().tolist()], pa.list_(pa.float64()))], ["totals"])

    rows = blocks.mapInArrow(summed, "totals array<double>").collect()  # K sums a task
    totals = np.sum([r.totals for r in rows], axis=0).reshape(dim + 2, -1) if rows else np.zeros((dim + 2, len(ids)))
    means = {int(c): (int(t[0]), tuple((t[2:] / t[0]).tolist())) for c, t in zip(ids, totals.T) if t[0]}
    return means, int(totals[1].sum())
