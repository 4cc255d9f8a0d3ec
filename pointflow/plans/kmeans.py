"""Iterative k-means plans driven by a short loop on the Spark driver.

Each round is **one** Spark job without a shuffle over the persisted points, kept as blocks
of plain numbers (:mod:`pointflow.operators.point_blocks`): a task assigns its points to
their nearest centroids and returns a count and a sum for each dimension and cluster. Only
these reach the driver, so it holds O(tasks x K x dim) numbers however large the data is. The final
assignment is checkpointed into the session's checkpoint folder, which cuts the lineage
before the points are released.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.operators.centroids import Centroids, assign_nearest, updated_centroids
from pointflow.operators.point_blocks import block_means, point_blocks
from pointflow.session import checkpoint_root


def vector_shift(a: Sequence[float], b: Sequence[float]) -> float:
    """Euclidean distance between two literal vectors, dimensions added left to right."""
    acc = 0.0
    for x, y in zip(a, b):
        d = float(x) - float(y)
        acc = acc + d * d
    return math.sqrt(acc)


@dataclass
class KMeansResult:
    """Final assignment (``id, cluster_id``), final centroids and the updates run.

    ``trace`` has, per round of :func:`kmeans_until_stable`, the centroids that points were
    assigned to and the number of points that changed cluster (None in the first round).
    """

    assignment: DataFrame
    centroids: list[tuple[int, tuple[float, ...]]]
    updates: int
    shifts: list[float] = field(default_factory=list)
    trace: list[tuple[Centroids, int | None]] = field(default_factory=list)


def _materialize(points: DataFrame, centroids: Centroids, dim: int, id_cols: Sequence[str], features: str, truncate: bool) -> DataFrame:
    checkpoint_root(points.sparkSession)
    out = assign_nearest(points, centroids, dim, features=features, truncate=truncate, distance_col=None)
    return out.select(*id_cols, "cluster_id").checkpoint(eager=True)


def kmeans_until_stable(
    points: DataFrame,
    init: Centroids,
    dim: int,
    max_iters: int = 100,
    id_cols: Sequence[str] = ("point_id",),
    features: str = "features",
    truncate: bool = False,
) -> KMeansResult:
    """Lloyd's k-means: assign, update means (empty clusters keep their centroid), and
    repeat until an assignment equals the previous one or ``max_iters`` updates ran."""
    pts = points.select(*id_cols, features).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = point_blocks(pts, dim, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = [(int(c), tuple(float(x) for x in v)) for c, v in init]
        means, _ = block_means(blocks, current, dim, truncate)
        updates, trace = 0, [(current, None)]
        while updates < max_iters:
            nxt = updated_centroids(current, means)
            updates += 1
            means, changed = block_means(blocks, nxt, dim, truncate, previous=current)
            current = nxt
            trace.append((current, changed))
            if changed == 0:
                break
        result = _materialize(pts, current, dim, id_cols, features, truncate)
    finally:
        blocks.unpersist()
        pts.unpersist()
    return KMeansResult(result, current, updates, trace=trace)


def two_means(
    points: DataFrame,
    first: tuple[int, Sequence[float]],
    second: tuple[int, Sequence[float]],
    dim: int,
    epsilon: float,
    max_iters: int,
    features: str = "features",
    truncate: bool = False,
    first_prefer: int | None = None,
) -> tuple[list[tuple[int, tuple[float, ...]]], list[float]]:
    """Two-means from two seeds until the larger centroid move is at most ``epsilon``.

    The first assignment breaks ties toward ``first_prefer`` when given (else the lower
    id); later ones toward the lower id. After the first update, up to ``max_iters``
    further assign-and-update rounds run while the larger move exceeds ``epsilon``.
    Returns the last centroids (the caller makes the final assignment) and the moves.
    """
    current = [(int(first[0]), tuple(float(x) for x in first[1])), (int(second[0]), tuple(float(x) for x in second[1]))]
    blocks = point_blocks(points, dim, features)
    if max_iters:
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means, _ = block_means(blocks, current, dim, truncate, prefer=first_prefer)
        nxt = updated_centroids(current, means)
        moves = [max(vector_shift(a[1], b[1]) for a, b in zip(current, nxt))]
        current = nxt
        rounds = 0
        while moves[-1] > epsilon and rounds < max_iters:
            means, _ = block_means(blocks, current, dim, truncate)
            nxt = updated_centroids(current, means)
            moves.append(max(vector_shift(a[1], b[1]) for a, b in zip(current, nxt)))
            current = nxt
            rounds += 1
    finally:
        if max_iters:
            blocks.unpersist()
    return current, moves


def kmeans_until_tolerance(
    points: DataFrame,
    seeds: Sequence[tuple[int, Sequence[float]]],
    dim: int,
    epsilon: float = 200.0,
    max_iters: int = 3,
    id_cols: Sequence[str] = ("point_id",),
    features: str = "features",
) -> KMeansResult:
    """Two-means from explicit seeds (ids 1 and 2), ending with one assignment against
    the last centroids. With one seed only, every row is in cluster 1."""
    pts = points.select(*id_cols, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if len(seeds) < 2:
            cents = [(1, tuple(seeds[0][1]))] if seeds else []
            if not cents:
                return KMeansResult(pts.select(*id_cols).withColumn("cluster_id", F.lit(1)).limit(0), [], 0)
            result = _materialize(pts, cents, dim, id_cols, features, False)
            return KMeansResult(result, cents, 0)
        current, moves = two_means(pts, (1, seeds[0][1]), (2, seeds[1][1]), dim, epsilon, max_iters, features)
        result = _materialize(pts, current, dim, id_cols, features, False)
    finally:
        pts.unpersist()
    return KMeansResult(result, current, len(moves), moves)
