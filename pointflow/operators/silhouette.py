"""How well separated clusters are, from sums per cluster instead of pairs of points.

The mean squared distance from a point to all members of a cluster is its squared distance
to their mean, plus the mean squared distance of the members to it. So two passes over
the points are enough: one for the means, one for these spreads and a last for the scores.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.operators import centroids as C


def silhouette(assigned: DataFrame, dim: int) -> tuple[int, float | None]:
    """``clusters, score`` of rows ``(features, cluster_id)``, with squared Euclidean distances.

    A point's value is (b - a) / max(a, b): a is its mean distance to the other members of
    its cluster, b the least mean distance to the members of another cluster. It is 0 for
    a point alone in its cluster, if a and b are 0, and without another cluster. The score
    is the mean over all points, null if there are none.
    """
    means = sorted(C.collect_means(assigned, dim).items())
    if len(means) < 2:
        return len(means), 0.0 if means else None
    centroids = [(cid, mean) for cid, (_, mean) in means]
    away = F.expr(C.centroid_distances_sql("features", centroids, dim, squared=True))
    placed = assigned.select("cluster_id", away.alias("away"))
    own = F.expr("filter(away, x -> x.cluster_id = cluster_id)[0].distance")
    spread = {r.cluster_id: r.spread for r in placed.groupBy("cluster_id").agg(F.avg(own).alias("spread")).collect()}
    # For each centroid the members' spread, and the factor that leaves the point itself out of its own cluster's mean.
    known = json.dumps([[spread[cid], n / (n - 1) if n > 1 else 0.0] for cid, (n, _) in means])
    mean = f"(x.distance + get(get(from_json('{known}', 'array<array<double>>'), j), 0))"
    factor = f"get(get(from_json('{known}', 'array<array<double>>'), j), 1)"
    scored = placed.select(
        F.expr(f"array_max(transform(away, (x, j) -> IF(x.cluster_id = cluster_id, {mean} * {factor}, NULL)))").alias("a"),
        F.expr(f"array_min(transform(away, (x, j) -> IF(x.cluster_id = cluster_id, NULL, {mean})))").alias("b"),
        F.expr(f"array_max(transform(away, (x, j) -> IF(x.cluster_id = cluster_id, {factor}, NULL)))").alias("company"),
    )
    value = F.when((F.col("company") == 0) | (F.greatest("a", "b") == 0), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return len(means), scored.agg(F.avg(value)).first()[0]
