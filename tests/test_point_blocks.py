"""Rounds over blocks of points, against the code-generated assignment."""

import random

from pointflow.operators.centroids import assign_nearest, collect_means
from pointflow.operators.point_blocks import block_means, point_blocks
from pointflow.plans.kmeans import kmeans_until_stable


def test_a_round_equals_the_assignment_by_expressions(spark):
    rng = random.Random(3)  # invented points, many of them as far from one centroid as from another
    rows = [(i, [float(rng.randint(-3, 3)) + rng.choice([0.0, 0.5]) for _ in range(3)]) for i in range(3000)] + [(-1, [float("inf"), 0.0, 0.0])]
    points = spark.createDataFrame(rows, "point_id long, features array<double>").repartition(5)
    old, new = [(2, (0.0, 0.0, 0.0)), (1, (1.0, 1.0, 0.0)), (9, (99.0, 99.0, 99.0))], [(1, (1.0, 0.0, 0.0)), (2, (0.0, 1.5, 0.0)), (7, (0.0, 1.5, 0.0))]
    for truncate, prefer in ((False, None), (True, 7)):
        finite = points.where("point_id >= 0") if truncate else points
        assigned = assign_nearest(finite, new, 3, truncate=truncate, prefer=prefer)
        assigned = assign_nearest(assigned, old, 3, truncate=truncate, prefer=prefer, cluster_col="before")
        means, changed = block_means(point_blocks(finite, 3), new, 3, truncate, prefer, previous=old)
        assert means == collect_means(assigned, 3)
        assert changed == assigned.where("before != cluster_id").count() > 0


def test_a_round_shuffles_nothing_and_no_points_keep_the_centroids(spark):
    points = spark.createDataFrame([], "point_id long, features array<double>")
    assert "Exchange" not in point_blocks(points, 2)._jdf.queryExecution().executedPlan().toString()
    result = kmeans_until_stable(points, [(1, (0.0, 1.0))], 2)
    assert result.centroids == [(1, (0.0, 1.0))] and result.assignment.count() == 0
