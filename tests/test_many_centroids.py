"""Assignment to many centroids follows the same rules as to a few."""

from __future__ import annotations

import random

from pointflow.operators import centroids as C


def test_many_centroids_equal_a_plain_search(spark):
    rnd = random.Random(8)
    vector = lambda: [float(rnd.randint(0, 6)), rnd.random() * 1e-7 if rnd.random() < 0.3 else float(rnd.randint(-6, 6))]
    centroids = [(3 * i + 1, vector()) for i in range(300)]
    rows = [(i, vector()) for i in range(400)] + [(400, None)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>")
    for truncate, prefer in ((False, None), (True, None), (False, 601)):
        cut = lambda v: [float(int(x)) for x in v] if truncate else v
        found = {r.point_id: (r.cluster_id, r.distance) for r in C.assign_nearest(points, centroids, 2, truncate=truncate, prefer=prefer).collect()}
        for i, v in rows[:-1]:
            v = cut(v)
            apart = [(((v[0] - c[0]) * (v[0] - c[0]) + (v[1] - c[1]) * (v[1] - c[1])) ** 0.5, cid != prefer, cid) for cid, c in ((cid, cut(c)) for cid, c in centroids)]
            distance, _, cid = min(apart)
            assert found[i] == (cid, distance)
        assert found[400] == (None, None)


def test_the_plan_does_not_grow_with_the_centroids(spark):
    points = spark.range(1).selectExpr("array(1D, 2D) as features")
    size = lambda k: C.assign_nearest(points, [(i, (float(i), 1.0)) for i in range(k)], 2)._jdf.queryExecution().analyzed().expressions().toString().count("(")
    assert size(900) == size(20)
