"""Approximate distance quantiles stay within the promised rank error of the exact ones."""

from __future__ import annotations

import bisect

from oracle import duck_rows

from pointflow.jobs import centroid_jobs
from pointflow.jobs.centroid_sql import ASSIGN_NEAREST_CENTROID_SQL


def test_quantiles_within_one_percent_rank(spark, odd_dir):
    _, rows = duck_rows(odd_dir, ASSIGN_NEAREST_CENTROID_SQL)
    by_cluster: dict[int, list[float]] = {}
    for _pid, _batch, cid, dist in rows:
        by_cluster.setdefault(cid, []).append(dist)
    got = {r.cluster_id: r for r in centroid_jobs.distance_quantiles_approx(spark, odd_dir).collect()}
    assert set(got) == set(by_cluster)
    for cid, ds in by_cluster.items():
        ds.sort()
        n = len(ds)
        r = got[cid]
        assert r.n == n and r.max_distance == ds[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(ds, v) + 1, bisect.bisect_right(ds, v)
            assert lo <= hi, "returned value must be one of the distances"
            assert hi >= q * n - 0.01 * n and lo <= q * n + 0.01 * n
