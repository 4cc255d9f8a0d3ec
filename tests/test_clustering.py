"""Iterative clustering jobs checked against the brute-force model and their laws."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from oracle import duck_rows

import model
from pointflow.jobs import clustering_jobs as clj
from pointflow.jobs.sql_parts import CLEAN_LABELED, CLEAN_MATRIX, CLEAN_PLANE
from pointflow.plans.bisecting import BisectingKMeans


def clean_matrix(data_dir):
    _, rows = duck_rows(data_dir, f"WITH {CLEAN_MATRIX} SELECT point_id, features FROM clean_matrix ORDER BY point_id")
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)


def seeds(data_dir, run):
    _, rows = duck_rows(data_dir, f"SELECT cluster_id, centroid FROM seed_centroids WHERE run_id = '{run}' ORDER BY cluster_id")
    return [(int(c), tuple(v)) for c, v in rows if v is not None]


def labels_of(df, key="point_id"):
    return {r[key]: r.cluster_id for r in df.collect()}


@pytest.fixture(scope="module")
def matrix(small_dir):
    return clean_matrix(small_dir)


def test_kmeans_until_stable_matches_model(spark, small_dir, matrix):
    ids, X = matrix
    expected = model.kmeans_until_stable(X, seeds(small_dir, "matrix-k3"))
    got = labels_of(clj.kmeans_until_stable(spark, small_dir))
    assert got == dict(zip(ids.tolist(), expected.tolist()))


def test_centroid_trace_matches_model(spark, small_dir, matrix):
    _, X = matrix
    cents = seeds(small_dir, "matrix-k3")
    labels, expected = model.nearest(X, cents), [(cents, None)]
    while expected[-1][1] != 0:
        cents = model.means(X, labels, cents)
        before, labels = labels, model.nearest(X, cents)
        expected.append((cents, int((before != labels).sum())))
    got = clj.kmeans_centroid_trace(spark, small_dir).orderBy("round", "cluster_id").collect()
    flat = [(i, c, v, n) for i, (centroids, n) in enumerate(expected) for c, v in sorted(centroids)]
    assert [(r.round, r.cluster_id, r.n_changed) for r in got] == [(i, c, n) for i, c, _, n in flat]
    assert all(np.allclose(r.centroid, v) for r, (_, _, v, _) in zip(got, flat))


def test_kmeans_until_tolerance_matches_model(spark, small_dir, matrix):
    ids, X = matrix
    a, b = model.seed_pair(ids, X, 4096)
    cents = model.two_means(X, (1, tuple(X[a])), (2, tuple(X[b])), 200.0, 3)
    expected = model.nearest(X, cents)
    got = labels_of(clj.kmeans_until_tolerance(spark, small_dir))
    assert got == dict(zip(ids.tolist(), expected.tolist()))


def test_bisecting_kmeans_matches_model(spark, small_dir, matrix):
    ids, X = matrix
    expected = model.bisecting(ids, X, 3)
    got = labels_of(clj.bisecting_kmeans(spark, small_dir))
    assert got == dict(zip(ids.tolist(), expected.tolist()))


def test_single_pass_matches_model(spark, small_dir, matrix):
    ids, X = matrix
    expected = model.bisecting(ids, X, 4, max_iters=0, mode="single", truncate=True)
    got = labels_of(clj.bisecting_kmeans_single_pass(spark, small_dir))
    assert got == dict(zip(ids.tolist(), expected.tolist()))


def test_bisect_worst_cluster_matches_model(spark, small_dir, matrix):
    ids, X = matrix
    cents = seeds(small_dir, "matrix-k3")
    labels = model.nearest(X, cents)
    best = None
    for cid, v in cents:
        m = labels == cid
        if len({tuple(r) for r in X[m]}) < 2:
            continue
        key = int(np.floor(model.distances(X[m], v) * 1e6).sum())
        if best is None or key > best[0]:
            best = (key, cid)
    parent = best[1]
    m = labels == parent
    p = model.seed_pair(ids[m], X[m], 2)
    keep, new = (parent, tuple(X[m][p[0]])), (4, tuple(X[m][p[1]]))
    divided = model.nearest(X[m], [keep, new], prefer=4)
    sub = labels[m].copy()
    sub[:] = divided
    children = model.means(X[m], sub, [keep, new])
    labels[m] = model.nearest(X[m], children)
    got = labels_of(clj.bisect_worst_cluster(spark, small_dir))
    assert got == dict(zip(ids.tolist(), labels.tolist()))


def test_cluster_label_purity_matches_model(spark, small_dir):
    _, rows = duck_rows(small_dir, f"WITH {CLEAN_LABELED} SELECT point_id, features, label FROM clean_labeled ORDER BY point_id")
    X = np.array([r[1] for r in rows], dtype=float)
    y = np.array([r[2] for r in rows])
    lab = model.kmeans_until_stable(X, seeds(small_dir, "labeled-k7"))
    expected = {}
    for c in sorted(set(lab.tolist())):
        vals, counts = np.unique(y[lab == c], return_counts=True)
        top = counts.max()
        expected[c] = (int((lab == c).sum()), int(vals[counts == top].min()), top / (lab == c).sum())
    got = {r.cluster_id: (r.n, r.majority_label, r.purity) for r in clj.cluster_label_purity(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for c in got:
        assert got[c][:2] == expected[c][:2] and abs(got[c][2] - expected[c][2]) < 1e-12


def test_plane_kmeans_matches_model(spark, small_dir):
    _, rows = duck_rows(small_dir, f"WITH {CLEAN_PLANE} SELECT point_id, features FROM clean_plane ORDER BY point_id")
    ids = [r[0] for r in rows]
    X = np.array([r[1] for r in rows], dtype=float)
    expected = model.kmeans_until_stable(X, seeds(small_dir, "plane-k3"))
    got = labels_of(clj.plane_kmeans_job(spark, small_dir))
    assert got == dict(zip(ids, expected.tolist()))


def test_cost_by_k_refines_and_split_tree_adds_up(spark, small_dir):
    costs = clj.kmeans_cost_by_k(spark, small_dir).orderBy("k").collect()
    assert [r.k for r in costs] == [2, 3, 4, 5, 6]
    assert all(a.total_cost >= b.total_cost - 1e-6 for a, b in zip(costs, costs[1:]))
    tree = clj.bisecting_split_tree(spark, small_dir).orderBy("step").collect()
    assert tree[0].parent_id == 1 and tree[0].new_id == 2
    assert all(r.kept_size + r.new_size == r.parent_size for r in tree)
    assert [r.new_id for r in tree] == list(range(2, 2 + len(tree)))


def test_each_split_refines_the_previous_clustering(spark, small_dir):
    pts = clj._points(spark, small_dir)
    result = BisectingKMeans(5, 13).fit(pts)
    previous = None
    for step in range(len(result.history)):
        now = labels_of(result.membership_at(step))
        if previous is not None:
            inside = {}
            for pid, c in now.items():
                inside.setdefault(c, set()).add(previous[pid])
            assert all(len(v) == 1 for v in inside.values())
        previous = now


def test_resume_after_a_stop_gives_the_uninterrupted_result(spark, small_dir):
    full = labels_of(clj.bisecting_kmeans(spark, small_dir))
    for stop in (1, 2):
        folder = os.path.join(tempfile.mkdtemp(prefix="pointflow-resume-"), "state")
        part = clj.bisecting_kmeans_resumable(spark, small_dir, state_dir=folder, stop_after=stop)
        assert len(part.history) == stop
        resumed = clj.bisecting_kmeans_resumable(spark, small_dir, state_dir=folder)
        assert labels_of(resumed.assignment) == full
        again = clj.bisecting_kmeans_resumable(spark, small_dir, state_dir=folder)
        assert labels_of(again.assignment) == full and len(again.history) == len(resumed.history)


def test_bisecting_does_not_depend_on_partitioning(spark, small_dir):
    pts = clj._points(spark, small_dir)
    one = labels_of(BisectingKMeans(3, 13).fit(pts.coalesce(1)).assignment)
    seven = labels_of(BisectingKMeans(3, 13).fit(pts.repartition(7)).assignment)
    assert one == seven


def test_report_sizes_sum_to_valid_lines(spark, small_dir):
    out = clj.bisecting_kmeans_report(spark, small_dir).collect()
    _, rows = duck_rows(small_dir, "SELECT count(*) FROM matrix_lines")
    assert 0 < len(out) <= rows[0][0]
    assert {r.cluster_id for r in out} <= {1, 2, 3}


def test_cluster_profile_matches_model(spark, small_dir, matrix):
    ids, X = matrix
    labels = model.bisecting(ids, X, 3)
    got = {r.cluster_id: r for r in clj.cluster_profile(spark, small_dir).collect()}
    assert set(got) == set(labels.tolist())
    for cid, r in got.items():
        rows = X[labels == cid]
        mean = rows.sum(axis=0) / len(rows)
        d = model.distances(rows, mean)
        assert r.n == len(rows)
        assert list(r.centroid) == list(mean)
        assert abs(r.cost - float(d.sum())) <= 1e-9 * max(1.0, float(d.sum()))
        assert r.max_distance == float(d.max())


def test_truncated_costs_cover_all_points(spark, small_dir):
    rows = clj.bisecting_kmeans_truncated_costs(spark, small_dir).collect()
    _, [(clean,)] = duck_rows(small_dir, f"WITH {CLEAN_MATRIX} SELECT count(*) FROM clean_matrix")
    for method in ("single_pass", "refined"):
        assert sum(r.n for r in rows if r.method == method) == clean
    assert all(r.int_cost <= r.cost < r.int_cost + r.n for r in rows)


def test_the_costs_of_clusters_need_no_sort(spark):
    rows = [(1, [0.0, 1.0], 1), (2, [-0.0, 1.0], 1), (3, [5.0, 1.0], 2), (4, [5.0, 3.0], 2)]
    points = spark.createDataFrame(rows, "point_id long, features array<double>, cluster_id int")
    costs = BisectingKMeans(3, 2)._costs(points, {1: (0.0, 1.0), 2: (5.0, 2.0)})
    assert "SortAggregate" not in costs._jdf.queryExecution().executedPlan().toString()
    assert {(r.cluster_id, r.n, int(r.cost_key), r.splittable) for r in costs.collect()} == {(1, 2, 0, False), (2, 2, 2_000_000, True)}
