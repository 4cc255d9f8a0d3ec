"""Silhouettes, saved cluster models and written reports against plain calculations."""

from __future__ import annotations

import glob
import os
import re

import numpy as np
import pytest
from oracle import duck_rows

import model
from pointflow.jobs import clustering_jobs, knn_jobs
from pointflow.jobs.sql_parts import CLEAN_MATRIX
from pointflow.operators.silhouette import silhouette
from pointflow.session import output_root
from pointflow.sources.lines import read_labeled_points, read_point_matrix


def plain_silhouette(points, cluster):
    square = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    values = []
    for i, own in enumerate(cluster):
        to = {c: square[i][cluster == c] for c in set(cluster.tolist())}
        if len(to) < 2 or len(to[own]) == 1:
            values.append(0.0)
            continue
        a, b = to[own].sum() / (len(to[own]) - 1), min(x.mean() for c, x in to.items() if c != own)
        values.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(values))


@pytest.mark.parametrize("clusters", [1, 2, 5, 40])
def test_silhouette_equals_all_pairs(spark, clusters):
    rng = np.random.default_rng(clusters)
    cluster = rng.integers(0, clusters, 150)
    points = rng.integers(0, 4, (150, 3)) + 900_000.0 * (cluster[:, None] % 3)
    points[cluster == 0] = 7.0
    rows = [(p.tolist(), int(c)) for p, c in zip(points, cluster)]
    n, score = silhouette(spark.createDataFrame(rows, "features array<double>, cluster_id int"), 3)
    assert n == len(set(cluster.tolist())) and score == pytest.approx(plain_silhouette(points, cluster), abs=1e-9)


def test_silhouette_without_points(spark):
    assert silhouette(spark.createDataFrame([], "features array<double>, cluster_id int"), 3) == (0, None)


def test_silhouettes_of_bisecting_kmeans(spark, small_dir):
    _, rows = duck_rows(small_dir, f"WITH {CLEAN_MATRIX} SELECT point_id, features FROM clean_matrix ORDER BY point_id")
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    for r in clustering_jobs.silhouette_by_k(spark, small_dir).where("k < 4").collect():
        labels = model.bisecting(ids, points, r.k)
        assert r.n_clusters == r.k and r.silhouette == pytest.approx(plain_silhouette(points, labels), abs=1e-9)


def test_a_saved_model_places_lines(spark, small_dir):
    found = {(r.file_name, r.line_no): (r.cluster_id, r.distance) for r in clustering_jobs.cluster_model_apply(spark, small_dir).collect()}
    saved = max(glob.glob(f"{output_root(spark).removeprefix('file:')}/cluster_model/*"), key=os.path.getmtime)
    centroids = {r.cluster_id: np.array(r.centroid) for r in spark.read.parquet(saved).collect()}
    lines = read_point_matrix(spark.read.parquet(f"{small_dir}/matrix_lines.parquet"), with_ids=False).collect()
    assert len(lines) == len(found) and set(centroids) == {1, 2, 3}
    for r in lines:
        distance, cluster = min((float(np.linalg.norm(np.array(r.features) - c)), cid) for cid, c in centroids.items())
        assert found[r.file_name, r.line_no] == (cluster, pytest.approx(distance))


def test_classified_test_files_and_their_report(spark, small_dir):
    found = {(r.file_name, r.line_no): r.predicted for r in knn_jobs.knn_classify_test_files(spark, small_dir).collect()}
    rows = read_labeled_points(spark.read.parquet(f"{small_dir}/labeled_lines.parquet"), with_ids=False).where("label is not null").collect()
    train = sorted((r for r in rows if r.file_name.endswith(".trn")), key=lambda r: (r.file_name.encode(), r.line_no))
    points, correct = np.array([r.features for r in train]), 0
    test = [r for r in rows if r.file_name.endswith(".tst")]
    for r in test:
        near = np.argsort(((points - np.array(r.features)) ** 2).sum(axis=1), kind="stable")[:4]
        labels = [train[i].label for i in near]
        expected = max(labels, key=lambda label: (labels.count(label), -labels.index(label)))
        assert found[r.file_name, r.line_no] == expected
        correct += expected == r.label
    assert len(found) == len(test) > 0
    report = max(glob.glob(f"{output_root(spark).removeprefix('file:')}/knn_classify_test_files/*/outputKnn_k4_n{len(test)}.txt"), key=os.path.getmtime)
    assert os.path.isfile(report)
    with open(report) as text:
        pct, n = re.fullmatch(r"ACCURACY = (\S+) in \S+ SECONDS FOR 4 neighbours and (\d+) testcases\n", text.read()).groups()
    assert (float(pct), int(n)) == (pytest.approx(100.0 * correct / len(test)), len(test))
