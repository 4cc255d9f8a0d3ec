"""Scaled dimensions and outliers equal what NumPy finds with all points at once."""

from __future__ import annotations

import numpy as np
import pytest

from pointflow.jobs import knn_jobs, load_jobs
from pointflow.operators.scaling import apply_scale, fit_scale


def clean(spark, folder: str, table: str, dim: int) -> dict[int, tuple]:
    rows = spark.read.parquet(f"{folder}/{table}.parquet").collect()
    usable = lambda v: v is not None and len(v) == dim and all(x is not None and x == x for x in v)
    return {r.point_id: r for r in rows if usable(r.features)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_scaled_points(spark, request, folder):
    folder = request.getfixturevalue(folder)
    points = clean(spark, folder, "matrix_points", 13)
    values = np.array([points[i].features for i in sorted(points, key=str)])
    deviation = values.std(axis=0)
    expected = (values - values.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    found = {r.point_id: r.scaled for r in load_jobs.standardize_points(spark, folder).collect()}
    assert found.keys() == points.keys()
    assert np.allclose([found[i] for i in sorted(points, key=str)], expected, atol=1e-9)


def test_a_constant_dimension_becomes_zero(spark):
    points = spark.createDataFrame([(i, [0.1, float(i)]) for i in range(7)], "point_id long, features array<double>").repartition(5)
    scale = fit_scale(points, 2)
    assert [tuple(r) for r in scale.collect()] == [(0, 0.1, 0.0), (1, 3.0, 2.0)]
    assert sorted(r.scaled for r in apply_scale(points, scale, 2).collect()) == [[0.0, (i - 3) / 2] for i in range(7)]
    assert apply_scale(points.limit(0), scale, 2).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outliers(spark, request, folder):
    folder = request.getfixturevalue(folder)
    points = clean(spark, folder, "labeled_points", 9)
    ids = np.array([i for i in points if i is not None])
    values = np.array([points[i].features for i in ids])
    scores = []
    for at, value in enumerate(values):
        distance = np.sqrt(((values - value) ** 2).sum(axis=1))
        scores.append(np.partition(np.delete(distance, at), 3)[3])
    order = np.lexsort((ids, -np.array(scores)))[:100]
    found = knn_jobs.knn_outliers(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.point_id, r.source, r.label) for r in found] == [
        (n, i, points[i].source, points[i].label) for n, i in enumerate(ids[order].tolist(), 1)
    ]
    assert np.allclose([r.score for r in found], np.array(scores)[order])
