"""The kNN search gives the same result whichever physical path it takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pointflow.jobs import knn_jobs
from pointflow.operators import neighbors as N


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(3)
    rows = [(i, f"s{i % 3 if i % 5 else 0}", [float(rnd.randint(0, 20)) for _ in range(3)], rnd.randint(1, 3)) for i in range(300)]
    # repeated vectors make distance ties, which the id order must settle
    rows += [(300 + i, "s0", rows[i][2], 1) for i in range(20)]
    train = spark.createDataFrame(rows, "point_id bigint, source string, features array<double>, label int")
    queries = train.select(F.col("point_id").alias("query_id"), "source", "features")
    return queries, train


def _rows(df):
    return sorted((r.query_id, r.rank, r.point_id, r.distance) for r in df.collect())


@pytest.mark.parametrize("by", [None, "source"])
@pytest.mark.parametrize("k", [1, 4, 25])
def test_grid_and_pruning_match_the_broadcast_plan(spark, tables, by, k):
    queries, train = tables
    base = _rows(N.knn_join(queries, train, k, 3, by=by, prune=False))
    grid = _rows(N.knn_join(queries, train, k, 3, by=by, prune=False, broadcast_rows=0, pairs_per_task=500))
    pruned = _rows(N.knn_join(queries, train, k, 3, by=by, prune=True))
    pruned_grid = _rows(N.knn_join(queries, train, k, 3, by=by, prune=True, broadcast_rows=0, pairs_per_task=500))
    assert grid == base and pruned == base and pruned_grid == base


def test_exclude_self(spark, tables):
    queries, train = tables
    rows = N.knn_join(queries, train, 2, 3, exclude_self=("query_id", "point_id"), prune=True).collect()
    assert all(r.query_id != r.point_id for r in rows)


def test_holdout_of_the_first_queries(spark, small_dir):
    row = knn_jobs.knn_evaluate_holdout(spark, small_dir, n=5).first()
    assert (row.k, row.n) == (4, 5) and row.accuracy_pct == 20.0 * row.correct


@pytest.mark.parametrize("job", ["knn_confusion_matrix", "knn_accuracy_by_k", "neighbor_votes", "knn_resubstitution_report"])
def test_queries_that_grow_are_not_compared_with_all_points(spark, small_dir, monkeypatch, job):
    def all_pairs(*args, **kwargs):
        raise AssertionError("compared with all points")

    monkeypatch.setattr(N, "candidate_pairs", all_pairs)
    assert getattr(knn_jobs, job)(spark, small_dir).count()
