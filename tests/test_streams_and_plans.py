"""Streams equal their batch jobs and survive a restart; plans keep their shape."""

from __future__ import annotations

import os

from oracle import normalize

from pointflow.jobs import centroid_jobs, knn_jobs, stream_jobs
from pointflow.operators import neighbors


def test_streams_equal_batch_and_do_not_repeat_on_restart(spark, small_dir):
    batch = normalize(tuple(r) for r in centroid_jobs.assign_nearest_centroid(spark, small_dir).select("point_id", "batch", "cluster_id").collect())
    first = normalize(tuple(r) for r in stream_jobs.assign_centroid_stream(spark, small_dir).collect())
    again = normalize(tuple(r) for r in stream_jobs.assign_centroid_stream(spark, small_dir).collect())
    assert first == batch and again == batch
    preds = normalize(tuple(r) for r in knn_jobs.knn_classify(spark, small_dir).collect())
    streamed = stream_jobs.knn_classify_stream(spark, small_dir)
    assert normalize(tuple(r) for r in streamed.select("query_id", "predicted", "actual").collect()) == preds
    restarted = stream_jobs.knn_classify_stream(spark, small_dir)
    assert restarted.count() == streamed.count()


def test_approximate_join_recall_and_exact_distances(spark, odd_dir):
    exact = knn_jobs.knn_join(spark, odd_dir).collect()
    approx = {(r.query_id, r.neighbor_id): r.distance for r in knn_jobs.approx_knn_join(spark, odd_dir).collect()}
    per_query = {}
    for r in exact:
        hit = (r.query_id, r.neighbor_id) in approx
        per_query.setdefault(r.query_id, []).append(hit)
        if hit:
            assert approx[(r.query_id, r.neighbor_id)] == r.distance
    recall = sum(sum(v) / len(v) for v in per_query.values()) / len(per_query)
    assert recall >= 0.95


def test_approximate_join_does_not_list_all_pairs_of_a_cell(spark, small_dir, monkeypatch):
    """They grow with the product of both tables."""
    monkeypatch.setattr(neighbors, "candidate_pairs", None)
    assert knn_jobs.approx_knn_join(spark, small_dir).where("rank = 1").count() == knn_jobs.knn_classify(spark, small_dir).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_use_partial_top_k(spark, small_dir):
    plan = _plan(knn_jobs.knn_join(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assign = _plan(centroid_jobs.assign_nearest_centroid(spark, small_dir))
    # one shuffle only, the one that collapses delivered copies of a point
    assert assign.count("Exchange") <= 1
    assert "BatchEvalPython" not in assign and "ArrowEvalPython" not in assign


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(centroid_jobs.euclidean_distance_to_centroid(spark, small_dir))
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in plan


def test_many_small_files_share_a_micro_batch(spark, small_dir, tmp_path):
    points = spark.read.parquet(f"{small_dir}/matrix_points.parquet")
    points.repartition(5).write.parquet(f"{tmp_path}/matrix_points.parquet")
    spark.read.parquet(f"{small_dir}/seed_centroids.parquet").write.parquet(f"{tmp_path}/seed_centroids.parquet")
    found = stream_jobs.assign_centroid_stream(spark, str(tmp_path))
    assert found.count() == centroid_jobs.assign_nearest_centroid(spark, small_dir).count()
    checkpoint = os.path.join(os.path.dirname(found.inputFiles()[0].removeprefix("file:")), "..", "checkpoint")
    assert len([f for f in os.listdir(f"{checkpoint}/commits") if not f.startswith(".")]) == 1
