"""Clean loads quarantine every rejected id once; the membership merge is idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointflow.jobs import load_jobs
from pointflow.sources import tables


def test_reasons_in_order(spark):
    # made-up rows covering each way a vector can be unusable
    rows = [
        (1, [1.0, 2.0, 3.0], 1),
        (2, None, 1),
        (3, [1.0, 2.0], 1),
        (4, [1.0, None, 3.0], 1),
        (5, [1.0, float("nan"), 3.0], 1),
        (6, [1.0, 2.0, 3.0], None),
        (1, [1.0, 2.0, 3.0], 1),
    ]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>, label int")
    reasons = {r.point_id: r.reason for r in tables.labeled_reasons(df, 3).collect()}
    assert reasons == {1: None, 2: "null_vector", 3: "wrong_length", 4: "null_element", 5: "nan", 6: "no_label"}
    clean = tables.clean_labeled_points(df, 3).collect()
    assert [r.point_id for r in clean] == [1]


def test_merge_keeps_adds_and_removes_members(spark):
    # made-up membership: 1 is saved, 2 and 4 are new points, 3 is no point any more
    saved = spark.createDataFrame([(1, 2), (3, 1)], "point_id bigint, cluster_id int")
    points = spark.createDataFrame([(1, [0.0, 0.0]), (2, [9.0, 9.0]), (4, [5.0, 5.0])], "point_id bigint, features array<double>")
    centroids = [(1, (0.0, 0.0)), (2, (10.0, 10.0))]
    merged = load_jobs.merge_membership(saved, points, centroids, 2)
    assert sorted(map(tuple, merged.collect())) == [(1, 2, "saved"), (2, 2, "new"), (4, 1, "new")]
    again = load_jobs.merge_membership(merged.select("point_id", "cluster_id"), points, centroids, 2)
    assert sorted(map(tuple, again.collect())) == [(1, 2, "saved"), (2, 2, "saved"), (4, 1, "saved")]


def test_upsert_applied_to_its_own_output_changes_nothing(spark, small_dir):
    out = load_jobs.assign_points_upsert(spark, small_dir)
    rows = {r.point_id: r.cluster_id for r in out.collect()}
    assert out.select("point_id").distinct().count() == out.count()
    # feed the result back as the saved membership: every point keeps its cluster
    saved = out.select("point_id", "cluster_id", F.lit("bkm-k4").alias("run_id"), F.current_timestamp().alias("saved_at"))
    latest = load_jobs.current_membership(saved, "bkm-k4").collect()
    assert {r.point_id: r.cluster_id for r in latest} == rows
