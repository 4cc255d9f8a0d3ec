"""Jobs that remember earlier runs, on tables that change between the runs."""

from __future__ import annotations

import os
import shutil

import pytest

from pointflow.jobs import clustering_jobs, stream_jobs
from pointflow.sources.lines import cast_features, count_lines


@pytest.fixture
def growing_dir(spark, small_dir, tmp_path):
    """A data folder whose ``matrix_points`` is a folder of part files holding half of the ids."""
    for name in ("seed_centroids",):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    points = spark.read.parquet(os.path.join(small_dir, "matrix_points.parquet"))
    path = str(tmp_path / "matrix_points.parquet")
    points.where("point_id % 2 = 0").repartition(3).write.parquet(path)
    return str(tmp_path), lambda: points.where("point_id % 2 = 1").write.mode("append").parquet(path)


def test_stream_reads_part_files_and_later_ones_once(spark, growing_dir, small_dir):
    from pointflow.jobs.centroid_jobs import assign_nearest_centroid

    folder, grow = growing_dir
    for _ in range(2):
        found = stream_jobs.assign_centroid_stream(spark, folder).select("point_id", "cluster_id").collect()
        expected = assign_nearest_centroid(spark, folder).select("point_id", "cluster_id").collect()
        assert sorted(found) == sorted(expected)
        grow()


def test_stream_starts_anew_after_its_file_or_centroids_change(spark, small_dir, data_root, tmp_path):
    from pointflow.jobs.centroid_jobs import assign_nearest_centroid

    def put(table, source):
        shutil.copyfile(os.path.join(source, f"{table}.parquet"), tmp_path / f"{table}.parquet")
        spark.catalog.refreshByPath(str(tmp_path))

    put("seed_centroids", small_dir)
    put("matrix_points", small_dir)
    seeds = spark.read.parquet(os.path.join(small_dir, "seed_centroids.parquet")).toPandas()
    counts = []
    for change in (None, lambda: put("matrix_points", os.path.join(data_root, "sf0.01")), lambda: seeds[::-1].assign(cluster_id=8 - seeds.cluster_id[::-1]).to_parquet(tmp_path / "seed_centroids.parquet")):
        if change:
            change()
        found = stream_jobs.assign_centroid_stream(spark, str(tmp_path)).select("point_id", "cluster_id").collect()
        assert sorted(found) == sorted(assign_nearest_centroid(spark, str(tmp_path)).select("point_id", "cluster_id").collect())
        counts.append(len(found))
    assert counts[0] < counts[1] == counts[2]


def test_resumed_clustering_follows_a_changed_table(spark, growing_dir):
    folder, grow = growing_dir
    before = clustering_jobs.bisecting_kmeans_resume(spark, folder).count()
    grow()
    after = sorted(clustering_jobs.bisecting_kmeans_resume(spark, folder).select("point_id", "cluster_id").collect())
    assert len(after) > before
    assert after == sorted(clustering_jobs.bisecting_kmeans(spark, folder).select("point_id", "cluster_id").collect())


def test_stray_line_ends_and_oversized_integers(spark):
    """Lines corrupted for the test: a control character after a digit, and a number over 64 bits."""
    good = "\t".join("1234567890123"[i] for i in range(13))
    lines = [good, good + "\r", good + "\r\r", good + "\u0085", good.replace("5", "5\r", 1), good.replace("5", "9" * 30, 1)]
    table = spark.createDataFrame([("a", i + 3, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    assert [r.line_no for r in cast_features(table, on_error="drop").orderBy("line_no").collect()] == [3, 4]
    assert count_lines(table).first().n_valid == 3
