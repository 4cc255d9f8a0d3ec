"""Loading jobs: clean tables with quarantine, membership upkeep, data profiles and the
text-line readers.

Clean loads write two tables to a new output folder: the clean rows (one per id) and
the rejected ids with the first reason found. Every run writes a fresh folder, so a
rerun never overwrites an earlier result and yields the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointflow.functions.vectors import without_negative_zero
from pointflow.jobs.common import LABELED_DIM, MATRIX_DIM, labeled_points, matrix_points, seeds
from pointflow.operators import centroids as C
from pointflow.operators.scaling import apply_scale, fit_scale
from pointflow.session import read_table, run_folder
from pointflow.sources import lines as L
from pointflow.sources import tables
from pointflow.sources.sinks import write_table


def _load_clean(spark: SparkSession, tagged: DataFrame, columns: list[str], name: str) -> DataFrame:
    folder = run_folder(spark, name)
    quarantine = tagged.where(F.col("reason").isNotNull()).select("point_id", "reason").dropDuplicates(["point_id"])
    write_table(quarantine, f"{folder}/quarantine")
    clean = tagged.where(F.col("reason").isNull()).select(*columns).dropDuplicates(["point_id"])
    return write_table(clean, f"{folder}/clean")


def load_clean_matrix_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matrix points (one per id, 13 non-null, non-NaN elements) written to a
    table; rejected ids go to a quarantine table with null_vector, wrong_length,
    null_element or nan."""
    tagged = tables.matrix_reasons(read_table(spark, data_dir, "matrix_points"), MATRIX_DIM)
    return _load_clean(spark, tagged, ["point_id", "batch", "features", "loaded_at"], "clean_matrix_points")


def load_clean_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled points (label and 9 non-null, non-NaN elements) written to a
    table; rejected ids are quarantined with no_label or a vector reason."""
    tagged = tables.labeled_reasons(read_table(spark, data_dir, "labeled_points"), LABELED_DIM)
    return _load_clean(spark, tagged, ["point_id", "source", "features", "label", "loaded_at"], "clean_labeled_points")


def current_membership(saved: DataFrame, run_id: str) -> DataFrame:
    """Latest saved cluster per point of one run (``point_id, cluster_id``): a grouped
    ``max_by`` over save time with a map-side partial aggregate."""
    return (
        saved.where(F.col("run_id") == run_id)
        .groupBy("point_id")
        .agg(F.max_by("cluster_id", "saved_at").alias("cluster_id"))
    )


def merge_membership(saved: DataFrame, points: DataFrame, centroids: Sequence[tuple[int, Sequence[float]]], dim: int) -> DataFrame:
    """The saved membership (``point_id, cluster_id``) brought up to date with ``points``: ``point_id, cluster_id, origin``.

    One full outer join on ``point_id``: saved points keep their cluster ('saved'), points without
    one get the nearest centroid ('new'), and saved ids that are no longer among the points go.
    """
    nearest = C.nearest_centroid("features", centroids, dim).getField("cluster_id")
    both = points.select("point_id", "features").join(saved.withColumnRenamed("cluster_id", "_saved"), "point_id", "full_outer")
    return both.where(F.col("features").isNotNull()).select(
        "point_id",
        F.coalesce(F.col("_saved"), nearest).cast("int").alias("cluster_id"),
        F.when(F.col("_saved").isNotNull(), F.lit("saved")).otherwise(F.lit("new")).alias("origin"),
    )


def assign_points_upsert(spark: SparkSession, data_dir: str, run_id: str = "bkm-k4") -> DataFrame:
    """Bring the four-cluster membership up to date and write it as a new table.

    Both inputs are hash-partitioned on ``point_id`` by their own de-duplication and
    grouping, so the join reuses those partitionings without another shuffle.
    """
    saved = current_membership(read_table(spark, data_dir, "saved_assignments"), run_id)
    merged = merge_membership(saved, matrix_points(spark, data_dir), seeds(spark, data_dir, "matrix-k4", MATRIX_DIM), MATRIX_DIM)
    return write_table(merged, run_folder(spark, "membership", run_id))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors shared by at least two clean labelled points: first id, count, distinct
    labels and all ids ascending. -0.0 and 0.0 compare equal. Vectors are counted first,
    so ids are listed for shared ones only."""
    pts = labeled_points(spark, data_dir).select("point_id", "label", without_negative_zero("features").alias("_v"))
    shared = pts.groupBy("_v").agg(F.count(F.lit(1)).alias("n_points")).where("n_points >= 2")
    groups = pts.join(shared, "_v").groupBy("_v", "n_points").agg(
        F.min("point_id").alias("first_id"),
        F.size(F.collect_set("label")).cast("long").alias("n_labels"),
        F.sort_array(F.collect_list("point_id")).cast("array<bigint>").alias("point_ids"),
    )
    return groups.select("first_id", "n_points", "n_labels", "point_ids")


def standardize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matrix points with every dimension on one scale; the scale is saved as a table."""
    points = matrix_points(spark, data_dir)
    scale = write_table(fit_scale(points, MATRIX_DIM), run_folder(spark, "scale"))
    return apply_scale(points, scale, MATRIX_DIM).select("point_id", "batch", "scaled")


def unseen_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-file lines whose point is in no training file; the others are written to a table of their own."""
    unseen, seen = L.split_seen(_labeled_lines(spark, data_dir))
    write_table(seen, run_folder(spark, "seen_test_lines"))
    return unseen


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension of the clean labelled points: count, min, max and mean, from one
    aggregate over all dimensions (unrolled), then one row per dimension."""
    f = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(LABELED_DIM):
        v = F.get(f, i)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.sum(v).alias(f"s{i}")]
    wide = labeled_points(spark, data_dir).agg(*aggs)
    per_dim = F.array(
        *[
            F.struct(
                F.lit(i).alias("dim"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
                (F.col(f"s{i}") / F.col("n")).alias("mean_value"),
            )
            for i in range(LABELED_DIM)
        ]
    )
    return wide.select("n", F.explode(per_dim).alias("d")).select(
        F.col("d.dim").cast("int").alias("dim"), F.col("n").cast("long"), "d.min_value", "d.max_value", "d.mean_value"
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per (source, label) over every point id (copies once), null labels included."""
    pts = read_table(spark, data_dir, "labeled_points").select("point_id", "source", "label").dropDuplicates(["point_id"])
    return pts.groupBy("source", "label").agg(F.count(F.lit(1)).alias("n"))


# -- text lines ----------------------------------------------------------------------------


def _labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_lines")


def _matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_lines")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled point files as lines with stable 0-based ids in file order."""
    return L.scan_text_lines(_labeled_lines(spark, data_dir))


def read_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled lines as ``id, file_name, features, label`` (ids keep the
    positions of dropped lines)."""
    return L.read_labeled_points(_labeled_lines(spark, data_dir)).select("id", "file_name", "features", "label")


def read_point_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid point-matrix lines as ``id, file_name, features``."""
    return L.read_point_matrix(_matrix_lines(spark, data_dir)).select("id", "file_name", "features")


def filter_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-matrix lines with exactly 13 tab-separated fields."""
    return L.filter_by_width(_matrix_lines(spark, data_dir), 13)


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width-checked point-matrix lines as 64-bit integers, dropping non-integer lines."""
    return L.cast_features(_matrix_lines(spark, data_dir), 13, on_error="drop")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every labelled line, split on runs of space, tab and CR."""
    return L.tokenize_lines(_labeled_lines(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All point-matrix lines and the valid ones."""
    return L.count_lines(_matrix_lines(spark, data_dir)).select(F.col("n_lines").cast("long"), F.col("n_valid").cast("long"))


def validate_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every labelled line (valid, blank, wrong_width, bad_token); the
    non-valid ones are written to a quarantine table."""
    status = L.labeled_line_status(_labeled_lines(spark, data_dir)).select("file_name", "line_no", "line", "status", "n_tokens")
    folder = run_folder(spark, "labeled_lines_quarantine")
    write_table(status.where(F.col("status") != "valid"), folder)
    return status.select("file_name", "line_no", "status", "n_tokens")


def validate_matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every point-matrix line (preamble, valid, blank, wrong_width,
    bad_token); blank, wrong_width and bad_token lines are quarantined."""
    status = L.matrix_line_status(_matrix_lines(spark, data_dir)).select("file_name", "line_no", "line", "status", "n_fields")
    folder = run_folder(spark, "matrix_lines_quarantine")
    write_table(status.where(F.col("status").isin("blank", "wrong_width", "bad_token")), folder)
    return status.select("file_name", "line_no", "status", "n_fields")
