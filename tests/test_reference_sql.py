"""Every job with a reference statement returns exactly what the DuckDB SQL returns."""

from __future__ import annotations

import pytest
from oracle import compare

from pointflow.jobs import centroid_jobs as cj
from pointflow.jobs import centroid_sql as cs
from pointflow.jobs import knn_jobs as kj
from pointflow.jobs import knn_sql as ks
from pointflow.jobs import load_jobs as lj
from pointflow.jobs import load_sql as ls
from pointflow.jobs import clustering_jobs as clj
from pointflow.jobs import stream_jobs as sj

CASES = {
    "assign_nearest_centroid": (cj.assign_nearest_centroid, cs.ASSIGN_NEAREST_CENTROID_SQL),
    "cluster_centroids": (cj.cluster_centroids, cs.CLUSTER_CENTROIDS_SQL),
    "global_centroid": (cj.global_centroid, cs.GLOBAL_CENTROID_SQL),
    "cluster_cost": (cj.cluster_cost, cs.CLUSTER_COST_SQL),
    "worst_cluster": (cj.worst_cluster, cs.WORST_CLUSTER_SQL),
    "cluster_members": (cj.cluster_members, cs.CLUSTER_MEMBERS_SQL),
    "centroid_shift": (cj.centroid_shift, cs.CENTROID_SHIFT_SQL),
    "assignment_changes": (cj.assignment_changes, cs.ASSIGNMENT_CHANGES_SQL),
    "sample_seed_centroids": (cj.sample_seed_centroids, cs.SAMPLE_SEED_CENTROIDS_SQL),
    "random_box_centroids": (cj.random_box_centroids, cs.RANDOM_BOX_CENTROIDS_SQL),
    "euclidean_distance": (cj.euclidean_distance_to_centroid, cs.EUCLIDEAN_DISTANCE_SQL),
    "squared_distance": (cj.squared_distance_on_dims, cs.SQUARED_DISTANCE_SQL),
    "truncated_distance": (cj.truncated_distance, cs.TRUNCATED_DISTANCE_SQL),
    "centroid_distance_columns": (cj.centroid_distance_columns, cs.CENTROID_DISTANCE_COLUMNS_SQL),
    "closest_distance_column": (cj.closest_distance_column, cs.CLOSEST_DISTANCE_COLUMN_SQL),
    "assign_split_children": (cj.assign_split_children, cs.ASSIGN_SPLIT_CHILDREN_SQL),
    "attach_cluster_attributes": (cj.attach_cluster_attributes, cs.ATTACH_CLUSTER_ATTRIBUTES_SQL),
    "init_cluster_column": (cj.init_cluster_column, cs.INIT_CLUSTER_COLUMN_SQL),
    "filter_cluster": (cj.filter_cluster, cs.FILTER_CLUSTER_SQL),
    "cluster_sizes": (cj.cluster_sizes, cs.CLUSTER_SIZES_SQL),
    "format_report_lines": (cj.format_report_lines, cs.FORMAT_REPORT_LINES_SQL),
    "select_features_label": (cj.select_features_label, cs.SELECT_FEATURES_LABEL_SQL),
    "project_dimension": (cj.project_dimension, cs.PROJECT_DIMENSION_SQL),
    "assignment_counts_by_batch": (cj.assignment_counts_by_batch, cs.ASSIGNMENT_COUNTS_BY_BATCH_SQL),
    "write_cluster_report": (clj.write_cluster_report, cs.WRITE_CLUSTER_REPORT_SQL),
    "assign_centroid_stream": (sj.assign_centroid_stream, cs.ASSIGN_CENTROID_STREAM_SQL),
    "pairwise_distances": (kj.pairwise_distances, ks.PAIRWISE_DISTANCES_SQL),
    "knn_join": (kj.knn_join, ks.KNN_JOIN_SQL),
    "neighbor_votes": (kj.neighbor_votes, ks.NEIGHBOR_VOTES_SQL),
    "top_k_nearest": (kj.top_k_nearest, ks.TOP_K_NEAREST_SQL),
    "knn_classify": (kj.knn_classify, ks.KNN_CLASSIFY_SQL),
    "knn_evaluate_holdout": (kj.knn_evaluate_holdout, ks.KNN_EVALUATE_HOLDOUT_SQL),
    "write_knn_report": (kj.write_knn_report, ks.WRITE_KNN_REPORT_SQL),
    "knn_evaluate_resubstitution": (kj.knn_evaluate_resubstitution, ks.KNN_EVALUATE_RESUBSTITUTION_SQL),
    "train_test_split": (kj.train_test_split, ks.TRAIN_TEST_SPLIT_SQL),
    "knn_evaluate_random_split": (kj.knn_evaluate_random_split, ks.KNN_EVALUATE_RANDOM_SPLIT_SQL),
    "knn_classify_probe": (kj.knn_classify_probe, ks.KNN_CLASSIFY_PROBE_SQL),
    "knn_accuracy_by_k": (kj.knn_accuracy_by_k, ks.KNN_ACCURACY_BY_K_SQL),
    "knn_confusion_matrix": (kj.knn_confusion_matrix, ks.KNN_CONFUSION_MATRIX_SQL),
    "knn_per_class_recall": (kj.knn_per_class_recall, ks.KNN_PER_CLASS_RECALL_SQL),
    "knn_self_join": (kj.knn_self_join, ks.KNN_SELF_JOIN_SQL),
    "knn_self_join_exclusive": (kj.knn_self_join_exclusive, ks.KNN_SELF_JOIN_EXCLUSIVE_SQL),
    "knn_label_audit": (kj.knn_label_audit, ks.KNN_LABEL_AUDIT_SQL),
    "knn_resubstitution_report": (kj.knn_resubstitution_report, ks.KNN_RESUBSTITUTION_REPORT_SQL),
    "knn_holdout_report": (kj.knn_holdout_report, ks.KNN_HOLDOUT_REPORT_SQL),
    "knn_random_split_report": (kj.knn_random_split_report, ks.KNN_RANDOM_SPLIT_REPORT_SQL),
    "knn_probe_report": (kj.knn_probe_report, ks.KNN_PROBE_REPORT_SQL),
    "knn_classify_stream": (sj.knn_classify_stream, ks.KNN_CLASSIFY_STREAM_SQL),
    "load_clean_matrix_points": (lj.load_clean_matrix_points, ls.LOAD_CLEAN_MATRIX_POINTS_SQL),
    "load_clean_labeled_points": (lj.load_clean_labeled_points, ls.LOAD_CLEAN_LABELED_POINTS_SQL),
    "assign_points_upsert": (lj.assign_points_upsert, ls.ASSIGN_POINTS_UPSERT_SQL),
    "duplicate_vectors": (lj.duplicate_vectors, ls.DUPLICATE_VECTORS_SQL),
    "feature_ranges": (lj.feature_ranges, ls.FEATURE_RANGES_SQL),
    "label_distribution": (lj.label_distribution, ls.LABEL_DISTRIBUTION_SQL),
    "scan_text_lines": (lj.scan_text_lines, ls.SCAN_TEXT_LINES_SQL),
    "tokenize_lines": (lj.tokenize_lines, ls.TOKENIZE_LINES_SQL),
    "read_labeled_points": (lj.read_labeled_points, ls.READ_LABELED_POINTS_SQL),
    "read_point_matrix": (lj.read_point_matrix, ls.READ_POINT_MATRIX_SQL),
    "filter_by_width": (lj.filter_by_width, ls.FILTER_BY_WIDTH_SQL),
    "cast_features": (lj.cast_features, ls.CAST_FEATURES_SQL),
    "row_count": (lj.row_count, ls.ROW_COUNT_SQL),
    "unseen_test_lines": (lj.unseen_test_lines, ls.UNSEEN_TEST_LINES_SQL),
    "validate_labeled_lines": (lj.validate_labeled_lines, ls.VALIDATE_LABELED_LINES_SQL),
    "validate_matrix_lines": (lj.validate_matrix_lines, ls.VALIDATE_MATRIX_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, odd_dir), odd_dir, sql) == []


@pytest.mark.parametrize("name", ["knn_classify", "worst_cluster", "cluster_members", "scan_text_lines", "knn_self_join", "knn_label_audit"])
def test_matches_reference_sql_small(spark, small_dir, name):
    if name not in CASES:
        pytest.skip("no reference statement")
    job, sql = CASES[name]
    assert compare(job(spark, small_dir), small_dir, sql) == []
