"""Shared inputs of the ready-made jobs.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet file per table
(``<data_dir>/<table>.parquet``). Clean views drop unusable rows and collapse delivered
copies (see :mod:`pointflow.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointflow.session import read_table
from pointflow.sources import tables

MATRIX_DIM = tables.MATRIX_DIM
LABELED_DIM = tables.LABELED_DIM
PLANE_DIM = 2


def scoring_partitions(spark: SparkSession) -> int:
    """Partition count for tables that feed pair scoring: the configured shuffle
    partitions, and never fewer than the cores available."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def matrix_points(spark: SparkSession, data_dir: str, for_scoring: bool = False) -> DataFrame:
    """Clean 13-dimensional matrix points, one row per ``point_id``."""
    parts = scoring_partitions(spark) if for_scoring else None
    return tables.clean_matrix_points(read_table(spark, data_dir, "matrix_points"), partitions=parts)


def labeled_points(spark: SparkSession, data_dir: str, for_scoring: bool = False) -> DataFrame:
    """Clean labelled 9-dimensional training points, one row per ``point_id``.

    ``for_scoring`` spreads them over :func:`scoring_partitions` partitions, for jobs
    that compare every row with many queries."""
    parts = scoring_partitions(spark) if for_scoring else None
    return tables.clean_labeled_points(read_table(spark, data_dir, "labeled_points"), partitions=parts)


def query_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean query points (label may be null), one row per ``query_id``."""
    return tables.clean_query_points(read_table(spark, data_dir, "query_points"))


def plane_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean two-dimensional points with ``features = [x, y]``."""
    return tables.clean_plane_points(read_table(spark, data_dir, "plane_points"))


def seeds(spark: SparkSession, data_dir: str, run_id: str, dim: int):
    """Usable literal centroids ``[(cluster_id, vector)]`` of one run of ``seed_centroids``."""
    return tables.centroid_list(read_table(spark, data_dir, "seed_centroids"), run_id, dim)


def seed_ids(spark: SparkSession, data_dir: str, run_id: str) -> list[int]:
    """Every cluster id of one run of ``seed_centroids``."""
    return tables.run_cluster_ids(read_table(spark, data_dir, "seed_centroids"), run_id)
