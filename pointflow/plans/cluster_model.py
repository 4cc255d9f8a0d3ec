"""Clusterings kept as a table of centroids, to place later points without a new fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointflow.operators import centroids as C
from pointflow.sources.sinks import write_table


def save_model(assigned: DataFrame, dim: int, path: str) -> DataFrame:
    """Write ``cluster_id, n, centroid`` of rows ``(features, cluster_id)``: the mean of each cluster with members."""
    return write_table(C.cluster_means(assigned, dim), path)


def place(spark: SparkSession, path: str, points: DataFrame, dim: int) -> DataFrame:
    """``points`` with the ``cluster_id`` of the model's nearest centroid and the ``distance`` to it.

    Ties go to the lowest id. A model without clusters places no point.
    """
    model = [(r.cluster_id, tuple(r.centroid)) for r in spark.read.parquet(path).orderBy("cluster_id").collect()]
    if not model:
        return C.assign_nearest(points.limit(0), [(0, (0.0,) * dim)], dim)
    return C.assign_nearest(points, model, dim)
