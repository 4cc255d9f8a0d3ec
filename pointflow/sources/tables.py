"""Loaders that turn delivered point tables into clean, one-row-per-id DataFrames.

Delivered tables may hold a row twice (identical copies share an id), null or ragged
vectors, null or NaN elements and missing labels. Each loader

1. filters rows to clean vectors first (a narrow, per-row step that Spark fuses into the
   scan's code-generated stage), then
2. keeps one row per id with ``dropDuplicates``: one hash shuffle on the id with a
   map-side partial aggregate, so copies are collapsed before they cross the network.

``*_with_reasons`` variants tag every row with the first problem found, which the load
jobs write to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.functions.vectors import is_clean_vector, validate_vectors, vector_problem

MATRIX_DIM = 13
LABELED_DIM = 9


def matrix_reasons(points: DataFrame, dim: int = MATRIX_DIM) -> DataFrame:
    """Matrix points with ``reason``: null for clean rows, else why the row is rejected."""
    return points.withColumn("reason", vector_problem("features", dim))


def labeled_reasons(points: DataFrame, dim: int = LABELED_DIM) -> DataFrame:
    """Labelled points with ``reason`` (``no_label`` first, then the vector checks)."""
    return points.withColumn(
        "reason", F.when(F.col("label").isNull(), F.lit("no_label")).otherwise(vector_problem("features", dim))
    )


def one_per_id(rows: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Collapse identical copies to one row per ``key``.

    Without ``partitions`` the de-duplication aggregates partially in every task before
    its shuffle, so an id delivered very many times sends at most one row per task.
    With ``partitions`` the rows are hash-partitioned on the key into exactly that many
    partitions and the de-duplication reuses that one shuffle (a count that adaptive
    execution keeps): compute-heavy consumers such as pair scoring use it so that a small
    table is still worked on by all cores instead of one coalesced task. Copies of an id
    then meet in one task, where the sort-based de-duplication handles them in one pass.
    """
    if partitions:
        rows = rows.repartition(int(partitions), key)
    return rows.dropDuplicates([key])


def clean_matrix_points(points: DataFrame, dim: int = MATRIX_DIM, partitions: int | None = None) -> DataFrame:
    """One row per ``point_id`` with a clean ``dim``-element vector; columns unchanged."""
    return one_per_id(points.where(is_clean_vector("features", dim)), "point_id", partitions)


def clean_labeled_points(points: DataFrame, dim: int = LABELED_DIM, partitions: int | None = None) -> DataFrame:
    """One row per ``point_id`` with a label and a clean ``dim``-element vector."""
    return one_per_id(points.where(F.col("label").isNotNull() & is_clean_vector("features", dim)), "point_id", partitions)


def clean_query_points(queries: DataFrame, dim: int = LABELED_DIM) -> DataFrame:
    """One row per ``query_id`` with a clean vector; the label may be null."""
    return queries.where(is_clean_vector("features", dim)).dropDuplicates(["query_id"])


def clean_plane_points(points: DataFrame) -> DataFrame:
    """One row per ``point_id`` with both coordinates, packed into ``features``."""
    return (
        points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .dropDuplicates(["point_id"])
        .withColumn("features", F.array(F.col("x").cast("double"), F.col("y").cast("double")))
    )


MAX_CENTROIDS = 10_000


def _run_rows(seeds: DataFrame, run_id: str) -> list[tuple[int, tuple | None]]:
    run = seeds.where(F.col("run_id") == run_id).select("cluster_id", "centroid")
    rows = run.limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"run {run_id!r} has more than {MAX_CENTROIDS} centroids")
    if not rows:
        raise ValueError(f"run {run_id!r} has no centroids")
    return sorted((int(r.cluster_id), None if r.centroid is None else tuple(r.centroid)) for r in rows)


def run_cluster_ids(seeds: DataFrame, run_id: str) -> list[int]:
    """Every cluster id of a run, usable centroid or not."""
    return [cid for cid, _ in _run_rows(seeds, run_id)]


def centroid_list(seeds: DataFrame, run_id: str, dim: int, invalid: str = "skip") -> list[tuple[int, tuple[float, ...]]]:
    """The centroids of one run as ``[(cluster_id, vector), ...]`` ordered by id.

    A centroid set is small by construction (K rows), so it is collected to the driver and
    inlined into expressions; the size is checked before collecting. A null, NaN or
    ragged centroid can attract no point: with ``invalid='skip'`` it is left out (a job
    listing every id still reports it, empty), with ``'fail'`` it is an error. A run
    without any usable centroid is always an error.
    """
    rows = _run_rows(seeds, run_id)
    usable = []
    for cid, v in rows:
        try:
            validate_vectors([(cid, v)], dim, f"centroid of run {run_id!r}")
        except ValueError:
            if invalid == "fail":
                raise
            continue
        usable.append((cid, tuple(float(x) for x in v)))
    if not usable:
        raise ValueError(f"run {run_id!r} has no usable {dim}-element centroid")
    return usable
