"""Centroid operators: nearest-centroid assignment and per-cluster statistics.

A centroid set has K rows (K is small and bounded), so it travels with the plan as one
constant matrix evaluated by one code-generated expression per row: the points are
never shuffled to be assigned. Per-cluster statistics are one ``groupBy('cluster_id')`` with a map-side
partial aggregate, so only K partial rows per task cross the network.

Ties: :func:`nearest_centroid` picks the lowest cluster id among equal distances unless a
``prefer`` id is given, which then wins ties (the new child in a bisecting split).
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointflow.functions.vectors import element, euclidean_distance, squared_distance

Centroids = Sequence[tuple[int, Sequence[float]]]

EXACT_SUM = "decimal(38,18)"
COST_SCALE = 1_000_000
#: Up to so many centroids, each gets code of its own; more are gone through by one expression.
UNROLLED = 16


def _num(x: float) -> str:
    """A double as Spark SQL text that parses back to exactly the same value."""
    return repr(float(x)) + "D"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def centroid_matrix_sql(features: str, centroids: Centroids, truncate: bool = False) -> str:
    """SQL for all centroid vectors as one ``array<array<double>>`` constant.

    The constant is tied to the row (only produced for a non-null feature vector) so that
    the optimizer does not fold each element into the generated code: the code then does
    not depend on the centroid values, and iterative plans that evaluate new centroids
    every round reuse one compiled stage from Spark's code cache. Truncation of the
    centroids is applied here, once. Many centroids are one text constant, which the
    optimizer reads once, so the plan does not grow with them.
    """
    vectors = [[float(math.trunc(x)) if truncate else float(x) for x in v] for _, v in centroids]
    if len(vectors) > UNROLLED:
        return f"CASE WHEN {_ident(features)} IS NOT NULL THEN from_json('{json.dumps(vectors)}', 'array<array<double>>') END"
    rows = ["array(" + ", ".join(_num(x) for x in v) + ")" for v in vectors]
    return f"CASE WHEN {_ident(features)} IS NOT NULL THEN array({', '.join(rows)}) END"


def _distance_sql(features: str, vector_sql: str, dim: int, truncate: bool, squared: bool) -> str:
    """Distance between the feature vector and a vector expression, dimensions added from
    left to right (the parser builds ``((t0 + t1) + t2) ...``)."""
    f = _ident(features)
    terms = []
    for i in range(dim):
        x = f"get({f}, {i})"
        if truncate:
            x = f"CAST(CAST({x} AS BIGINT) AS DOUBLE)"
        y = f"get({vector_sql}, {i})"
        terms.append(f"(({x} - {y}) * ({x} - {y}))")
    total = " + ".join(terms)
    return f"({total})" if squared else f"sqrt({total})"


def with_centroid_matrix(points: DataFrame, name: str, centroids: Centroids, features: str = "features", truncate: bool = False) -> DataFrame:
    """Add column ``name`` holding the centroid matrix (see :func:`centroid_matrix_sql`)."""
    return points.withColumn(name, F.expr(centroid_matrix_sql(features, centroids, truncate)))


def centroid_distances_sql(
    features: str, centroids: Centroids, dim: int, truncate: bool = False, prefer: int | None = None, squared: bool = False, matrix: str | None = None
) -> str:
    """SQL for an array with a struct ``(distance, tie, cluster_id)`` for each centroid."""
    source = _ident(matrix) if matrix else f"({centroid_matrix_sql(features, centroids, truncate)})"
    if len(centroids) > UNROLLED:
        cid = f"get(from_json('{json.dumps([int(c) for c, _ in centroids])}', 'array<int>'), j)"
        tie = "1" if prefer is None else f"IF({cid} = {int(prefer)}, 0, 1)"
        x = "CAST(CAST(x AS BIGINT) AS DOUBLE)" if truncate else "x"
        # Expressions inside a lambda are interpreted, so this reads each element once.
        d = f"aggregate(zip_with({_ident(features)}, v, (x, y) -> {x} - y), 0D, (s, d) -> s + d * d)"
        d = d if squared else f"sqrt({d})"
        return f"transform({source}, (v, j) -> named_struct('distance', {d}, 'tie', {tie}, 'cluster_id', {cid}))"
    cands = []
    for j, (cid, _vec) in enumerate(centroids):
        d = _distance_sql(features, f"get({source}, {j})", dim, truncate, squared)
        tie = 0 if prefer is not None and cid == prefer else 1
        cands.append(f"named_struct('distance', {d}, 'tie', {tie}, 'cluster_id', {int(cid)})")
    return f"array({', '.join(cands)})"


def nearest_centroid(
    features: str,
    centroids: Centroids,
    dim: int,
    truncate: bool = False,
    prefer: int | None = None,
    squared: bool = False,
    matrix: str | None = None,
) -> Column:
    """Struct ``(distance, tie, cluster_id)`` of the nearest centroid.

    ``array_min`` over ``struct(distance, tie, id)`` orders by distance, then by the tie
    rank (0 for a preferred id), then by id; it is evaluated in generated code. With
    ``matrix`` (a column added by :func:`with_centroid_matrix` for the same centroids)
    the vectors are read from that column; otherwise the constant is inlined. The whole
    expression is built as one SQL text, so building it costs one call into the JVM.
    """
    if not centroids:
        raise ValueError("at least one centroid is required")
    return F.expr(f"array_min({centroid_distances_sql(features, centroids, dim, truncate, prefer, squared, matrix)})")


def distance_to_own_centroid(
    features: str, cluster: str, centroids: Centroids, dim: int, truncate: bool = False, matrix: str | None = None
) -> Column:
    """Distance from each row to the centroid of the cluster it is in (null when its
    cluster has no centroid); the centroid is looked up by position in the matrix."""
    ids = "array(" + ", ".join(str(int(c)) for c, _ in centroids) + ")"
    source = _ident(matrix) if matrix else f"({centroid_matrix_sql(features, centroids, truncate)})"
    pos = f"(CAST(array_position({ids}, {_ident(cluster)}) AS INT) - 1)"
    row = f"(CASE WHEN {pos} >= 0 THEN get({source}, {pos}) END)"
    return F.expr(_distance_sql(features, row, dim, truncate, squared=False))


def assign_nearest(
    points: DataFrame,
    centroids: Centroids,
    dim: int,
    features: str = "features",
    truncate: bool = False,
    prefer: int | None = None,
    cluster_col: str = "cluster_id",
    distance_col: str | None = "distance",
) -> DataFrame:
    """Add the nearest centroid's id (and the distance to it) to every point."""
    m = with_centroid_matrix(points, "_cm", centroids, features, truncate)
    best = nearest_centroid(features, centroids, dim, truncate=truncate, prefer=prefer, matrix="_cm")
    out = m.withColumn("_best", best).withColumn(cluster_col, F.col("_best.cluster_id"))
    if distance_col:
        out = out.withColumn(distance_col, F.col("_best.distance"))
    return out.drop("_best", "_cm")


def reassign_cluster(
    points: DataFrame,
    cluster: int,
    centroids: Centroids,
    dim: int,
    features: str = "features",
    cluster_col: str = "cluster_id",
    truncate: bool = False,
    prefer: int | None = None,
) -> DataFrame:
    """Re-assign only the rows of ``cluster`` to the nearest of ``centroids``.

    Written as a conditional column instead of filter-and-union, so the plan and the
    partitioning stay as they are.
    """
    m = with_centroid_matrix(points, "_cm", centroids, features, truncate)
    best = nearest_centroid(features, centroids, dim, truncate=truncate, prefer=prefer, matrix="_cm")
    return m.withColumn(
        cluster_col, F.when(F.col(cluster_col) == cluster, best.getField("cluster_id")).otherwise(F.col(cluster_col))
    ).drop("_cm")


def split_children(
    points: DataFrame,
    parent: int,
    kept_centroid: Sequence[float],
    new_id: int,
    new_centroid: Sequence[float],
    dim: int,
    features: str = "features",
    cluster_col: str = "cluster_id",
    truncate: bool = False,
) -> DataFrame:
    """Divide the parent's rows: a row moves to ``new_id`` when its distance to the new
    centroid is less than or equal to its distance to the kept one."""
    return reassign_cluster(
        points,
        parent,
        [(parent, kept_centroid), (new_id, new_centroid)],
        dim,
        features=features,
        cluster_col=cluster_col,
        truncate=truncate,
        prefer=new_id,
    )


def mean_columns(features: str, dim: int) -> list[Column]:
    """Per-dimension sums and the row count; the mean is sum / count."""
    return [F.count(F.lit(1)).alias("n")] + [F.sum(element(features, i)).alias(f"_s{i}") for i in range(dim)]


def cluster_means(assigned: DataFrame, dim: int, features: str = "features", cluster_col: str = "cluster_id") -> DataFrame:
    """``cluster_id, n, centroid`` for every cluster with at least one row."""
    agg = assigned.groupBy(cluster_col).agg(*mean_columns(features, dim))
    return agg.select(
        F.col(cluster_col).cast("int").alias("cluster_id"),
        "n",
        F.array(*[(F.col(f"_s{i}") / F.col("n")).alias(f"m{i}") for i in range(dim)]).alias("centroid"),
    )


def global_mean(points: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """``n, centroid`` over all rows; the centroid is null when there are none."""
    agg = points.agg(*mean_columns(features, dim))
    return agg.select(
        "n",
        F.when(F.col("n") > 0, F.array(*[F.col(f"_s{i}") / F.col("n") for i in range(dim)])).alias("centroid"),
    )


def collect_means(
    assigned: DataFrame, dim: int, features: str = "features", cluster_col: str = "cluster_id"
) -> dict[int, tuple[int, tuple[float, ...]]]:
    """Collect the K cluster means to the driver as ``{cluster_id: (n, centroid)}``."""
    rows = cluster_means(assigned, dim, features, cluster_col).collect()
    return {int(r.cluster_id): (int(r.n), tuple(float(x) for x in r.centroid)) for r in rows}


def updated_centroids(previous: Centroids, means: dict[int, tuple[int, tuple[float, ...]]]) -> list[tuple[int, tuple[float, ...]]]:
    """New centroid set: each centroid becomes its cluster's mean; an empty one stays."""
    return [(cid, means[cid][1] if cid in means else tuple(vec)) for cid, vec in previous]


def centroid_frame(spark: SparkSession, centroids: Centroids, column: str = "centroid") -> DataFrame:
    """A K-row DataFrame ``cluster_id, <column>`` from literal centroids."""
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType(), False), T.StructField(column, T.ArrayType(T.DoubleType()), True)]
    )
    return spark.createDataFrame([(int(c), [float(x) for x in v]) for c, v in centroids], schema)


def cluster_costs(assigned: DataFrame, cluster_col: str = "cluster_id", distance_col: str = "distance") -> DataFrame:
    """``cluster_id, n, cost, cost_key`` per cluster.

    ``cost`` is the sum of (unsquared) distances, added exactly as decimals so that it
    does not depend on partitioning; ``cost_key`` sums every distance rounded down to a
    multiple of 1e-6 and is what comparisons between clusters use.
    """
    d = F.col(distance_col)
    return assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(d.cast(EXACT_SUM)).cast("double").alias("cost"),
        F.sum(F.floor(d * F.lit(float(COST_SCALE))).cast("decimal(38,0)")).alias("cost_key"),
    ).withColumnRenamed(cluster_col, "cluster_id")


def worst_cluster(costs: DataFrame) -> DataFrame:
    """The cluster with the highest cost key; ties go to the lowest id."""
    best = F.max_by(F.struct("cluster_id", "cost"), F.struct(F.col("cost_key"), -F.col("cluster_id")))
    return costs.agg(best.alias("w")).select(F.col("w.cluster_id").cast("int").alias("cluster_id"), F.col("w.cost").alias("cost"))


def cluster_sizes(assigned: DataFrame, cluster_ids: Sequence[int], cluster_col: str = "cluster_id") -> DataFrame:
    """``cluster_id, n`` for every id in ``cluster_ids``, zero for empty clusters."""
    spark = assigned.sparkSession
    ids = spark.createDataFrame([(int(c),) for c in cluster_ids], "cluster_id int")
    counts = assigned.groupBy(F.col(cluster_col).cast("int").alias("cluster_id")).agg(F.count(F.lit(1)).alias("n"))
    return ids.join(F.broadcast(counts), "cluster_id", "left").select(
        "cluster_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def cluster_members(assigned: DataFrame, limit: int = 1000, id_col: str = "point_id", cluster_col: str = "cluster_id") -> DataFrame:
    """``cluster_id, n, members``: the size and the ``limit`` smallest member ids, sorted.

    The per-cluster limit is applied before the shuffle (partial top-k per task), so a
    cluster holding most rows never gathers more than ``limit`` ids per task.
    """
    from pyspark.sql import Window

    sizes = assigned.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(cluster_col).orderBy(F.col(id_col))
    first = assigned.select(cluster_col, id_col).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit)
    lists = first.groupBy(cluster_col).agg(F.sort_array(F.collect_list(id_col)).alias("members"))
    return sizes.join(lists, cluster_col).select(
        F.col(cluster_col).cast("int").alias("cluster_id"), "n", F.col("members").cast("array<bigint>").alias("members")
    )


def centroid_shift(old: DataFrame, new: DataFrame, dim: int, epsilon: float) -> DataFrame:
    """``cluster_id, shift, moved`` joining two centroid tables on ``cluster_id``.

    A centroid missing from ``new`` (an empty cluster) keeps its old value.
    """
    o = old.select("cluster_id", F.col("centroid").alias("_old"))
    n = new.select("cluster_id", F.col("centroid").alias("_new"))
    j = o.join(F.broadcast(n), "cluster_id", "left").withColumn("_new", F.coalesce("_new", "_old"))
    shift = euclidean_distance("_old", "_new", dim)
    return j.select(F.col("cluster_id").cast("int"), shift.alias("shift")).withColumn(
        "moved", F.col("shift") > F.lit(float(epsilon))
    )


def attach_attributes(
    assigned: DataFrame,
    styles: DataFrame,
    columns: Sequence[str],
    cluster_ids: Sequence[int],
    cluster_col: str = "cluster_id",
) -> DataFrame:
    """Left-join per-cluster attributes (a colour, a marker) onto assigned rows.

    The lookup is keyed by a unique cluster id and first restricted to the K ids that can
    occur, so at most K rows are broadcast whatever the size of the style table.
    """
    look = styles.where(F.col("cluster_id").isin([int(c) for c in cluster_ids])).select(
        F.col("cluster_id").alias("_cid"), *columns
    )
    return assigned.join(F.broadcast(look), F.col(cluster_col) == F.col("_cid"), "left").drop("_cid")
