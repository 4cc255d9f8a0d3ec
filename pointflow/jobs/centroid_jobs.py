"""Jobs over clean matrix (and plane) points and given centroids.

Unless stated otherwise a point belongs to the nearest centroid of run ``matrix-k3``
(Euclidean distance, ties to the lowest cluster id). The centroids are inlined into the
per-row expression, so assignment is a narrow step after the one shuffle that collapses
delivered copies; per-cluster results are small grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointflow.functions.report import bracketed_row
from pointflow.functions.vectors import euclidean_distance, squared_distance
from pointflow.jobs.common import MATRIX_DIM, PLANE_DIM, matrix_points, plane_points, seed_ids, seeds
from pointflow.operators import centroids as C
from pointflow.operators.sampling import random_box_centroids as box_centroids
from pointflow.operators.sampling import sample_seed_centroids as seed_centroid_rows
from pointflow.session import read_table

MATRIX_RUN = "matrix-k3"
EPSILON = 200.0


def _assigned(spark: SparkSession, data_dir: str, run: str = MATRIX_RUN) -> DataFrame:
    cents = seeds(spark, data_dir, run, MATRIX_DIM)
    return C.assign_nearest(matrix_points(spark, data_dir), cents, MATRIX_DIM)


def assign_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean matrix point with its nearest centroid and the distance to it."""
    return _assigned(spark, data_dir).select("point_id", "batch", "cluster_id", "distance")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vector and size of each cluster (clusters with at least one point)."""
    return C.cluster_means(_assigned(spark, data_dir), MATRIX_DIM).select("cluster_id", "n", "centroid")


def global_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vector of all clean matrix points (null when there are none)."""
    return C.global_mean(matrix_points(spark, data_dir), MATRIX_DIM)


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size and the sum of unsquared distances to its centroid."""
    return C.cluster_costs(_assigned(spark, data_dir)).select("cluster_id", "n", "cost")


def worst_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster a bisecting step would split: highest distance sum, ties to the lowest id."""
    return C.worst_cluster(C.cluster_costs(_assigned(spark, data_dir)))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size and its 1000 smallest member ids, ascending."""
    return C.cluster_members(_assigned(spark, data_dir), limit=1000)


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each given centroid moves after one mean update, and whether it moves
    more than the tolerance (200)."""
    cents = seeds(spark, data_dir, MATRIX_RUN, MATRIX_DIM)
    old = C.centroid_frame(spark, cents)
    new = C.cluster_means(C.assign_nearest(matrix_points(spark, data_dir), cents, MATRIX_DIM), MATRIX_DIM)
    return C.centroid_shift(old, new, MATRIX_DIM, EPSILON).orderBy("cluster_id")


def assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points changing cluster between the given centroids and their first mean update.

    Two jobs: the K means (collected), then one scan computing both assignments."""
    cents = seeds(spark, data_dir, MATRIX_RUN, MATRIX_DIM)
    pts = matrix_points(spark, data_dir).select("point_id", "features")
    means = C.collect_means(C.assign_nearest(pts, cents, MATRIX_DIM, distance_col=None), MATRIX_DIM)
    nxt = C.updated_centroids(cents, means)
    before = C.nearest_centroid("features", cents, MATRIX_DIM).getField("cluster_id")
    after = C.nearest_centroid("features", nxt, MATRIX_DIM).getField("cluster_id")
    return pts.agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if(before != after).alias("n_changed")
    ).select(F.col("n_points").cast("long"), F.col("n_changed").cast("long"))


def sample_seed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct seed centroids by seeded hash order (seed 4096)."""
    return seed_centroid_rows(spark, matrix_points(spark, data_dir), seed=4096)


def random_box_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three seeded integer centroids inside the bounding box of the plane points."""
    return box_centroids(plane_points(spark, data_dir), k=3, seed=200, dim=PLANE_DIM)


def euclidean_distance_to_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every clean matrix point to centroid 1 of run matrix-k3."""
    c1 = dict(seeds(spark, data_dir, MATRIX_RUN, MATRIX_DIM))[1]
    return matrix_points(spark, data_dir).select("point_id", euclidean_distance("features", list(c1), MATRIX_DIM).alias("distance"))


def squared_distance_on_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance over dimensions 1 and 11 to centroid 1 of run matrix-k3."""
    c1 = dict(seeds(spark, data_dir, MATRIX_RUN, MATRIX_DIM))[1]
    return matrix_points(spark, data_dir).select(
        "point_id", squared_distance("features", list(c1), MATRIX_DIM, dims=[1, 11]).alias("d2")
    )


def truncated_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each point to its cluster mean, both truncated toward zero.

    The K means are collected (K rows) and travel as one constant matrix; each point
    reads its own cluster's mean from it by position."""
    assigned = _assigned(spark, data_dir)
    means = C.collect_means(assigned, MATRIX_DIM)
    cents = [(c, v) for c, (_, v) in sorted(means.items())]
    dist = C.distance_to_own_centroid("features", "cluster_id", cents, MATRIX_DIM, truncate=True)
    return assigned.select("point_id", "cluster_id", dist.alias("distance"))


def centroid_distance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean plane point with one distance column per plane centroid."""
    cents = seeds(spark, data_dir, "plane-k3", PLANE_DIM)
    cols = [euclidean_distance("features", list(v), PLANE_DIM).alias(f"distance_from_{cid}") for cid, v in cents]
    return plane_points(spark, data_dir).select("point_id", *cols)


def closest_distance_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean plane point with its nearest plane centroid and the distance to it."""
    cents = seeds(spark, data_dir, "plane-k3", PLANE_DIM)
    a = C.assign_nearest(plane_points(spark, data_dir), cents, PLANE_DIM, cluster_col="closest")
    return a.select("point_id", "closest", "distance")


def assign_split_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide cluster 2 between its kept centroid and child 4 (matrix-k4 centroid 4);
    the new child wins ties."""
    cents = seeds(spark, data_dir, MATRIX_RUN, MATRIX_DIM)
    child = dict(seeds(spark, data_dir, "matrix-k4", MATRIX_DIM))[4]
    assigned = C.assign_nearest(matrix_points(spark, data_dir), cents, MATRIX_DIM, distance_col=None)
    split = C.split_children(assigned, 2, dict(cents)[2], 4, child, MATRIX_DIM)
    return split.select("point_id", "cluster_id")


def attach_cluster_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's cluster with that cluster's stored colour and marker."""
    cents = seeds(spark, data_dir, MATRIX_RUN, MATRIX_DIM)
    assigned = C.assign_nearest(matrix_points(spark, data_dir), cents, MATRIX_DIM, distance_col=None)
    styles = read_table(spark, data_dir, "cluster_styles")
    out = C.attach_attributes(assigned, styles, ["color", "marker"], [c for c, _ in cents])
    return out.select("point_id", "cluster_id", "color", "marker")


def init_cluster_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean matrix point marked unassigned (cluster 0)."""
    return matrix_points(spark, data_dir).select("point_id", "features", F.lit(0).alias("cluster_id"))


def filter_cluster(spark: SparkSession, data_dir: str, cluster: int = 2) -> DataFrame:
    """The clean matrix points whose nearest given centroid is ``cluster``."""
    return _assigned(spark, data_dir).where(F.col("cluster_id") == cluster).select("point_id", "features")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points nearest to each of the six matrix-k6 centroids, empty clusters included."""
    cents = seeds(spark, data_dir, "matrix-k6", MATRIX_DIM)
    assigned = C.assign_nearest(matrix_points(spark, data_dir), cents, MATRIX_DIM, distance_col=None)
    return C.cluster_sizes(assigned, seed_ids(spark, data_dir, "matrix-k6")).orderBy("cluster_id")


def format_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point and its cluster as the report's bracketed integer row."""
    a = _assigned(spark, data_dir)
    return a.select("point_id", "cluster_id", bracketed_row("features", MATRIX_DIM, "cluster_id").alias("line"))


def select_features_label(spark: SparkSession, data_dir: str, label_index: int = 9) -> DataFrame:
    """Slot ``label_index`` as an integer label and the other 12 values as features."""
    keep = [i for i in range(MATRIX_DIM) if i != label_index]
    f = F.col("features")
    return matrix_points(spark, data_dir).select(
        "point_id", F.get(f, label_index).cast("int").alias("label"), F.array(*[F.get(f, i) for i in keep]).alias("features")
    )


def project_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean matrix point and coordinate: ``point_id, dim, value``."""
    pts = matrix_points(spark, data_dir)
    return pts.select("point_id", F.posexplode("features").alias("dim", "value")).select(
        "point_id", F.col("dim").cast("int"), "value"
    )


def distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: exact size and maximum, approximate p50/p90/p99 of the distance to
    the centroid (Greenwald-Khanna summaries merged per cluster; relative rank error
    1/10000, well inside the 1 % allowed)."""
    a = _assigned(spark, data_dir)
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], 10000)
    return a.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("distance").alias("max_distance")
    ).select(
        F.col("cluster_id").cast("int"),
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_distance",
    )


def assignment_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch (null batch included) and cluster: how many points."""
    a = _assigned(spark, data_dir)
    return a.groupBy("batch", "cluster_id").agg(F.count(F.lit(1)).alias("n")).select(
        "batch", F.col("cluster_id").cast("int"), "n"
    )
