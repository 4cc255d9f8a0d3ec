"""Clustering jobs: Lloyd k-means, two-means, bisecting k-means and their reports.

Every iterative job persists its points once, runs one aggregate job per round (K rows
back to the driver) and saves its result to the session's checkpoint folder or to a
new output folder, so no lineage grows with the number of rounds.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointflow import __version__
from pointflow.functions.report import bracketed_row, cluster_size_line
from pointflow.jobs.common import LABELED_DIM, MATRIX_DIM, PLANE_DIM, labeled_points, matrix_points, plane_points, seed_ids, seeds
from pointflow.operators import centroids as C
from pointflow.operators.sampling import seed_pair
from pointflow.operators.silhouette import silhouette
from pointflow.plans.bisecting import BisectingKMeans, BisectingResult
from pointflow.plans.cluster_model import place, save_model
from pointflow.plans.kmeans import kmeans_until_stable as lloyd
from pointflow.plans.kmeans import kmeans_until_tolerance as tolerance_two_means
from pointflow.session import checkpoint_root, output_path, read_table, run_folder
from pointflow.sources.lines import read_point_matrix
from pointflow.sources.sinks import write_lines, write_table

EPSILON = 200.0
MAX_ITERS = 3
ROOT_SEED = 4096
SPLIT_SEED = 2


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_points(spark, data_dir).select("point_id", "features")


def _bisecting(k: int, mode: str = "refine", id_col: str = "point_id") -> BisectingKMeans:
    if mode == "single":
        return BisectingKMeans(k, MATRIX_DIM, EPSILON, 0, ROOT_SEED, SPLIT_SEED, mode="single", truncate=True, id_col=id_col)
    return BisectingKMeans(k, MATRIX_DIM, EPSILON, MAX_ITERS, ROOT_SEED, SPLIT_SEED, mode="refine", id_col=id_col)


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd's k-means from the three matrix-k3 centroids until no point changes
    cluster (at most 100 updates): ``point_id, cluster_id``."""
    cents = seeds(spark, data_dir, "matrix-k3", MATRIX_DIM)
    return lloyd(_points(spark, data_dir), cents, MATRIX_DIM, max_iters=100).assignment


def kmeans_centroid_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round of :func:`kmeans_until_stable`, to audit its convergence: ``round,
    cluster_id, centroid, n_changed``. Round 0 assigns points to the given centroids;
    ``n_changed`` counts the points of all clusters that left theirs, null in round 0."""
    cents = seeds(spark, data_dir, "matrix-k3", MATRIX_DIM)
    trace = lloyd(_points(spark, data_dir), cents, MATRIX_DIM, max_iters=100).trace
    rows = [(i, c, list(v), changed) for i, (centroids, changed) in enumerate(trace) for c, v in centroids]
    return spark.createDataFrame(rows, "round int, cluster_id int, centroid array<double>, n_changed bigint")


def kmeans_until_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-means from hash-sampled seeds (seed 4096) until the centroids move by at most
    200, with at most three extra rounds: ``point_id, cluster_id``."""
    pts = _points(spark, data_dir)
    pair = seed_pair(pts, ROOT_SEED)
    return tolerance_two_means(pts, pair, MATRIX_DIM, EPSILON, MAX_ITERS).assignment


def bisect_worst_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bisecting step on the clustering given by the matrix-k3 centroids: split the
    costliest cluster holding two distinct vectors into its id and 4, then move both
    children to their means and re-divide the parent's points (ties to the lower id)."""
    cents = seeds(spark, data_dir, "matrix-k3", MATRIX_DIM)
    assigned = C.assign_nearest(_points(spark, data_dir), cents, MATRIX_DIM).persist()
    try:
        costs = C.cluster_costs(assigned)
        distinct = assigned.groupBy("cluster_id").agg(
            (F.min(F.transform("features", lambda x: x + F.lit(0.0))) != F.max(F.transform("features", lambda x: x + F.lit(0.0)))).alias("ok")
        )
        rows = costs.join(distinct, "cluster_id").where("ok").collect()
        if not rows:
            return assigned.select("point_id", "cluster_id")
        parent = int(max(rows, key=lambda r: (r.cost_key, -r.cluster_id)).cluster_id)
        new_id = len(cents) + 1
        parent_rows = assigned.where(F.col("cluster_id") == parent)
        (_, v_keep), (_, v_new) = seed_pair(parent_rows, SPLIT_SEED)
        divided = C.split_children(assigned, parent, v_keep, new_id, v_new, MATRIX_DIM)
        means = C.collect_means(divided.where(F.col("cluster_id").isin(parent, new_id)), MATRIX_DIM)
        children = C.updated_centroids([(parent, v_keep), (new_id, v_new)], means)
        nearer = C.nearest_centroid("features", children, MATRIX_DIM).getField("cluster_id")
        out = divided.withColumn(
            "cluster_id", F.when(F.col("cluster_id").isin(parent, new_id), nearer).otherwise(F.col("cluster_id"))
        )
        checkpoint_root(spark)
        return out.select("point_id", "cluster_id").checkpoint(eager=True)
    finally:
        assigned.unpersist()


def bisecting_kmeans(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Bisecting k-means with refined two-means splits into 3 clusters:
    ``point_id, cluster_id``."""
    return _bisecting(k).fit(_points(spark, data_dir)).assignment


def bisecting_kmeans_single_pass(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Single-pass bisecting k-means (one mean update per split, truncated distances,
    parent rows re-assigned against all centroids) into 4 clusters."""
    return _bisecting(k, "single").fit(_points(spark, data_dir)).assignment


def bisecting_kmeans_truncated_costs(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Costs per cluster of the single-pass and the refined clustering, side by side.

    ``method, cluster_id, n, cost, int_cost``: ``cost`` adds up the distances between the
    points and the centroid that the method set last, both truncated toward zero;
    ``int_cost`` adds up only the whole part of each distance.
    """
    parts = []
    for method, mode in (("single_pass", ["single"]), ("refined", [])):
        result = _bisecting(k, *mode).fit(_points(spark, data_dir))
        placed = result.membership_at(max(0, len(result.history) - 1))
        away = C.distance_to_own_centroid("features", "cluster_id", sorted(result.centroids.items()), MATRIX_DIM, truncate=True)
        costs = placed.select(F.col("cluster_id").cast("int"), away.alias("_d")).groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("_d").cast(C.EXACT_SUM)).cast("double").alias("cost"),
            F.sum(F.floor("_d")).cast("long").alias("int_cost"),
        )
        parts.append(costs.select(F.lit(method).alias("method"), "cluster_id", "n", "cost", "int_cost"))
    return parts[0].union(parts[1])


def _total_cost(assigned: DataFrame, dim: int = MATRIX_DIM) -> float:
    """Sum over rows of the distance to the mean of their cluster (exact decimal sum)."""
    means = C.collect_means(assigned, dim)
    d = C.distance_to_own_centroid("features", "cluster_id", [(c, v) for c, (_, v) in sorted(means.items())], dim)
    row = assigned.agg(F.sum(d.cast(C.EXACT_SUM)).cast("double").alias("c")).collect()[0]
    return float(row.c or 0.0)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 6) -> DataFrame:
    """Total cost of bisecting k-means for K = 2..6 from a single run to K = 6: the
    clustering for K is the state after the first K - 1 two-means calls."""
    result = _bisecting(k_max).fit(_points(spark, data_dir))
    steps = len(result.history)
    out = []
    for k in range(k_min, k_max + 1):
        step = min(k - 2, steps - 1) if steps else 0
        saved = result.membership_at(step)
        n_clusters = saved.select("cluster_id").distinct().count()
        out.append((k, int(n_clusters), _total_cost(saved)))
    return spark.createDataFrame(out, "k int, n_clusters int, total_cost double")


def silhouette_by_k(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 6) -> DataFrame:
    """How well separated the clusters of bisecting k-means are for K = 2..6, from a
    single run to K = 6: ``k, n_clusters, silhouette``."""
    result = _bisecting(k_max).fit(_points(spark, data_dir))
    steps = len(result.history)
    rows = [(k, *silhouette(result.membership_at(min(k - 2, steps - 1) if steps else 0), MATRIX_DIM)) for k in range(k_min, k_max + 1)]
    return spark.createDataFrame(rows, "k int, n_clusters int, silhouette double")


def cluster_model_apply(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Save the bisecting k-means clusters of the matrix points as a model, and place every
    valid line of the point-matrix files by it: ``file_name, line_no, cluster_id, distance``."""
    result = _bisecting(k).fit(_points(spark, data_dir))
    path = run_folder(spark, "cluster_model")
    save_model(result.membership_at(result.history[-1].step if result.history else 0), MATRIX_DIM, path)
    lines = read_point_matrix(read_table(spark, data_dir, "matrix_lines"), with_ids=False)
    return place(spark, path, lines, MATRIX_DIM).select("file_name", "line_no", "cluster_id", "distance")


def bisecting_split_tree(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The two-means calls of bisecting k-means for K = 4, in order, with sizes."""
    result = _bisecting(k).fit(_points(spark, data_dir))
    rows = [(r.step, r.parent_id, r.new_id, r.parent_size, r.kept_size, r.new_size) for r in result.history]
    return spark.createDataFrame(
        rows, "step int, parent_id int, new_id int, parent_size bigint, kept_size bigint, new_size bigint"
    )


def profile_clusters(assigned: DataFrame, dim: int) -> DataFrame:
    """``cluster_id, n, centroid, cost, max_distance`` of rows ``(features, cluster_id)``."""
    means = C.collect_means(assigned, dim)
    d = C.distance_to_own_centroid("features", "cluster_id", [(c, v) for c, (_, v) in sorted(means.items())], dim)
    stats = assigned.withColumn("_d", d).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_d").cast(C.EXACT_SUM)).cast("double").alias("cost"),
        F.max("_d").alias("max_distance"),
    )
    cents = C.centroid_frame(assigned.sparkSession, [(c, v) for c, (_, v) in sorted(means.items())])
    return stats.join(F.broadcast(cents), "cluster_id").select(
        F.col("cluster_id").cast("int"), "n", "centroid", "cost", "max_distance"
    )


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Size, mean, distance sum and largest distance of each bisecting k-means cluster."""
    pts = _points(spark, data_dir)
    result = _bisecting(k).fit(pts)
    members = result.membership_at(result.history[-1].step if result.history else 0)
    return profile_clusters(members, MATRIX_DIM)


def cluster_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means of the clean labelled points from the seven labeled-k7 centroids, then per
    cluster its majority class (ties to the lowest label) and purity."""
    pts = labeled_points(spark, data_dir).select("point_id", "label", "features")
    cents = seeds(spark, data_dir, "labeled-k7", LABELED_DIM)
    assignment = lloyd(pts, cents, LABELED_DIM, max_iters=100).assignment
    labelled = assignment.join(pts.select("point_id", "label"), "point_id")
    per_label = labelled.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("c"))
    return per_label.groupBy("cluster_id").agg(
        F.sum("c").alias("n"), F.max_by("label", F.struct(F.col("c"), -F.col("label"))).alias("majority_label"), F.max("c").alias("top")
    ).select(F.col("cluster_id").cast("int"), F.col("n").cast("long"), F.col("majority_label").cast("int"), (F.col("top") / F.col("n")).alias("purity"))


def plane_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means of the plane points from the plane-k3 centroids until stable, with each
    cluster's display colour: ``point_id, cluster_id, color``."""
    cents = seeds(spark, data_dir, "plane-k3", PLANE_DIM)
    pts = plane_points(spark, data_dir).select("point_id", "features")
    assignment = lloyd(pts, cents, PLANE_DIM, max_iters=99).assignment
    styles = read_table(spark, data_dir, "cluster_styles")
    out = C.attach_attributes(assignment, styles, ["color"], [c for c, _ in cents])
    return out.select("point_id", F.col("cluster_id").cast("int"), "color")


def _resume_folder(spark: SparkSession, points: DataFrame, k: int) -> str:
    """The state belongs to these points and parameters: changed points start anew, wherever they are stored."""
    row = F.xxhash64("point_id", "features")
    content = tuple(points.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).first())
    params = f"{content}|refine|{k}|{EPSILON}|{MAX_ITERS}|{ROOT_SEED}|{SPLIT_SEED}|{__version__}"
    key = hashlib.md5(params.encode()).hexdigest()[:16]
    return output_path(spark, "bisecting_kmeans_resume", key)


def bisecting_kmeans_resumable(
    spark: SparkSession, data_dir: str, k: int = 3, state_dir: str | None = None, stop_after: int | None = None
) -> BisectingResult:
    """Bisecting k-means that saves membership and centroids after the root and after
    every split in ``state_dir`` and, when restarted, continues from the last saved
    split. The default folder is derived from the points and the parameters."""
    points = _points(spark, data_dir)
    folder = state_dir or _resume_folder(spark, points, k)
    return _bisecting(k).fit(points, state_dir=folder, stop_after=stop_after)


def bisecting_kmeans_resume(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Resumable bisecting k-means; the final membership is also written to a table."""
    result = bisecting_kmeans_resumable(spark, data_dir, k)
    return write_table(result.assignment, f"{result.state_dir}/final/{uuid.uuid4().hex}")


def _matrix_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_point_matrix(read_table(spark, data_dir, "matrix_lines"), with_ids=True)


def bisecting_kmeans_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster every valid point-matrix line (ids in file order) by bisecting k-means
    with refinement into 3 clusters; save one size line per cluster 1..3."""
    lines = _matrix_line_points(spark, data_dir).persist()
    try:
        result = _bisecting(k, id_col="id").fit(lines.select("id", "features"))
        members = lines.select("id", "file_name", "line_no").join(result.assignment, "id")
        sizes = C.cluster_sizes(result.assignment, range(1, k + 1))
        write_lines(sizes.orderBy("cluster_id").select(cluster_size_line("cluster_id", "n").alias("line")), run_folder(spark, "bisecting_kmeans_report"))
        out = members.select("file_name", "line_no", "id", F.col("cluster_id").cast("int"))
        return write_table(out, run_folder(spark, "bisecting_kmeans_report_membership"))
    finally:
        lines.unpersist()


def write_member_report(assigned: DataFrame, k: int, path: str, seconds: float, dim: int = MATRIX_DIM, id_col: str = "id") -> None:
    """Text report: per cluster 1..k its size line followed by its member rows, then a
    time line. Lines are range-partitioned on (cluster, kind, id), so each output file
    holds a contiguous, sorted slice and no task gathers a whole cluster."""
    spark = assigned.sparkSession
    sizes = C.cluster_sizes(assigned, range(1, k + 1))
    heads = sizes.select("cluster_id", F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("_id"), cluster_size_line("cluster_id", "n").alias("line"))
    rows = assigned.select(
        "cluster_id", F.lit(1).alias("_kind"), F.col(id_col).cast("long").alias("_id"), bracketed_row("features", dim, "cluster_id").alias("line")
    )
    tail = spark.createDataFrame([(k + 1, 2, 0, f"It took {seconds!r} seconds")], "cluster_id int, _kind int, _id bigint, line string")
    report = heads.unionByName(rows).unionByName(tail)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    report.repartitionByRange(parts, "cluster_id", "_kind", "_id").sortWithinPartitions("cluster_id", "_kind", "_id").select(
        F.col("line").alias("value")
    ).write.mode("errorifexists").text(path)


def bisecting_single_pass_report(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Single-pass bisecting k-means (truncated distance) of the valid point-matrix
    lines into 4 clusters; membership saved partitioned by cluster, plus the text report."""
    start = time.time()
    lines = _matrix_line_points(spark, data_dir).persist()
    try:
        result = _bisecting(k, "single", id_col="id").fit(lines.select("id", "features"))
        seconds = time.time() - start
        members = lines.join(result.assignment, "id")
        folder = run_folder(spark, "bisecting_single_pass_report")
        members.select("id", "file_name", "line_no", "features", "cluster_id").write.mode("errorifexists").partitionBy("cluster_id").parquet(f"{folder}/membership")
        saved = spark.read.parquet(f"{folder}/membership")
        write_member_report(saved, k, f"{folder}/report", seconds)
        return saved.select("file_name", "line_no", "id", F.col("cluster_id").cast("int"))
    finally:
        lines.unpersist()


def write_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to the nearest matrix-k4 centroid; save the membership partitioned
    by cluster and one size line per cluster 1..4 (empty ones included)."""
    cents = seeds(spark, data_dir, "matrix-k4", MATRIX_DIM)
    assigned = C.assign_nearest(_points(spark, data_dir), cents, MATRIX_DIM, distance_col=None)
    folder = run_folder(spark, "cluster_report")
    assigned.select("point_id", "features", "cluster_id").write.mode("errorifexists").partitionBy("cluster_id").parquet(f"{folder}/membership")
    saved = spark.read.parquet(f"{folder}/membership")
    sizes = C.cluster_sizes(saved, seed_ids(spark, data_dir, "matrix-k4")).withColumn("line", cluster_size_line("cluster_id", "n"))
    write_lines(sizes.orderBy("cluster_id"), f"{folder}/sizes")
    return sizes.select("cluster_id", "n", "line").orderBy("cluster_id")
