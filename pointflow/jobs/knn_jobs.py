"""Nearest-neighbour jobs: joins, votes, predictions, evaluations and saved reports.

Training points are the clean labelled points and queries the clean query points
(:mod:`pointflow.jobs.common`), both 9-dimensional. Neighbours are ordered by Euclidean
distance, then by the training id; the first k vote and the label with most neighbours
wins, a tie going to the tied label whose nearest member ranks first. Jobs whose queries
grow with the data use :func:`pointflow.operators.block_search.nearest`, which compares a
query with the points around it. The others, and :func:`knn_join` here, compare queries with
all points by :func:`pointflow.operators.neighbors.knn_join`: a size-checked broadcast of
the query side, a code-generated distance, and a partial/final per-query top-k.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointflow.functions.hashing import hash_uniform
from pointflow.functions.report import accuracy_line
from pointflow.functions.vectors import is_clean_vector
from pointflow.jobs.common import LABELED_DIM, MATRIX_DIM, labeled_points, matrix_points, query_points, scoring_partitions
from pointflow.operators import neighbors as N
from pointflow.operators.block_search import nearest
from pointflow.operators.sampling import train_test_split as hash_split
from pointflow.session import read_table, run_folder
from pointflow.sources import tables
from pointflow.sources.lines import read_labeled_points, read_point_matrix
from pointflow.sources.sinks import write_lines, write_report, write_table

K = 4
PROBE_9 = [50.0, 0.0, 80.0, 0.0, 30.0, 0.0, 40.0, 40.0, 10.0]


def _queries(spark: SparkSession, data_dir: str, labelled_only: bool = False) -> DataFrame:
    q = query_points(spark, data_dir).select("query_id", F.col("label").alias("actual"), "features")
    return q.where(F.col("actual").isNotNull()) if labelled_only else q


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_points(spark, data_dir, for_scoring=True).select("point_id", "label", "features")


def _predict(queries: DataFrame, train: DataFrame, k: int) -> DataFrame:
    """``query_id, predicted, actual`` for queries ``(query_id, actual, features)``."""
    votes = nearest(queries, train, k, LABELED_DIM, ["query_id", "actual"], votes=True)
    return N.majority_vote(votes, ["query_id", "actual"]).select("query_id", "predicted", "actual")


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between every clean query point and every clean training point."""
    pairs = N.candidate_pairs(_queries(spark, data_dir), _train(spark, data_dir), LABELED_DIM, train_cols=["point_id"])
    return pairs.select("query_id", "point_id", "distance")


def knn_join(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The k nearest training points of every query, ranked 1..k."""
    nb = N.knn_join(_queries(spark, data_dir), _train(spark, data_dir), k, LABELED_DIM)
    return nb.select("query_id", F.col("rank").cast("int"), F.col("point_id").alias("neighbor_id"), "distance", "label")


def _saved(points: DataFrame) -> DataFrame:
    """Points that a job reads several times, written once instead of being cleaned anew each time."""
    return write_table(points, run_folder(points.sparkSession, "neighbours", "points"))


def _self_join(points: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    own = "point_id" if exclude_self else None
    found = nearest(points, points.withColumnRenamed("point_id", "neighbor_id"), k, LABELED_DIM, ["point_id"], train_id="neighbor_id", by="source", own=own)
    return found.select("point_id", "rank", "neighbor_id", "distance", "label")


def knn_self_join(spark: SparkSession, data_dir: str, k: int = K, exclude_self: bool = False) -> DataFrame:
    """For every clean labelled point, its k nearest points of the same source file,
    itself included unless ``exclude_self``. The search runs between blocks of nearby
    points of one source, so a hot source is spread over many tasks."""
    return _self_join(_saved(labeled_points(spark, data_dir).select("point_id", "source", "features", "label")), k, exclude_self)


def knn_self_join_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every clean labelled point, its 4 nearest other points of the same source file."""
    return knn_self_join(spark, data_dir, exclude_self=True)


def knn_label_audit(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Labelled points whose k nearest other points of the same source file vote for
    another class, as candidates for wrong labels: ``point_id, source, label, predicted,
    votes, neighbors``. Points whose label is confirmed have no row."""
    points = _saved(labeled_points(spark, data_dir).select("point_id", "source", "features", "label"))
    votes = N.neighbor_votes(_self_join(points, k, exclude_self=True), "point_id")
    found = points.join(N.majority_vote(votes, "point_id"), "point_id").where("predicted != label")
    return found.select("point_id", "source", "label", "predicted", "votes", "neighbors")


def knn_outliers(spark: SparkSession, data_dir: str, k: int = K, n: int = 100) -> DataFrame:
    """The n points farthest from their k-th nearest other point, whatever the source: ``rank, point_id, source, label, score``."""
    # Points without a label count as well, so only ids and vectors are checked.
    points = tables.one_per_id(read_table(spark, data_dir, "labeled_points").where(is_clean_vector("features", LABELED_DIM)), "point_id")
    points = _saved(points.select("point_id", "source", "label", "features", F.col("label").alias("own_label")))
    found = nearest(
        points, points.withColumnRenamed("point_id", "neighbor_id"), k, LABELED_DIM,
        query_cols=["point_id", "source", "own_label"], train_id="neighbor_id", own="point_id",
    )
    top = found.where(F.col("rank") == k).orderBy(F.desc("distance"), "point_id").limit(n)
    place = F.row_number().over(Window.orderBy(F.desc("distance"), "point_id"))  # over n rows
    return top.select(place.alias("rank"), "point_id", "source", F.col("own_label").alias("label"), F.col("distance").alias("score"))


def approx_knn_join(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Approximate k nearest training points of every query by probing the 8 nearest of
    32 coarse cells; distances of the returned points are exact."""
    nb = N.approx_knn_join(_queries(spark, data_dir), _train(spark, data_dir), k, LABELED_DIM)
    return nb.select("query_id", F.col("rank").cast("int"), F.col("point_id").alias("neighbor_id"), "distance", "label")


def neighbor_votes(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per query and label among its k nearest: votes and the best rank."""
    return nearest(_queries(spark, data_dir), _train(spark, data_dir), k, LABELED_DIM, ["query_id"], votes=True)


def top_k_nearest(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k clean training points nearest to the fixed probe vector."""
    nb = N.nearest_to_vector(_train(spark, data_dir), PROBE_9, k, LABELED_DIM)
    return nb.select(F.col("rank").cast("int"), "point_id", "distance", "label")


def knn_classify(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Predicted class of every clean query (4-NN majority vote); the predictions are
    written to a new table and returned from it."""
    preds = _predict(_queries(spark, data_dir), _train(spark, data_dir), k)
    return write_table(preds, run_folder(spark, "knn_classify", "predictions"))


def knn_evaluate_holdout(spark: SparkSession, data_dir: str, k: int = K, n: int | None = None) -> DataFrame:
    """Accuracy of k-NN on the labelled clean queries: ``k, n, correct, accuracy_pct``.
    With ``n``, only the n queries of the lowest ids are judged."""
    queries = _queries(spark, data_dir, labelled_only=True)
    preds = _predict(queries if n is None else queries.orderBy("query_id").limit(n), _train(spark, data_dir), k)
    return N.accuracy(preds, k)


def knn_evaluate_resubstitution(spark: SparkSession, data_dir: str, k: int = K, n: int = 400) -> DataFrame:
    """Accuracy when the n lowest-id clean points are classified against all clean
    points, themselves included."""
    train = _train(spark, data_dir)
    queries = train.orderBy("point_id").limit(n).select(F.col("point_id").alias("query_id"), F.col("label").alias("actual"), "features")
    votes = N.classify(queries, train, k, LABELED_DIM, query_key=["query_id", "actual"])
    return N.accuracy(votes, k)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, split``: train when the seeded hash (seed 42) is below 0.8."""
    return hash_split(labeled_points(spark, data_dir), 0.8, 42).select("point_id", "split")


def knn_evaluate_random_split(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Accuracy of k-NN (k = 1000) on the test part of a seeded 80/20 hash split."""
    tagged = hash_split(labeled_points(spark, data_dir).select("point_id", "label", "features"), 0.8, 42)
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").select(F.col("point_id").alias("query_id"), F.col("label").alias("actual"), "features")
    votes = nearest(test, train, k, LABELED_DIM, ["query_id", "actual"], votes=True)
    preds = N.majority_vote(votes, ["query_id", "actual"])
    counts = tagged.agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    acc = N.accuracy(preds, k).select("k", "correct")
    return counts.crossJoin(acc).select(
        "k",
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.when(F.col("n_test") > 0, F.lit(100.0) * F.coalesce("correct", F.lit(0)) / F.col("n_test")).alias("accuracy_pct"),
    )


def knn_classify_probe(spark: SparkSession, data_dir: str, k: int = 100, label_index: int = 9) -> DataFrame:
    """Vote of the k matrix points nearest (squared distance) to a probe of twelve ones,
    with slot ``label_index`` as the class: ``predicted, votes, neighbors``."""
    keep = [i for i in range(MATRIX_DIM) if i != label_index]
    f = F.col("features")
    pts = matrix_points(spark, data_dir).select(
        "point_id", F.get(f, label_index).cast("int").alias("label"), F.array(*[F.get(f, i) for i in keep]).alias("features")
    )
    nb = N.nearest_to_vector(pts, [1.0] * len(keep), k, len(keep), squared=True).withColumn("_q", F.lit(0))
    vote = N.majority_vote(N.neighbor_votes(nb, "_q"), "_q")
    return vote.select("predicted", F.col("votes").cast("long"), "neighbors")


def knn_accuracy_by_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (4, 5, 7, 8)) -> DataFrame:
    """Holdout accuracy for each k in ``ks`` from one neighbour search with the largest
    k: the top-k of a smaller k is a prefix of the ranked list."""
    nb = nearest(_queries(spark, data_dir, labelled_only=True), _train(spark, data_dir), max(ks), LABELED_DIM, ["query_id", "actual"])
    per_k = nb.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks]))).where(F.col("rank") <= F.col("k"))
    votes = N.neighbor_votes(per_k, ["k", "query_id", "actual"])
    preds = N.majority_vote(votes, ["k", "query_id", "actual"])
    acc = preds.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("actual")).alias("correct")
    )
    ks_df = spark.createDataFrame([(int(k),) for k in ks], "k int")
    return ks_df.join(F.broadcast(acc), "k", "left").select(
        F.col("k").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("correct") / F.col("n")).alias("accuracy_pct"),
    ).orderBy("k")


def knn_confusion_matrix(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Counts of (actual, predicted) class pairs over the labelled clean queries."""
    preds = _predict(_queries(spark, data_dir, labelled_only=True), _train(spark, data_dir), k)
    return preds.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def knn_per_class_recall(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per true class: queries, correct predictions and recall in percent."""
    preds = _predict(_queries(spark, data_dir, labelled_only=True), _train(spark, data_dir), k)
    return preds.groupBy(F.col("actual").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("actual")).alias("correct")
    ).select("label", "n", "correct", (F.lit(100.0) * F.col("correct") / F.col("n")).alias("recall_pct"))


def write_knn_report(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Save labelled-query predictions partitioned by k and n plus the one-line summary;
    returns the saved summary table read back."""
    start = time.time()
    folder = run_folder(spark, "knn_report")
    preds = _predict(_queries(spark, data_dir, labelled_only=True), _train(spark, data_dir), k)
    saved = write_table(preds, f"{folder}/predictions_tmp")
    summary = N.accuracy(saved, k).collect()[0]
    (
        saved.withColumn("k", F.lit(int(k)))
        .withColumn("n", F.lit(int(summary.n)).cast("long"))
        .write.mode("errorifexists")
        .partitionBy("k", "n")
        .parquet(f"{folder}/predictions")
    )
    row = spark.createDataFrame([summary], "k int, n bigint, correct bigint, accuracy_pct double")
    write_report(row.select(accuracy_line("accuracy_pct", time.time() - start, "k", "n").alias("line")), f"{folder}/outputKnn_k{k}_n{summary.n}.txt")
    return write_table(row, f"{folder}/summary")


# -- reports over raw labelled lines ------------------------------------------------------


def _valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled lines, hash-spread over the scoring partitions: every line is later
    compared with many queries, so the work is spread before it multiplies."""
    lines = read_labeled_points(read_table(spark, data_dir, "labeled_lines"), with_ids=False)
    return lines.repartition(scoring_partitions(spark), "file_name", "line_no")


def knn_resubstitution_report(spark: SparkSession, data_dir: str, k: int = K, n: int = 400) -> DataFrame:
    """Per labelled-point file: its first n valid lines classified against all valid
    lines of the same file, themselves included; accuracy per file and a report line."""
    start = time.time()
    pts = _valid_lines(spark, data_dir)
    first = Window.partitionBy("file_name").orderBy("line_no")
    queries = pts.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).select(
        "file_name", F.col("line_no").alias("query_line"), F.col("label").alias("actual"), "features"
    )
    key = ["file_name", "query_line", "actual"]
    votes = nearest(queries, pts, k, LABELED_DIM, key, train_id="line_no", by="file_name", votes=True)
    acc = N.accuracy(N.majority_vote(votes, key), k, group=["file_name"])
    folder = run_folder(spark, "knn_resubstitution_report")
    saved = write_table(acc.select("file_name", "k", "n", "correct", "accuracy_pct"), f"{folder}/accuracy")
    lines = saved.orderBy("file_name").select(accuracy_line("accuracy_pct", time.time() - start, "k", "n").alias("line"))
    write_lines(lines, f"{folder}/report")
    return saved


def knn_holdout_report(spark: SparkSession, data_dir: str, k: int = K, n: int = 30) -> DataFrame:
    """The first n valid test-file lines (files ending '.tst', in file and line order)
    classified against every valid training-file line ('.trn'); ties by file then line."""
    start = time.time()
    pts = _valid_lines(spark, data_dir)
    train = pts.where(F.col("file_name").endswith(".trn"))
    test = (
        pts.where(F.col("file_name").endswith(".tst"))
        .orderBy("file_name", "line_no")
        .limit(n)
        .select(F.col("file_name").alias("q_file"), F.col("line_no").alias("q_line"), F.col("label").alias("actual"), "features")
    )
    votes = N.classify(test, train, k, LABELED_DIM, query_key=["q_file", "q_line", "actual"], train_id=["file_name", "line_no"])
    folder = run_folder(spark, "knn_holdout_report")
    preds = votes.select("q_file", "q_line", "predicted", "actual")
    saved = write_table(preds, f"{folder}/predictions")
    acc = N.accuracy(saved, k).collect()[0]
    row = spark.createDataFrame([acc], "k int, n bigint, correct bigint, accuracy_pct double")
    write_report(row.select(accuracy_line("accuracy_pct", time.time() - start, "k", "n").alias("line")), f"{folder}/outputKnn_k{k}_n{n}.txt")
    return row


def knn_classify_test_files(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Every valid test-file line ('.tst') classified against all valid training-file lines
    ('.trn'), ties by file then line: ``file_name, line_no, predicted, actual``, written as a
    table, with the accuracy in a report beside it. A label outside 32 bits makes a line invalid."""
    start = time.time()
    points = _saved(read_labeled_points(read_table(spark, data_dir, "labeled_lines")).where("label is not null"))
    train = points.where(F.col("file_name").endswith(".trn"))
    test = points.where(F.col("file_name").endswith(".tst")).select("id", "file_name", "line_no", F.col("label").alias("actual"), "features")
    votes = N.majority_vote(nearest(test, train, k, LABELED_DIM, ["id"], train_id="id", votes=True), "id")
    folder = run_folder(spark, "knn_classify_test_files")
    preds = test.join(votes, "id", "left").select("file_name", "line_no", "predicted", "actual")
    saved = write_table(preds, f"{folder}/predictions")
    n, correct = saved.agg(F.count("*"), F.count_if(F.col("predicted") == F.col("actual"))).first()
    row = spark.createDataFrame([(k, n, 100.0 * correct / n if n else None)], "k int, n long, accuracy_pct double")
    write_report(row.select(accuracy_line("accuracy_pct", time.time() - start, "k", "n").alias("line")), f"{folder}/outputKnn_k{k}_n{n}.txt")
    return saved


def knn_random_split_report(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Per file: valid lines split 80/20 by a hash of (seed, file, line); each test line
    classified by k-NN against its file's training lines. A test line without training
    lines counts as wrong."""
    start = time.time()
    pts = _saved(_valid_lines(spark, data_dir).withColumn("_u", hash_uniform(seed, "file_name", "line_no")))
    train = pts.where(F.col("_u") < fraction).drop("_u")
    test = pts.where(F.col("_u") >= fraction).select(
        "file_name", F.col("line_no").alias("q_line"), F.col("label").alias("actual"), "features"
    )
    votes = nearest(test, train, k, LABELED_DIM, ["file_name", "q_line"], train_id="line_no", by="file_name", votes=True)
    votes = N.majority_vote(votes, ["file_name", "q_line"])
    scored = test.select("file_name", "q_line", "actual").join(votes.select("file_name", "q_line", "predicted"), ["file_name", "q_line"], "left")
    per_file = scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("predicted") == F.col("actual")).alias("correct")
    )
    n_train = train.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_train"))
    acc = per_file.join(n_train, "file_name", "left").select(
        "file_name",
        F.lit(int(k)).alias("k"),
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.col("n_test").cast("long"),
        F.col("correct").cast("long"),
        (F.lit(100.0) * F.col("correct") / F.col("n_test")).alias("accuracy_pct"),
    )
    folder = run_folder(spark, "knn_random_split_report")
    saved = write_table(acc, f"{folder}/accuracy")
    lines = saved.orderBy("file_name").select(accuracy_line("accuracy_pct", time.time() - start, "k", "n_test").alias("line"))
    write_lines(lines, f"{folder}/report")
    return saved


def knn_probe_report(spark: SparkSession, data_dir: str, k: int = 100, label_index: int = 9) -> DataFrame:
    """From raw point-matrix lines: field ``label_index`` (0-based) as the class, the
    other 12 fields as the vector; vote of the k lines nearest to a probe of ones
    (squared distance, ties by file then line)."""
    lines = read_point_matrix(read_table(spark, data_dir, "matrix_lines"), with_ids=False)
    keep = [i for i in range(MATRIX_DIM) if i != label_index]
    f = F.col("features")
    pts = lines.select(
        "file_name", "line_no", F.get(f, label_index).cast("int").alias("label"), F.array(*[F.get(f, i) for i in keep]).alias("features")
    )
    nb = N.nearest_to_vector(pts, [1.0] * len(keep), k, len(keep), squared=True, order=["file_name", "line_no"]).withColumn("_q", F.lit(0))
    vote = N.majority_vote(N.neighbor_votes(nb, "_q"), "_q")
    n_valid = lines.agg(F.count(F.lit(1)).alias("n_valid"))
    return n_valid.join(vote, how="left").select(
        F.col("n_valid").cast("long"), "predicted", F.col("votes").cast("long"), F.col("neighbors").cast("long")
    )
