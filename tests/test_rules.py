"""Hand-computed cases for the distance, tie, vote, split and parsing rules."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from pointflow.functions.hashing import hash_uniform
from pointflow.functions.vectors import euclidean_distance, squared_distance
from pointflow.operators import centroids as C
from pointflow.operators import neighbors as N
from pointflow.operators.sampling import seed_pair, train_test_split
from pointflow.plans.bisecting import BisectingKMeans
from pointflow.plans.kmeans import kmeans_until_stable, two_means
from pointflow.sources import lines as L


def points(spark, rows, with_label=False):
    if with_label:
        return spark.createDataFrame([(i, [float(x) for x in v], lab) for i, v, lab in rows], "point_id bigint, features array<double>, label int")
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "point_id bigint, features array<double>")


def test_distances(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    r = df.select(
        euclidean_distance("a", "b", 2).alias("d"), squared_distance("a", "b", 2).alias("d2"), squared_distance("a", "b", 2, dims=[0]).alias("d0")
    ).first()
    assert (r.d, r.d2, r.d0) == (5.0, 25.0, 9.0)


def test_truncated_distance(spark):
    df = points(spark, [(1, [0, 0])])
    r = df.select(euclidean_distance("features", [3.9, -4.9], 2, truncate=True).alias("d")).first()
    assert r.d == 5.0


def test_neighbour_ties_go_to_lower_id_and_fewer_rows_return_all(spark):
    train = points(spark, [(1, [2], 0), (2, [-2], 0)], with_label=True)
    q = spark.createDataFrame([(0, [0.0])], "query_id bigint, features array<double>")
    one = N.knn_join(q, train, 1, 1).collect()
    assert [r.point_id for r in one] == [1]
    five = N.knn_join(q, train, 5, 1).orderBy("rank").collect()
    assert [r.point_id for r in five] == [1, 2]


def test_vote_tie_goes_to_label_with_nearest_member(spark):
    train = points(spark, [(1, [1], 7), (2, [2], 3), (3, [3], 3), (4, [4], 7)], with_label=True)
    q = spark.createDataFrame([(0, [0.0])], "query_id bigint, features array<double>")
    r = N.classify(q, train, 4, 1).first()
    assert (r.predicted, r.votes, r.neighbors) == (7, 2, 4)


def test_self_match(spark):
    pts = points(spark, [(0, [0], 1), (1, [1], 2)], with_label=True)
    q = pts.select(F.col("point_id").alias("query_id"), F.col("label").alias("actual"), "features")
    with_self = N.accuracy(N.classify(q, pts, 1, 1, query_key=["query_id", "actual"]), 1).first()
    without = N.accuracy(N.classify(q, pts, 1, 1, query_key=["query_id", "actual"], exclude_self=("query_id", "point_id")), 1).first()
    assert with_self.accuracy_pct == 100.0 and without.accuracy_pct == 0.0


def test_accuracy_over_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "query_id bigint, predicted int, actual int")
    r = N.accuracy(empty, 4).first()
    assert r.n == 0 and r.accuracy_pct is None


def test_k_must_be_positive(spark):
    q = spark.createDataFrame([(0, [0.0])], "query_id bigint, features array<double>")
    with pytest.raises(ValueError):
        N.knn_join(q, points(spark, [(1, [1], 1)], True), 0, 1)


def test_assignment_ties(spark):
    df = points(spark, [(1, [5])])
    assert C.assign_nearest(df, [(1, [0.0]), (2, [10.0])], 1).first().cluster_id == 1
    split = C.split_children(df.withColumn("cluster_id", F.lit(1)), 1, [0.0], 2, [10.0], 1)
    assert split.first().cluster_id == 2


def test_split_criterion_is_unsquared_distance_sum(spark):
    df = points(spark, [(1, [-5]), (2, [5]), (3, [97]), (4, [97]), (5, [103]), (6, [103])])
    assigned = C.assign_nearest(df, [(1, [0.0]), (2, [100.0])], 1)
    costs = {r.cluster_id: r.cost for r in C.cluster_costs(assigned).collect()}
    assert costs == {1: 10.0, 2: 12.0}
    assert C.worst_cluster(C.cluster_costs(assigned)).first().cluster_id == 2


def test_hash_uniform_matches_md5(spark):
    r = spark.range(1).select(hash_uniform(42, F.lit(5)).alias("u")).first()
    assert r.u == int(hashlib.md5(b"42:5").hexdigest()[:8], 16) / 2**32


def test_split_and_seeds_do_not_depend_on_partitioning(spark):
    rows = [(i, [i % 7, i % 3]) for i in range(200)]
    one = points(spark, rows).coalesce(1)
    seven = points(spark, rows).repartition(7)
    a = sorted(train_test_split(one).select("point_id", "split").collect())
    b = sorted(train_test_split(seven).select("point_id", "split").collect())
    assert a == b
    assert seed_pair(one, 4096) == seed_pair(seven, 4096)


def test_child_ids_and_stopping(spark):
    df = points(spark, [(1, [0]), (2, [2]), (3, [10]), (4, [12])])
    cents, _ = two_means(df, (1, [0.0]), (2, [2.0]), 1, 0.0, 0)
    assert [v[0] for _, v in cents] == [0.0, 8.0]
    cents, _ = two_means(df, (1, [0.0]), (2, [2.0]), 1, 0.0, 3)
    assert [v[0] for _, v in cents] == [1.0, 11.0]


def test_refine_versus_reassign_all(spark):
    df = points(spark, [(1, [0]), (2, [3]), (3, [20]), (4, [22]), (5, [100])])
    start = df.withColumn("cluster_id", F.when(F.col("point_id") == 1, 1).otherwise(2))
    # 'all': divide cluster 2 between seeds 20 (kept) and 100 (new id 3), move every
    # centroid to its mean, then re-assign the parent's rows against all centroids
    divided = C.split_children(start, 2, [20.0], 3, [100.0], 1)
    means = C.collect_means(divided, 1)
    cents = C.updated_centroids([(1, (0.0,)), (2, (20.0,)), (3, (100.0,))], means)
    assert [v[0] for _, v in cents] == [0.0, 15.0, 100.0]
    best = C.nearest_centroid("features", cents, 1).getField("cluster_id")
    moved = divided.withColumn("cluster_id", F.when(F.col("cluster_id").isin(2, 3), best).otherwise(F.col("cluster_id")))
    assert moved.where("point_id = 2").first().cluster_id == 1
    # 'children': two-means inside the parent only
    parent = start.where("cluster_id = 2")
    pair, _ = two_means(parent, (2, [20.0]), (3, [100.0]), 1, 200.0, 0, first_prefer=3)
    kept = C.reassign_cluster(start, 2, pair, 1)
    assert kept.where("point_id = 2").first().cluster_id == 2


def test_identical_points_make_one_cluster(spark):
    df = points(spark, [(i, [4, 4]) for i in range(4)])
    result = BisectingKMeans(3, 2).fit(df)
    assert {r.cluster_id for r in result.assignment.collect()} == {1}


def test_cast_features_fail_and_drop(spark):
    lines = spark.createDataFrame(
        [("f", 1, "9"), ("f", 2, "3"), ("f", 3, "1\t2\t3"), ("f", 4, "1\t2"), ("f", 5, "1\tx\t3")], "file_name string, line_no bigint, line string"
    )
    assert [r.features for r in L.cast_features(lines, 3, on_error="drop").collect()] == [[1, 2, 3]]
    with pytest.raises(Exception):
        L.cast_features(lines, 3).collect()


def test_line_ids_follow_file_order_across_chunks_and_partitions(spark):
    rows = [(f"f{f}", n, f"{f}-{n}") for f in (2, 1) for n in range(1, 40)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(5)
    got = {(r.file_name, r.line_no): r.id for r in L.with_line_ids(lines, chunk=7).collect()}
    expected = {key: i for i, key in enumerate(sorted(got))}
    assert got == expected


def test_tokens_ignore_kind_of_separator(spark):
    # made-up lines: the same tokens separated by different runs of white space
    lines = spark.createDataFrame([("f", 1, " 1\t 2  -3\r"), ("f", 2, "1 2 -3"), ("f", 3, " \t ")], "file_name string, line_no bigint, line string")
    toks = [r.tokens for r in L.tokenize_lines(lines).orderBy("line_no").collect()]
    assert toks == [["1", "2", "-3"], ["1", "2", "-3"], []]


def test_holdout_accuracy_on_separated_blobs(spark):
    import random

    rnd = random.Random(7)
    rows = []
    pid = 0
    for label, centre in enumerate((0, 1000, 5000)):
        for _ in range(50):
            rows.append((pid, [centre + rnd.randint(-10, 10), centre + rnd.randint(-10, 10)], label))
            pid += 1
    pts = points(spark, rows, with_label=True)
    tagged = train_test_split(pts, 0.8, 42)
    train = tagged.where("split = 'train'")
    test = tagged.where("split = 'test'").select(F.col("point_id").alias("query_id"), F.col("label").alias("actual"), "features")
    acc = N.accuracy(N.classify(test, train, 4, 2, query_key=["query_id", "actual"]), 4).first()
    assert acc.n > 0 and acc.accuracy_pct == 100.0


def test_lloyd_is_stable_at_the_end(spark):
    df = points(spark, [(i, [x]) for i, x in enumerate([1, 2, 3, 10, 11, 12, 30, 31])])
    res = kmeans_until_stable(df, [(1, [0.0]), (2, [5.0]), (3, [6.0])], 1)
    labels = {r.point_id: r.cluster_id for r in res.assignment.collect()}
    assert labels[0] == labels[1] == labels[2]
    assert labels[6] == labels[7]
    assert not math.isnan(res.centroids[0][1][0])
