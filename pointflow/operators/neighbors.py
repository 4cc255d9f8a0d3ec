"""Exact k-nearest-neighbour search, voting and evaluation.

Plan shape of :func:`knn_join`:

1. **Candidate pairs.** When the query side is small (its row count is checked against
   ``broadcast_rows``) it is broadcast and the training rows are streamed where they lie:
   a ``BroadcastNestedLoopJoin`` (or a broadcast hash join on the ``by`` columns), with no
   shuffle of training data. Otherwise both sides are cut into hash blocks per ``by``
   group and joined block against block (see :func:`_block_grid`): a hot group is spread
   over many tasks instead of landing in one.
2. **Distance** is one unrolled, code-generated expression; feature vectors are dropped
   right after it, so only ids, distance and label reach the sort.
3. **Top-k per query** is ``row_number() <= k`` over ``(distance, tie columns)``. Spark
   plans it as a partial ``WindowGroupLimit`` before the shuffle and a final one after it,
   so at most k candidates per query and task cross the network.

Ties between equal distances are broken by the ``order`` columns (the training id by
default). Votes: the label with most neighbours wins; among tied labels the one whose
nearest member ranks first wins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointflow.functions.vectors import euclidean_distance, squared_distance
from pointflow.operators.block_search import nearest
from pointflow.session import checkpoint_root

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_PAIRS_PER_TASK = 20_000_000
MAX_BLOCKS = 512


def _as_list(x: str | Sequence[str] | None) -> list[str]:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


def _distance(qf: str, tf: str, dim: int, squared: bool, dims: Sequence[int] | None = None) -> Column:
    if squared:
        return squared_distance(qf, tf, dim, dims)
    return euclidean_distance(qf, tf, dim, dims)


def _block_grid(q: DataFrame, t: DataFrame, qkey: list[str], tkey: list[str], by: list[str], pairs_per_task: int) -> DataFrame:
    """Join queries and training rows block against block within each ``by`` group.

    Per group, B = ceil(sqrt(nq * nt / pairs_per_task)) blocks on each side; a query row is
    copied to the B training blocks of its group and a training row to the B query blocks,
    so every (query, training) pair of a group meets in exactly one task and no task
    handles more than about ``pairs_per_task`` pairs. Groups are counted first; the count
    table has one row per group and is broadcast only when that count is bounded.
    """
    qc = q.groupBy(*by).agg(F.count(F.lit(1)).alias("_nq")) if by else q.agg(F.count(F.lit(1)).alias("_nq"))
    tc = t.groupBy(*by).agg(F.count(F.lit(1)).alias("_nt")) if by else t.agg(F.count(F.lit(1)).alias("_nt"))
    groups = qc.join(tc, by, "inner") if by else qc.crossJoin(tc)
    blocks = F.least(
        F.lit(MAX_BLOCKS),
        F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("_nq").cast("double") * F.col("_nt") / F.lit(float(pairs_per_task))))),
    ).cast("int")
    groups = groups.select(*by, blocks.alias("_b"))
    n_groups = groups.count()
    g = F.broadcast(groups) if n_groups <= DEFAULT_BROADCAST_ROWS else groups
    qb = (q.join(g, by, "inner") if by else q.crossJoin(g)).withColumn(
        "_qblock", F.pmod(F.xxhash64(*[F.col(c) for c in qkey]), F.col("_b"))
    ).withColumn("_tblock", F.explode(F.sequence(F.lit(0), F.col("_b") - 1))).drop("_b")
    tb = (t.join(g, by, "inner") if by else t.crossJoin(g)).withColumn(
        "_tblock", F.pmod(F.xxhash64(*[F.col(c) for c in tkey]), F.col("_b"))
    ).withColumn("_qblock", F.explode(F.sequence(F.lit(0), F.col("_b") - 1))).drop("_b")
    return qb.join(tb, by + ["_qblock", "_tblock"], "inner").drop("_qblock", "_tblock")


def candidate_pairs(
    queries: DataFrame,
    train: DataFrame,
    dim: int,
    query_key: str | Sequence[str] = "query_id",
    train_cols: Sequence[str] = ("point_id", "label"),
    train_key: str | Sequence[str] | None = None,
    by: str | Sequence[str] | None = None,
    features: str = "features",
    squared: bool = False,
    dims: Sequence[int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    distance_col: str = "distance",
    exclude_self: tuple[str, str] | None = None,
    query_extra: Sequence[str] = (),
) -> DataFrame:
    """Every (query, training row) pair within the same ``by`` group, with its distance.

    ``exclude_self=(query_col, train_col)`` drops the pairs where both ids are equal (a
    point is not its own neighbour). Output: query key columns, ``train_cols`` and
    ``distance`` (feature vectors dropped).
    """
    qkey = _as_list(query_key)
    by_cols = _as_list(by)
    tcols = [c for c in _as_list(train_cols) if c not in by_cols]
    tkey = _as_list(train_key) or tcols[:1]
    extra = [c for c in query_extra if c not in qkey and c not in by_cols]
    q = queries.select(*qkey, *[c for c in by_cols if c not in qkey], *extra, F.col(features).alias("_qf"))
    t = train.select(*[c for c in tcols], *by_cols, F.col(features).alias("_tf"))
    n_queries = q.count()
    if n_queries <= broadcast_rows:
        if by_cols:
            joined = t.join(F.broadcast(q), by_cols, "inner")
        else:
            joined = t.crossJoin(F.broadcast(q))
    else:
        joined = _block_grid(q, t, qkey, tkey, by_cols, pairs_per_task)
    if exclude_self:
        joined = joined.where(F.col(exclude_self[0]) != F.col(exclude_self[1]))
    out_cols = qkey + [c for c in by_cols if c not in qkey] + extra + tcols
    return joined.select(*out_cols, _distance("_qf", "_tf", dim, squared, dims).alias(distance_col))


def top_k(
    pairs: DataFrame,
    k: int,
    query_key: str | Sequence[str] = "query_id",
    order: str | Sequence[str] = "point_id",
    distance_col: str = "distance",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the k nearest rows per query, numbered 1..k by ``(distance, order...)``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*_as_list(query_key)).orderBy(F.col(distance_col), *[F.col(c) for c in _as_list(order)])
    return pairs.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


PRUNE_MIN_PAIRS = 20_000_000


def sample_bound(
    queries: DataFrame, train: DataFrame, k: int, dim: int, key: list[str], qk: list[str], common: dict, order
) -> DataFrame:
    """Per query, an upper bound on the distance of its k-th nearest training row.

    Training rows are hashed into B groups per ``by`` group (B about the square root of
    the group's rows over k) and only hash group 0 is searched: the k-th distance within
    that sample can only be larger than the true one. The sample's pairs are about 1/B
    of all pairs, and their top-k is small. Queries whose sample holds fewer than k rows
    get no bound.
    """
    by = _as_list(common.get("by"))
    tkey = _as_list(order)
    if by:
        sizes = train.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    else:
        sizes = train.agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*by, F.greatest(F.lit(1), F.floor(F.sqrt(F.col("_n") / F.lit(float(k))))).cast("long").alias("_nb"))
    n_groups = sizes.count()
    g = F.broadcast(sizes) if n_groups <= DEFAULT_BROADCAST_ROWS else sizes
    tagged = train.join(g, by, "inner") if by else train.crossJoin(g)
    sample = tagged.where(F.pmod(F.xxhash64(*[F.col(c) for c in tkey]), F.col("_nb")) == 0).drop("_nb")
    best = top_k(candidate_pairs(queries, sample, dim, query_key=qk, **common), k, query_key=key, order=order)
    return best.groupBy(*key).agg(F.count(F.lit(1)).alias("_m"), F.max("distance").alias("_bound")).where(
        F.col("_m") >= k
    ).drop("_m")


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    dim: int,
    query_key: str | Sequence[str] = "query_id",
    train_cols: Sequence[str] = ("point_id", "label"),
    order: str | Sequence[str] = "point_id",
    by: str | Sequence[str] | None = None,
    features: str = "features",
    squared: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    exclude_self: tuple[str, str] | None = None,
    prune: bool | None = None,
) -> DataFrame:
    """The k nearest training rows of every query (all of them when there are fewer).

    With many candidate pairs (``prune=None`` decides from the row counts) the search
    runs in two passes so that the per-query sort only sees a few candidates: a bound
    pass over a hashed sample of the training rows gives every query an upper bound on
    its k-th nearest distance (:func:`sample_bound`), and the second pass keeps only
    candidates within that bound before the top-k. The distance of a pair is the same
    expression in both passes, so every true neighbour survives and the result is exact.

    Output: query key columns, ``by`` columns, ``train_cols``, ``distance``, ``rank``.
    """
    qk = _as_list(query_key)
    key = qk + [c for c in _as_list(by) if c not in qk]
    common = dict(
        train_cols=train_cols,
        train_key=order,
        by=by,
        features=features,
        squared=squared,
        broadcast_rows=broadcast_rows,
        pairs_per_task=pairs_per_task,
        exclude_self=exclude_self,
    )
    if prune is None:
        n_q = queries.count()
        prune = n_q > 0 and n_q * train.count() > PRUNE_MIN_PAIRS
    if not prune:
        pairs = candidate_pairs(queries, train, dim, query_key=qk, **common)
        return top_k(pairs, k, query_key=key, order=order)
    checkpoint_root(queries.sparkSession)
    bound = sample_bound(queries, train, k, dim, key, qk, common, order).checkpoint(eager=True)
    bound = bound.select(F.struct(*key).alias("_key"), "_bound")  # a struct also matches where a key column is null
    bounded = queries.withColumn("_key", F.struct(*key)).join(F.broadcast(bound) if bound.count() <= broadcast_rows else bound, "_key", "left").drop("_key")
    pairs = candidate_pairs(bounded, train, dim, query_key=qk, query_extra=["_bound"], **common)
    kept = pairs.where(F.col("_bound").isNull() | (F.col("distance") <= F.col("_bound"))).drop("_bound")
    return top_k(kept, k, query_key=key, order=order)


def neighbor_votes(neighbors: DataFrame, query_key: str | Sequence[str] = "query_id", label: str = "label") -> DataFrame:
    """One row per query and label present: ``votes`` and ``first_rank`` (best rank)."""
    qk = _as_list(query_key)
    return neighbors.groupBy(*qk, label).agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").cast("int").alias("first_rank")
    )


def majority_vote(votes: DataFrame, query_key: str | Sequence[str] = "query_id", label: str = "label") -> DataFrame:
    """The winning label per query: most votes, then the label whose nearest member ranks
    first. Output: query key, ``predicted``, ``votes``, ``neighbors`` (neighbours used)."""
    qk = _as_list(query_key)
    win = F.max_by(F.struct(F.col(label).alias("l"), F.col("votes").alias("v")), F.struct(F.col("votes"), -F.col("first_rank")))
    return votes.groupBy(*qk).agg(win.alias("_w"), F.sum("votes").alias("neighbors")).select(
        *qk, F.col("_w.l").cast("int").alias("predicted"), F.col("_w.v").alias("votes"), F.col("neighbors").cast("long")
    )


def classify(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    dim: int,
    query_key: str | Sequence[str] = "query_id",
    train_id: str | Sequence[str] = "point_id",
    order: str | Sequence[str] | None = None,
    by: str | Sequence[str] | None = None,
    label: str = "label",
    squared: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    exclude_self: tuple[str, str] | None = None,
) -> DataFrame:
    """kNN majority-vote classification: query key, ``predicted``, ``votes``, ``neighbors``."""
    tid = _as_list(train_id)
    qk = _as_list(query_key)
    key = qk + [c for c in _as_list(by) if c not in qk]
    nb = knn_join(
        queries,
        train,
        k,
        dim,
        query_key=query_key,
        train_cols=tid + [label],
        order=order if order is not None else tid,
        by=by,
        squared=squared,
        broadcast_rows=broadcast_rows,
        exclude_self=exclude_self,
    )
    return majority_vote(neighbor_votes(nb, key, label), key, label)


def accuracy(predictions: DataFrame, k: int, predicted: str = "predicted", actual: str = "actual", group: Sequence[str] = ()) -> DataFrame:
    """``k, n, correct, accuracy_pct`` over rows with a known ``actual`` label
    (``accuracy_pct`` = 100.0 * correct / n, null when n = 0)."""
    known = predictions.where(F.col(actual).isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(predicted) == F.col(actual)).alias("correct"),
    ]
    agg = known.groupBy(*group).agg(*aggs) if group else known.agg(*aggs)
    return agg.select(
        *group,
        F.lit(int(k)).alias("k"),
        F.col("n").cast("long"),
        F.col("correct").cast("long"),
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("correct") / F.col("n")).cast("double").alias("accuracy_pct"),
    )


def nearest_to_vector(
    points: DataFrame,
    probe: Sequence[float],
    k: int,
    dim: int,
    features: str = "features",
    order: str | Sequence[str] = "point_id",
    squared: bool = False,
    dims: Sequence[int] | None = None,
) -> DataFrame:
    """The k rows nearest to one literal vector, with ``rank`` and ``distance``.

    A global top-k (``TakeOrderedAndProject``): each task keeps its k best, so only
    k rows per task reach the final merge.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if len(probe) != dim or any(x is None or (isinstance(x, float) and math.isnan(x)) for x in probe):
        raise ValueError("probe must have dim non-null, non-NaN elements")
    dist = squared_distance(features, list(probe), dim, dims) if squared else euclidean_distance(features, list(probe), dim, dims)
    scored = points.withColumn("distance", dist)
    ordered = scored.orderBy(F.col("distance"), *[F.col(c) for c in _as_list(order)]).limit(k)
    w = Window.orderBy(F.col("distance"), *[F.col(c) for c in _as_list(order)])
    return ordered.withColumn("rank", F.row_number().over(w))


def approx_knn_join(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    dim: int,
    cells: int = 32,
    probes: int = 8,
    seed: int = 7,
    query_key: str = "query_id",
    train_id: str = "point_id",
    label: str = "label",
) -> DataFrame:
    """Approximate k nearest neighbours by probing coarse cells (an inverted file).

    ``cells`` pivots are the first training rows in seeded hash order (a bounded sample,
    collected); every training row belongs to the cell of its nearest pivot (a narrow,
    code-generated step) and every query probes its ``probes`` nearest cells. Each probe
    finds the k nearest rows of its cell by :func:`pointflow.operators.block_search.nearest`,
    so at most ``probes * k`` rows a query are ranked, however many a cell holds. Returned
    distances are exact, and only neighbours outside the probed cells can be missed.
    Ids are integers and labels integers or null. Output: ``query_key, train_id, label, distance, rank``.
    """
    from pointflow.functions.hashing import hash_uniform
    from pointflow.operators import centroids as C

    if k < 1:
        raise ValueError("k must be at least 1")
    pivot_rows = (
        train.select(hash_uniform(seed, train_id).alias("_u"), F.col(train_id).alias("_id"), F.col("features").alias("_f"))
        .orderBy("_u", "_id")
        .limit(cells)
        .collect()
    )
    pivots = [(i, tuple(float(x) for x in r._f)) for i, r in enumerate(pivot_rows)]
    if not pivots:
        return top_k(candidate_pairs(queries, train, dim, query_key=query_key, train_cols=[train_id, label]), k, query_key, train_id)
    probes = min(probes, len(pivots))
    cells_of_train = C.assign_nearest(train, pivots, dim, cluster_col="_cell", distance_col=None)
    qm = C.with_centroid_matrix(queries, "_pm", pivots, "features")
    distances = C.centroid_distances_sql("features", pivots, dim, matrix="_pm")
    probed = qm.withColumn("_cells", F.expr(f"slice(array_sort({distances}), 1, {probes})")).drop("_pm")
    probed = probed.withColumn("_cell", F.explode(F.col("_cells.cluster_id"))).drop("_cells")
    found = nearest(probed, cells_of_train, k, dim, [query_key], train_id=train_id, label=label, by="_cell")
    return top_k(found.drop("rank"), k, query_key=query_key, order=train_id)
