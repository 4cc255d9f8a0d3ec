"""Bisecting (divisive) k-means with a resumable, per-split saved state.

Algorithm (Steinbach, Karypis and Kumar, 2000, with a distance-sum split criterion):

* **Root.** Seeds are the first row by ``(u(seed, id), id)`` and the first later row with
  a different vector; two-means divides all rows into clusters 1 and 2.
* **Split.** Among clusters holding at least two distinct vectors, the one with the
  largest sum of (unsquared) distances from its rows to its centroid is split (ties:
  lowest id). Seeds come from its rows in ``(u(split_seed, id), id)`` order; the kept
  child keeps the parent id and the new child gets ``m + 1`` for m current clusters.
* ``mode='refine'``: the split runs two-means inside the parent (the first assignment
  gives ties to the new child, later ones to the lower id) and only the parent's rows
  are divided.
* ``mode='single'``: one division (ties to the new child), then every centroid becomes
  its cluster's mean and only the parent's rows are re-assigned against all centroids.
  ``truncate=True`` truncates both vectors toward zero inside the distance.

Execution: the working table ``(id, features, cluster_id)`` is written to the state
folder after the root and after every split and read back persisted, which cuts the
lineage (a lost executor recomputes from that table, never from the start) and makes
the run resumable: a restart reads the last completed step and continues. Each round is
one aggregate job returning at most K rows to the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointflow.functions.vectors import element
from pointflow.operators.centroids import (
    COST_SCALE,
    assign_nearest,
    collect_means,
    distance_to_own_centroid,
    reassign_cluster,
    split_children,
    updated_centroids,
    with_centroid_matrix,
)
from pointflow.operators.sampling import seed_pair
from pointflow.plans.kmeans import two_means
from pointflow.session import checkpoint_root

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType(), False),
        T.StructField("n_clusters", T.IntegerType(), False),
        T.StructField("finished", T.BooleanType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("points_path", T.StringType(), False),
    ]
)


@dataclass
class SplitRecord:
    """One two-means call: which cluster was divided and the sizes on each side."""

    step: int
    parent_id: int
    new_id: int
    parent_size: int
    kept_size: int
    new_size: int


@dataclass
class BisectingResult:
    """Final membership ``(id..., cluster_id)``, centroids and the split history."""

    assignment: DataFrame
    centroids: dict[int, tuple[float, ...]]
    history: list[SplitRecord] = field(default_factory=list)
    state_dir: str = ""

    def membership_at(self, step: int) -> DataFrame:
        """Membership saved after ``step`` (0 is the root two-means)."""
        spark = self.assignment.sparkSession
        rows = spark.read.schema(PROGRESS_SCHEMA).json(f"{self.state_dir}/progress").where(F.col("step") == step).collect()
        if not rows:
            raise ValueError(f"no saved step {step}")
        return spark.read.parquet(rows[0].points_path)


@dataclass
class _State:
    step: int
    centroids: dict[int, tuple[float, ...]]
    history: list[SplitRecord]
    finished: bool = False
    points_path: str = ""

    def to_json(self) -> str:
        return json.dumps(
            {
                "centroids": {str(k): list(v) for k, v in self.centroids.items()},
                "history": [r.__dict__ for r in self.history],
            }
        )

    @staticmethod
    def from_row(row) -> "_State":
        d = json.loads(row.state)
        cents = {int(k): tuple(float(x) for x in v) for k, v in d["centroids"].items()}
        hist = [SplitRecord(**r) for r in d["history"]]
        return _State(int(row.step), cents, hist, bool(row.finished), row.points_path)


class _Store:
    """Saved steps: ``points/step=N/<attempt>`` (the working table) and ``progress``
    (appended JSON rows naming the completed attempt). Nothing is ever overwritten or
    deleted: a step interrupted while writing leaves an unreferenced attempt folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> _State | None:
        try:
            rows = self.spark.read.schema(PROGRESS_SCHEMA).json(f"{self.root}/progress").collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        return _State.from_row(max(rows, key=lambda r: (r.step, r.finished, len(r.state))))

    def points(self, state: _State) -> DataFrame:
        return self.spark.read.parquet(state.points_path)

    def write(self, working: DataFrame, state: _State) -> DataFrame:
        """Write the working table of a step, which counts only once :meth:`mark` has recorded it."""
        path = f"{self.root}/points/step={state.step}/{uuid.uuid4().hex}"
        working.write.mode("errorifexists").parquet(path)
        state.points_path = path
        return self.spark.read.parquet(path)

    def save(self, working: DataFrame, state: _State) -> DataFrame:
        saved = self.write(working, state)
        self.mark(state)
        return saved

    def mark(self, state: _State) -> None:
        row = [(state.step, len(state.centroids), state.finished, state.to_json(), state.points_path)]
        self.spark.createDataFrame(row, PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/progress")


class BisectingKMeans:
    """Configured bisecting k-means; :meth:`fit` runs (or resumes) it on a point table."""

    def __init__(
        self,
        k: int,
        dim: int,
        epsilon: float = 200.0,
        max_iters: int = 3,
        seed: int = 4096,
        split_seed: int = 2,
        mode: str = "refine",
        truncate: bool = False,
        id_col: str = "point_id",
        features: str = "features",
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        if mode not in ("refine", "single"):
            raise ValueError("mode is 'refine' or 'single'")
        self.k, self.dim, self.epsilon, self.max_iters = k, dim, float(epsilon), max_iters
        self.seed, self.split_seed, self.mode, self.truncate = seed, split_seed, mode, truncate
        self.id_col, self.features = id_col, features

    # -- helpers -----------------------------------------------------------------
    def _assign(self, df: DataFrame, cents, prefer=None) -> DataFrame:
        return assign_nearest(df, cents, self.dim, self.features, truncate=self.truncate, prefer=prefer, distance_col=None)

    def _costs(self, working: DataFrame, centroids: dict[int, tuple[float, ...]]) -> DataFrame:
        """Per cluster: size ``n``, distance-sum key ``cost_key`` to its own centroid, and
        whether it holds two distinct vectors (``splittable``)."""
        cents = sorted(centroids.items())
        with_matrix = with_centroid_matrix(working, "_cm", cents, self.features, self.truncate)
        own = distance_to_own_centroid(self.features, "cluster_id", cents, self.dim, self.truncate, matrix="_cm")
        # Single elements are compared, as Spark would sort all rows to aggregate whole vectors.
        elements = [element(self.features, i) for i in range(self.dim)]
        differ = reduce(or_, [F.min(x) != F.max(x) for x in elements])
        return (
            with_matrix.withColumn("_d", own)
            .groupBy("cluster_id")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.floor(F.col("_d") * F.lit(float(COST_SCALE))).cast("decimal(38,0)")).alias("cost_key"),
                differ.alias("splittable"),
            )
        )

    def _sizes(self, working: DataFrame, ids: Sequence[int]) -> dict[int, int]:
        rows = working.where(F.col("cluster_id").isin(list(ids))).groupBy("cluster_id").count().collect()
        out = {int(i): 0 for i in ids}
        out.update({int(r.cluster_id): int(r["count"]) for r in rows})
        return out

    # -- phases --------------------------------------------------------------------
    def _root(self, pts: DataFrame, store: _Store) -> tuple[DataFrame, _State]:
        pair = seed_pair(pts, self.seed, self.id_col, self.features)
        if len(pair) == 0:
            working = pts.withColumn("cluster_id", F.lit(1))
            state = _State(0, {}, [], finished=True)
            return store.save(working, state), state
        if len(pair) == 1 or self.k == 1:
            means = collect_means(pts.withColumn("cluster_id", F.lit(1)), self.dim, self.features)
            working = pts.withColumn("cluster_id", F.lit(1))
            state = _State(0, {1: means[1][1]}, [], finished=True)
            return store.save(working, state), state
        (_, v1), (_, v2) = pair
        max_iters = self.max_iters if self.mode == "refine" else 0
        cents, _moves = two_means(pts, (1, v1), (2, v2), self.dim, self.epsilon, max_iters, self.features, self.truncate)
        state = _State(0, dict(cents), [], finished=self.k <= 2)
        saved = store.write(self._assign(pts, cents), state)
        sizes = self._sizes(saved, [1, 2])
        state.history.append(SplitRecord(0, 1, 2, sizes[1] + sizes[2], sizes[1], sizes[2]))
        store.mark(state)
        return saved, state

    def _split(self, working: DataFrame, state: _State, store: _Store) -> tuple[DataFrame, _State]:
        m = len(state.centroids)
        costs = {int(r.cluster_id): r for r in self._costs(working, state.centroids).collect()}  # K rows
        candidates = [(r.cost_key, -cid) for cid, r in costs.items() if r.splittable]
        if not candidates:
            state.finished = True
            store.mark(state)
            return working, state
        parent = -max(candidates)[1]
        new_id = m + 1
        parent_rows = working.where(F.col("cluster_id") == parent)
        (_, v_keep), (_, v_new) = seed_pair(parent_rows, self.split_seed, self.id_col, self.features)
        cents = dict(state.centroids)
        if self.mode == "refine":
            pair, _moves = two_means(
                parent_rows,
                (parent, v_keep),
                (new_id, v_new),
                self.dim,
                self.epsilon,
                self.max_iters,
                self.features,
                self.truncate,
                first_prefer=new_id,
            )
            cents.update(dict(pair))
            nxt = reassign_cluster(working, parent, pair, self.dim, self.features, truncate=self.truncate)
        else:
            divided = split_children(working, parent, v_keep, new_id, v_new, self.dim, self.features, truncate=self.truncate)
            ordered = sorted(cents.items()) + [(new_id, tuple(v_new))]
            ordered = [(parent, tuple(v_keep)) if c == parent else (c, v) for c, v in ordered]
            means = collect_means(divided, self.dim, self.features)
            cents = dict(updated_centroids(ordered, means))
            # the split cluster's rows are those now in either child
            nxt = reassign_cluster(working, parent, sorted(cents.items()), self.dim, self.features, truncate=self.truncate)
        nxt_state = _State(state.step + 1, cents, list(state.history), finished=len(cents) >= self.k)
        saved = store.write(nxt, nxt_state)
        sizes = self._sizes(saved, [parent, new_id])  # reads the ids only
        nxt_state.history.append(SplitRecord(state.step + 1, parent, new_id, int(costs[parent].n), sizes[parent], sizes[new_id]))
        store.mark(nxt_state)
        return saved, nxt_state

    # -- entry point -------------------------------------------------------------
    def fit(self, points: DataFrame, state_dir: str | None = None, stop_after: int | None = None) -> BisectingResult:
        """Cluster ``points`` (``id_col``, ``features``).

        ``state_dir`` keeps the saved steps; an existing folder from an interrupted run
        is resumed from its last completed step. Without it a new folder is made under
        the session's checkpoint folder. ``stop_after`` ends the run after that many
        completed steps (the root is step 0), as an interruption would.
        """
        spark = points.sparkSession
        root = state_dir or f"{checkpoint_root(spark).rstrip('/')}/bisecting-{uuid.uuid4().hex}"
        store = _Store(spark, root)
        pts = points.select(self.id_col, self.features)
        state = store.latest()
        completed = 0
        if state is None:
            pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
            working, state = self._root(pts, store)
            pts.unpersist()
            completed += 1
        else:
            working = store.points(state)
        working = working.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            while not state.finished and len(state.centroids) < self.k:
                if stop_after is not None and completed >= stop_after:
                    break
                nxt, state = self._split(working, state, store)
                if nxt is not working:
                    working.unpersist()
                    working = nxt.persist(StorageLevel.MEMORY_AND_DISK)
                completed += 1
        finally:
            working.unpersist()
        final = store.points(state).select(self.id_col, "cluster_id")
        return BisectingResult(final, dict(state.centroids), list(state.history), root)
