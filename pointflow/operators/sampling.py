"""Reproducible sampling: hash splits, seed pairs and random starting centroids.

All randomness comes from :func:`pointflow.functions.hashing.hash_uniform`, so a row's
draw depends only on the seed and its id: the same rows are chosen at any partitioning,
after task retries and across engines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointflow.functions.hashing import hash_uniform


def train_test_split(points: DataFrame, fraction: float = 0.8, seed: int = 42, key: str | Sequence[str] = "point_id") -> DataFrame:
    """Add ``split``: 'train' when u(seed, key) < fraction, else 'test'."""
    keys = [key] if isinstance(key, str) else list(key)
    u = hash_uniform(seed, *keys)
    return points.withColumn("split", F.when(u < F.lit(float(fraction)), F.lit("train")).otherwise(F.lit("test")))


def seed_pair(
    points: DataFrame,
    seed: int,
    id_col: str = "point_id",
    features: str = "features",
) -> list[tuple[int, tuple[float, ...]]]:
    """Two distinct seed rows by hash order.

    The first is the row with the smallest ``(u(seed, id), id)``; the second is the first
    row in that order whose vector differs from the first's. Each is one global
    ``min`` aggregate (partial per task, one row per task shuffled). Returns
    ``[(id, vector)]`` with one entry when all vectors are equal and none when empty.
    """
    keyed = points.select(F.struct(hash_uniform(seed, id_col).alias("u"), F.col(id_col).alias("id"), F.col(features).alias("f")).alias("s"))
    first = keyed.agg(F.min("s").alias("m")).collect()[0].m
    if first is None:
        return []
    v1 = [float(x) for x in first.f]
    lit_v1 = F.array(*[F.lit(x) for x in v1])
    second = keyed.where(F.col("s.f") != lit_v1).agg(F.min("s").alias("m")).collect()[0].m
    out = [(int(first.id), tuple(v1))]
    if second is not None:
        out.append((int(second.id), tuple(float(x) for x in second.f)))
    return out


def sample_seed_centroids(spark: SparkSession, points: DataFrame, seed: int = 4096, id_col: str = "point_id", features: str = "features") -> DataFrame:
    """``cluster_id, point_id, centroid`` for the seed pair, numbered 1 and 2."""
    pair = seed_pair(points, seed, id_col, features)
    schema = T.StructType(
        [
            T.StructField("cluster_id", T.IntegerType(), False),
            T.StructField("point_id", T.LongType(), False),
            T.StructField("centroid", T.ArrayType(T.DoubleType()), True),
        ]
    )
    return spark.createDataFrame([(i + 1, pid, list(v)) for i, (pid, v) in enumerate(pair)], schema)


def random_box_centroids(points: DataFrame, k: int = 3, seed: int = 200, dim: int = 2, features: str = "features", integer: bool = True) -> DataFrame:
    """K starting centroids drawn uniformly inside the bounding box of the points.

    The box is one aggregate (per-dimension min and max); it is crossed with the K
    cluster ids and value ``lo + u * (hi - lo)`` uses u = hash of ``'<seed>:<c>:<d>'``,
    floored for integer data. Output: ``cluster_id, centroid``.
    """
    spark = points.sparkSession
    box = points.agg(
        *[F.min(F.get(F.col(features), d)).alias(f"lo{d}") for d in range(dim)],
        *[F.max(F.get(F.col(features), d)).alias(f"hi{d}") for d in range(dim)],
    )
    draws = spark.range(1, k + 1).select(
        F.col("id").cast("int").alias("cluster_id"),
        F.array(*[hash_uniform(seed, F.col("id"), F.lit(d)) for d in range(dim)]).alias("u"),
    )
    vals = []
    for d in range(dim):
        v = F.col(f"lo{d}") + F.get(F.col("u"), d) * (F.col(f"hi{d}") - F.col(f"lo{d}"))
        vals.append(F.floor(v).cast("double") if integer else v)
    return draws.crossJoin(box).select("cluster_id", F.array(*vals).alias("centroid"))
