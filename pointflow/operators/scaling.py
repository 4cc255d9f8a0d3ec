"""Put the dimensions of vectors on one scale, so that no single one decides the distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scale(points: DataFrame, dim: int) -> DataFrame:
    """``dim, mean, deviation`` of each dimension of ``features``, from one aggregate over all points.

    The deviation is that of the whole population, and exactly 0 where all values are equal.
    Without points, both are null.
    """
    per_dim = []
    for i in range(dim):
        value = F.get(F.col("features"), i)
        constant = F.min(value) == F.max(value)
        per_dim.append(F.struct(
            F.lit(i).alias("dim"),
            F.when(constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
            F.when(constant, F.lit(0.0)).otherwise(F.stddev_pop(value)).alias("deviation"),
        ))
    return points.agg(F.array(*per_dim).alias("scale")).select(F.inline("scale"))


def apply_scale(points: DataFrame, scale: DataFrame, dim: int) -> DataFrame:
    """``points`` with ``scaled``: (value - mean) / deviation in every dimension, and 0 where the deviation is 0.

    ``scale`` comes from :func:`fit_scale`, from these points or earlier ones; its ``dim`` rows become constants of the plan.
    """
    rows = {r.dim: (r["mean"], r.deviation) for r in scale.where(F.col("dim") < dim).collect()}
    if sorted(rows) != list(range(dim)):
        raise ValueError(f"the scale does not have one row for each of {dim} dimensions")
    values = [
        (F.get(F.col("features"), i) - F.lit(rows[i][0])) / F.lit(rows[i][1]) if rows[i][1] else F.lit(0.0)
        for i in range(dim)
    ]
    return points.withColumn("scaled", F.array(*values))
