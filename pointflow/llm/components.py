"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointflow.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a smaller one within reach.

    ``edges`` has long columns ``a`` and ``b``; a component's name is its smallest node,
    which itself gets no row. Each pass ties every node to its smallest neighbour, moves
    the node's other edges there, and skips one step on the way to the smallest node.
    Nothing is collected; a pass starts from the written result of the one before.
    """
    edges = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    while True:
        edges = saved(edges.distinct(), "edges")
        parent = saved(edges.groupBy("b").agg(F.min("a").alias("p")), "parents")
        moved = edges.join(parent, "b").where("a != p").select(F.col("p").alias("a"), F.col("a").alias("b"))
        above = parent.select(F.col("b").alias("p"), F.col("p").alias("top"))
        tied = parent.join(above, "p", "left")
        if moved.isEmpty() and tied.where("top is not null").isEmpty():
            return parent.select(F.col("b").alias("node"), F.col("p").alias("component"))
        edges = tied.select(F.coalesce("top", "p").alias("a"), "b").union(moved)
