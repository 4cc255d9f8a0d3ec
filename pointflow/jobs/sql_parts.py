"""Building blocks of the DuckDB reference SQL that states what each job returns.

The reference statements run on one machine over the same tables (registered as views
under their table names) and serve as independent checks of the Spark jobs. Distances
are written exactly as the Spark expressions evaluate them: squared differences added
from the first dimension to the last, then one square root. DuckDB lists are 1-based.
"""

from __future__ import annotations

from collections.abc import Sequence


def sq_sql(a: str, b: str, dims: Sequence[int]) -> str:
    """Squared distance between two list expressions over 0-based ``dims``."""
    terms = [f"(({a})[{i + 1}] - ({b})[{i + 1}]) * (({a})[{i + 1}] - ({b})[{i + 1}])" for i in dims]
    return "(" + " + ".join(terms) + ")"


def dist_sql(a: str, b: str, dim: int) -> str:
    """Euclidean distance over all ``dim`` dimensions."""
    return f"sqrt({sq_sql(a, b, range(dim))})"


def trunc_list(a: str, dim: int) -> str:
    """List with every element truncated toward zero."""
    return "[" + ", ".join(f"trunc(({a})[{i + 1}])" for i in range(dim)) + "]"


def mean_list(features: str, dim: int) -> str:
    """Per-dimension mean of a list column inside a GROUP BY."""
    return "[" + ", ".join(f"sum(({features})[{i + 1}]) / count(*)" for i in range(dim)) + "]"


def clean_vector(features: str, dim: int) -> str:
    """Predicate: non-null, ``dim`` elements, none null or NaN."""
    return (
        f"{features} IS NOT NULL AND len({features}) = {dim} "
        f"AND list_bool_and(list_transform({features}, lambda x: x IS NOT NULL AND NOT isnan(x)))"
    )


def hash_u(text_sql: str) -> str:
    """u = first 8 hex digits of md5(text) as an integer over 2^32."""
    return f"(('0x' || substr(md5({text_sql}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


CLEAN_MATRIX = f"""clean_matrix AS (
  SELECT DISTINCT ON (point_id) point_id, batch, features, loaded_at
  FROM matrix_points WHERE {clean_vector('features', 13)}
)"""

CLEAN_LABELED = f"""clean_labeled AS (
  SELECT DISTINCT ON (point_id) point_id, source, features, label, loaded_at
  FROM labeled_points WHERE label IS NOT NULL AND {clean_vector('features', 9)}
)"""

CLEAN_QUERIES = f"""clean_queries AS (
  SELECT DISTINCT ON (query_id) query_id, features, label AS actual, event_time
  FROM query_points WHERE {clean_vector('features', 9)}
)"""

CLEAN_PLANE = """clean_plane AS (
  SELECT DISTINCT ON (point_id) point_id, [x::DOUBLE, y::DOUBLE] AS features
  FROM plane_points WHERE x IS NOT NULL AND y IS NOT NULL
)"""


def seeds_cte(run_id: str, name: str = "seeds") -> str:
    return f"{name} AS (SELECT cluster_id, centroid FROM seed_centroids WHERE run_id = '{run_id}')"


def nearest_cte(points: str, seeds: str, dim: int, name: str = "assigned", cols: str = "p.*") -> str:
    """Each point with its nearest seed (ties to the lowest id) and the distance."""
    d = dist_sql("p.features", "s.centroid", dim)
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {cols}, s.cluster_id, {d} AS distance,
           row_number() OVER (PARTITION BY p.point_id ORDER BY {d}, s.cluster_id) AS rn
    FROM {points} p CROSS JOIN {seeds} s
  ) WHERE rn = 1
)"""


def knn_ctes(queries: str, train: str, k: int, qkey: str = "query_id", tkey: str = "point_id", extra_q: str = "actual") -> str:
    """``nb`` (k nearest by distance then training id), ``votes`` and ``pred``."""
    d = dist_sql("q.features", "t.features", 9)
    return f"""nb AS (
  SELECT * FROM (
    SELECT q.{qkey} AS query_id, q.{extra_q} AS actual, t.{tkey} AS neighbor_id, t.label, {d} AS distance,
           row_number() OVER (PARTITION BY q.{qkey} ORDER BY {d}, t.{tkey}) AS rank
    FROM {queries} q CROSS JOIN {train} t
  ) WHERE rank <= {k}
),
votes AS (
  SELECT query_id, actual, label, count(*) AS votes, min(rank) AS first_rank FROM nb GROUP BY query_id, actual, label
),
pred AS (
  SELECT query_id, actual, label AS predicted, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, first_rank) AS r FROM votes
  ) WHERE r = 1
)"""
