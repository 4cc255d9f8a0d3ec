"""DuckDB reference SQL for the jobs in :mod:`pointflow.jobs.centroid_jobs`."""

from __future__ import annotations

from pointflow.jobs.sql_parts import (
    CLEAN_MATRIX,
    CLEAN_PLANE,
    dist_sql,
    hash_u,
    mean_list,
    nearest_cte,
    seeds_cte,
    sq_sql,
    trunc_list,
)

_BASE = f"WITH {CLEAN_MATRIX},\n{seeds_cte('matrix-k3')},\n{nearest_cte('clean_matrix', 'seeds', 13)}"

ASSIGN_NEAREST_CENTROID_SQL = f"""{_BASE}
SELECT point_id, batch, cluster_id::INT AS cluster_id, distance FROM assigned"""

CLUSTER_CENTROIDS_SQL = f"""{_BASE}
SELECT cluster_id::INT AS cluster_id, count(*)::BIGINT AS n, {mean_list('features', 13)} AS centroid
FROM assigned GROUP BY cluster_id"""

GLOBAL_CENTROID_SQL = f"""WITH {CLEAN_MATRIX}
SELECT count(*)::BIGINT AS n, CASE WHEN count(*) > 0 THEN {mean_list('features', 13)} END AS centroid FROM clean_matrix"""

CLUSTER_COST_SQL = f"""{_BASE}
SELECT cluster_id::INT AS cluster_id, count(*)::BIGINT AS n, sum(distance::DECIMAL(38,18))::DOUBLE AS cost
FROM assigned GROUP BY cluster_id"""

WORST_CLUSTER_SQL = f"""{_BASE},
costs AS (
  SELECT cluster_id, sum(distance::DECIMAL(38,18))::DOUBLE AS cost, sum(floor(distance * 1000000.0)::DECIMAL(38,0)) AS cost_key
  FROM assigned GROUP BY cluster_id
)
SELECT cluster_id::INT AS cluster_id, cost FROM costs ORDER BY cost_key DESC, cluster_id LIMIT 1"""

CLUSTER_MEMBERS_SQL = f"""{_BASE}
SELECT cluster_id::INT AS cluster_id, count(*)::BIGINT AS n, list(point_id ORDER BY point_id)[1:1000] AS members
FROM assigned GROUP BY cluster_id"""

_NEW_CENTROIDS = f"""means AS (SELECT cluster_id, {mean_list('features', 13)} AS m FROM assigned GROUP BY cluster_id),
moved AS (SELECT s.cluster_id, s.centroid AS old, coalesce(m.m, s.centroid) AS new FROM seeds s LEFT JOIN means m USING (cluster_id))"""

CENTROID_SHIFT_SQL = f"""{_BASE},
{_NEW_CENTROIDS}
SELECT cluster_id::INT AS cluster_id, {dist_sql('old', 'new', 13)} AS shift, {dist_sql('old', 'new', 13)} > 200.0 AS moved FROM moved"""

ASSIGNMENT_CHANGES_SQL = f"""{_BASE},
{_NEW_CENTROIDS},
new_seeds AS (SELECT cluster_id, new AS centroid FROM moved),
{nearest_cte('clean_matrix', 'new_seeds', 13, name='after')}
SELECT count(*)::BIGINT AS n_points, count(*) FILTER (WHERE a.cluster_id <> b.cluster_id)::BIGINT AS n_changed
FROM assigned a JOIN after b USING (point_id)"""

SAMPLE_SEED_CENTROIDS_SQL = f"""WITH {CLEAN_MATRIX},
keyed AS (SELECT point_id, features, {hash_u("'4096:' || point_id::VARCHAR")} AS u FROM clean_matrix),
first AS (SELECT * FROM keyed ORDER BY u, point_id LIMIT 1),
second AS (SELECT k.* FROM keyed k, first f WHERE k.features <> f.features ORDER BY k.u, k.point_id LIMIT 1)
SELECT 1 AS cluster_id, point_id, features AS centroid FROM first
UNION ALL SELECT 2, point_id, features FROM second"""

RANDOM_BOX_CENTROIDS_SQL = f"""WITH {CLEAN_PLANE},
box AS (SELECT min(features[1]) lo0, max(features[1]) hi0, min(features[2]) lo1, max(features[2]) hi1 FROM clean_plane),
ids AS (SELECT range::INT AS cluster_id FROM range(1, 4))
SELECT cluster_id,
  [floor(lo0 + {hash_u("'200:' || cluster_id::VARCHAR || ':0'")} * (hi0 - lo0)),
   floor(lo1 + {hash_u("'200:' || cluster_id::VARCHAR || ':1'")} * (hi1 - lo1))] AS centroid
FROM ids, box"""

EUCLIDEAN_DISTANCE_SQL = f"""WITH {CLEAN_MATRIX},
c AS (SELECT centroid FROM seed_centroids WHERE run_id = 'matrix-k3' AND cluster_id = 1)
SELECT point_id, {dist_sql('p.features', 'c.centroid', 13)} AS distance FROM clean_matrix p, c"""

SQUARED_DISTANCE_SQL = f"""WITH {CLEAN_MATRIX},
c AS (SELECT centroid FROM seed_centroids WHERE run_id = 'matrix-k3' AND cluster_id = 1)
SELECT point_id, {sq_sql('p.features', 'c.centroid', [1, 11])} AS d2 FROM clean_matrix p, c"""

TRUNCATED_DISTANCE_SQL = f"""{_BASE},
means AS (SELECT cluster_id, {mean_list('features', 13)} AS m FROM assigned GROUP BY cluster_id)
SELECT a.point_id, a.cluster_id::INT AS cluster_id,
       {dist_sql(trunc_list('a.features', 13), trunc_list('m.m', 13), 13)} AS distance
FROM assigned a JOIN means m USING (cluster_id)"""

CENTROID_DISTANCE_COLUMNS_SQL = f"""WITH {CLEAN_PLANE},
c1 AS (SELECT centroid FROM seed_centroids WHERE run_id = 'plane-k3' AND cluster_id = 1),
c2 AS (SELECT centroid FROM seed_centroids WHERE run_id = 'plane-k3' AND cluster_id = 2),
c3 AS (SELECT centroid FROM seed_centroids WHERE run_id = 'plane-k3' AND cluster_id = 3)
SELECT p.point_id,
  {dist_sql('p.features', 'c1.centroid', 2)} AS distance_from_1,
  {dist_sql('p.features', 'c2.centroid', 2)} AS distance_from_2,
  {dist_sql('p.features', 'c3.centroid', 2)} AS distance_from_3
FROM clean_plane p, c1, c2, c3"""

CLOSEST_DISTANCE_COLUMN_SQL = f"""WITH {CLEAN_PLANE},
{seeds_cte('plane-k3')},
{nearest_cte('clean_plane', 'seeds', 2)}
SELECT point_id, cluster_id::INT AS closest, distance FROM assigned"""

ASSIGN_SPLIT_CHILDREN_SQL = f"""{_BASE},
kept AS (SELECT centroid FROM seed_centroids WHERE run_id = 'matrix-k3' AND cluster_id = 2),
child AS (SELECT centroid FROM seed_centroids WHERE run_id = 'matrix-k4' AND cluster_id = 4)
SELECT a.point_id,
  (CASE WHEN a.cluster_id = 2 AND {dist_sql('a.features', 'child.centroid', 13)} <= {dist_sql('a.features', 'kept.centroid', 13)}
        THEN 4 ELSE a.cluster_id END)::INT AS cluster_id
FROM assigned a, kept, child"""

ATTACH_CLUSTER_ATTRIBUTES_SQL = f"""{_BASE}
SELECT a.point_id, a.cluster_id::INT AS cluster_id, s.color, s.marker
FROM assigned a LEFT JOIN cluster_styles s ON s.cluster_id = a.cluster_id"""

INIT_CLUSTER_COLUMN_SQL = f"""WITH {CLEAN_MATRIX}
SELECT point_id, features, 0 AS cluster_id FROM clean_matrix"""

FILTER_CLUSTER_SQL = f"""{_BASE}
SELECT point_id, features FROM assigned WHERE cluster_id = 2"""

CLUSTER_SIZES_SQL = f"""WITH {CLEAN_MATRIX},
{seeds_cte('matrix-k6')},
{nearest_cte('clean_matrix', 'seeds', 13)},
counts AS (SELECT cluster_id, count(*) AS n FROM assigned GROUP BY cluster_id)
SELECT s.cluster_id::INT AS cluster_id, coalesce(c.n, 0)::BIGINT AS n FROM seeds s LEFT JOIN counts c USING (cluster_id)"""

FORMAT_REPORT_LINES_SQL = f"""{_BASE}
SELECT point_id, cluster_id::INT AS cluster_id,
  '[' || array_to_string(list_transform(features, lambda x: x::BIGINT::VARCHAR) || [cluster_id::VARCHAR], ', ') || ']' AS line
FROM assigned"""

SELECT_FEATURES_LABEL_SQL = f"""WITH {CLEAN_MATRIX}
SELECT point_id, features[10]::INT AS label, features[1:9] || features[11:13] AS features FROM clean_matrix"""

PROJECT_DIMENSION_SQL = f"""WITH {CLEAN_MATRIX}
SELECT point_id, (d - 1)::INT AS dim, features[d] AS value FROM clean_matrix, range(1, 14) t(d)"""

ASSIGNMENT_COUNTS_BY_BATCH_SQL = f"""{_BASE}
SELECT batch, cluster_id::INT AS cluster_id, count(*)::BIGINT AS n FROM assigned GROUP BY batch, cluster_id"""

WRITE_CLUSTER_REPORT_SQL = f"""WITH {CLEAN_MATRIX},
{seeds_cte('matrix-k4')},
{nearest_cte('clean_matrix', 'seeds', 13)},
counts AS (SELECT cluster_id, count(*) AS n FROM assigned GROUP BY cluster_id)
SELECT s.cluster_id::INT AS cluster_id, coalesce(c.n, 0)::BIGINT AS n,
  'CLUSTER NUMBER ' || s.cluster_id::VARCHAR || ' has ' || coalesce(c.n, 0)::VARCHAR || ' elements' AS line
FROM seeds s LEFT JOIN counts c USING (cluster_id)"""

ASSIGN_CENTROID_STREAM_SQL = f"""{_BASE}
SELECT point_id, batch, cluster_id::INT AS cluster_id FROM assigned"""
