"""DuckDB reference SQL for the jobs in :mod:`pointflow.jobs.load_jobs`."""

from __future__ import annotations

from pointflow.jobs.knn_sql import VALID_LABELED_LINES, VALID_MATRIX_LINES
from pointflow.jobs.sql_parts import CLEAN_LABELED, CLEAN_MATRIX, nearest_cte, seeds_cte

LOAD_CLEAN_MATRIX_POINTS_SQL = f"""WITH {CLEAN_MATRIX}
SELECT point_id, batch, features, loaded_at FROM clean_matrix"""

LOAD_CLEAN_LABELED_POINTS_SQL = f"""WITH {CLEAN_LABELED}
SELECT point_id, source, features, label, loaded_at FROM clean_labeled"""

ASSIGN_POINTS_UPSERT_SQL = f"""WITH {CLEAN_MATRIX},
{seeds_cte('matrix-k4')},
{nearest_cte('clean_matrix', 'seeds', 13)},
latest AS (SELECT point_id, arg_max(cluster_id, saved_at) AS saved FROM saved_assignments WHERE run_id = 'bkm-k4' GROUP BY point_id)
SELECT a.point_id, coalesce(l.saved, a.cluster_id)::INT AS cluster_id, CASE WHEN l.saved IS NOT NULL THEN 'saved' ELSE 'new' END AS origin
FROM assigned a LEFT JOIN latest l USING (point_id)"""

DUPLICATE_VECTORS_SQL = f"""WITH {CLEAN_LABELED},
norm AS (SELECT point_id, label, list_transform(features, lambda x: x + 0.0) AS v FROM clean_labeled)
SELECT min(point_id) AS first_id, count(*)::BIGINT AS n_points, count(DISTINCT label)::BIGINT AS n_labels,
  list(point_id ORDER BY point_id) AS point_ids
FROM norm GROUP BY v HAVING count(*) >= 2"""

FEATURE_RANGES_SQL = f"""WITH {CLEAN_LABELED}
SELECT (d - 1)::INT AS dim, count(*)::BIGINT AS n, min(features[d]) AS min_value, max(features[d]) AS max_value,
  sum(features[d]) / count(*) AS mean_value
FROM clean_labeled, range(1, 10) t(d) GROUP BY d"""

LABEL_DISTRIBUTION_SQL = """WITH pts AS (SELECT DISTINCT ON (point_id) point_id, source, label FROM labeled_points)
SELECT source, label, count(*)::BIGINT AS n FROM pts GROUP BY source, label"""

SCAN_TEXT_LINES_SQL = r"""SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, file_name, line_no,
  CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS value
FROM labeled_lines"""

TOKENIZE_LINES_SQL = r"""SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r]+') AS tokens FROM labeled_lines"""

_IDS = "ids AS (SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id FROM {table})"

READ_LABELED_POINTS_SQL = f"""WITH {_IDS.format(table='labeled_lines')},
{VALID_LABELED_LINES}
SELECT i.id, v.file_name, v.features, v.label FROM valid v JOIN ids i USING (file_name, line_no)"""

READ_POINT_MATRIX_SQL = f"""WITH {_IDS.format(table='matrix_lines')},
{VALID_MATRIX_LINES}
SELECT i.id, v.file_name, v.features FROM valid v JOIN ids i USING (file_name, line_no)"""

FILTER_BY_WIDTH_SQL = r"""SELECT file_name, line_no, line FROM matrix_lines
WHERE len(string_split(regexp_replace(line, '\r$', ''), chr(9))) = 13"""

CAST_FEATURES_SQL = f"""WITH {VALID_MATRIX_LINES}
SELECT file_name, line_no, list_transform(f, lambda x: TRY_CAST(x AS BIGINT)) AS features FROM fld
WHERE len(f) = 13 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))"""

ROW_COUNT_SQL = f"""WITH {VALID_MATRIX_LINES}
SELECT (SELECT count(*) FROM matrix_lines)::BIGINT AS n_lines, (SELECT count(*) FROM valid)::BIGINT AS n_valid"""

VALIDATE_LABELED_LINES_SQL = r"""WITH tok AS (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r]+') AS t FROM labeled_lines)
SELECT file_name, line_no,
  CASE WHEN len(t) = 0 THEN 'blank' WHEN len(t) <> 10 THEN 'wrong_width'
       WHEN NOT list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) THEN 'bad_token'
       ELSE 'valid' END AS status,
  len(t)::INT AS n_tokens
FROM tok"""

VALIDATE_MATRIX_LINES_SQL = r"""WITH fld AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS l, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM matrix_lines
)
SELECT file_name, line_no,
  CASE WHEN line_no IN (1, 2) THEN 'preamble'
       WHEN regexp_full_match(l, '[ \t\n\x0B\f\r]*') THEN 'blank'
       WHEN len(f) <> 13 THEN 'wrong_width'
       WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) THEN 'bad_token'
       ELSE 'valid' END AS status,
  len(f)::INT AS n_fields
FROM fld"""

UNSEEN_TEST_LINES_SQL = f"""WITH {VALID_LABELED_LINES},
numbers AS (SELECT *, list_transform(features, lambda x: x + 0.0) AS v FROM valid)
SELECT file_name, line_no, features, label FROM numbers
WHERE ends_with(file_name, '.tst') AND v NOT IN (SELECT v FROM numbers WHERE ends_with(file_name, '.trn'))"""
