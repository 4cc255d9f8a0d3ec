"""DuckDB reference SQL for the jobs in :mod:`pointflow.jobs.knn_jobs`."""

from __future__ import annotations

from pointflow.jobs.sql_parts import CLEAN_LABELED, CLEAN_MATRIX, CLEAN_QUERIES, dist_sql, hash_u, knn_ctes, sq_sql

_Q_T = f"WITH {CLEAN_QUERIES},\n{CLEAN_LABELED}"
_LABELLED_Q = "labelled_queries AS (SELECT * FROM clean_queries WHERE actual IS NOT NULL)"


def _accuracy(src: str, k: int) -> str:
    return f"""SELECT {k} AS k, count(*)::BIGINT AS n, count(*) FILTER (WHERE predicted = actual)::BIGINT AS correct,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE predicted = actual) / count(*) END::DOUBLE AS accuracy_pct
FROM {src}"""


PAIRWISE_DISTANCES_SQL = f"""{_Q_T}
SELECT q.query_id, t.point_id, {dist_sql('q.features', 't.features', 9)} AS distance FROM clean_queries q, clean_labeled t"""

KNN_JOIN_SQL = f"""{_Q_T},
{knn_ctes('clean_queries', 'clean_labeled', 4)}
SELECT query_id, rank::INT AS rank, neighbor_id, distance, label FROM nb"""

NEIGHBOR_VOTES_SQL = f"""{_Q_T},
{knn_ctes('clean_queries', 'clean_labeled', 4)}
SELECT query_id, label, votes::BIGINT AS votes, first_rank::INT AS first_rank FROM votes"""

_PROBE_9 = "[50.0, 0.0, 80.0, 0.0, 30.0, 0.0, 40.0, 40.0, 10.0]"

TOP_K_NEAREST_SQL = f"""WITH {CLEAN_LABELED}
SELECT (row_number() OVER (ORDER BY distance, point_id))::INT AS rank, point_id, distance, label FROM (
  SELECT point_id, label, {dist_sql('features', _PROBE_9, 9)} AS distance FROM clean_labeled
  ORDER BY distance, point_id LIMIT 100
)"""

KNN_CLASSIFY_SQL = f"""{_Q_T},
{knn_ctes('clean_queries', 'clean_labeled', 4)}
SELECT query_id, predicted, actual FROM pred"""

KNN_EVALUATE_HOLDOUT_SQL = f"""{_Q_T},
{_LABELLED_Q},
{knn_ctes('labelled_queries', 'clean_labeled', 4)}
{_accuracy('pred', 4)}"""

WRITE_KNN_REPORT_SQL = KNN_EVALUATE_HOLDOUT_SQL

KNN_EVALUATE_RESUBSTITUTION_SQL = f"""WITH {CLEAN_LABELED},
first AS (SELECT point_id, features, label AS actual FROM clean_labeled ORDER BY point_id LIMIT 400),
{knn_ctes('first', 'clean_labeled', 4, qkey='point_id')}
{_accuracy('pred', 4)}"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {CLEAN_LABELED}
SELECT point_id, CASE WHEN {hash_u("'42:' || point_id::VARCHAR")} < 0.8 THEN 'train' ELSE 'test' END AS split FROM clean_labeled"""

KNN_EVALUATE_RANDOM_SPLIT_SQL = f"""WITH {CLEAN_LABELED},
tagged AS (SELECT *, {hash_u("'42:' || point_id::VARCHAR")} < 0.8 AS is_train FROM clean_labeled),
train AS (SELECT * FROM tagged WHERE is_train),
test AS (SELECT point_id, features, label AS actual FROM tagged WHERE NOT is_train),
{knn_ctes('test', 'train', 1000, qkey='point_id')}
SELECT 1000 AS k, (SELECT count(*) FROM train)::BIGINT AS n_train, (SELECT count(*) FROM test)::BIGINT AS n_test,
  (SELECT count(*) FROM pred WHERE predicted = actual)::BIGINT AS correct,
  CASE WHEN (SELECT count(*) FROM test) > 0
       THEN 100.0 * (SELECT count(*) FROM pred WHERE predicted = actual) / (SELECT count(*) FROM test) END::DOUBLE AS accuracy_pct"""

_VOTE_OF_NB = """votes AS (SELECT label, count(*) AS votes, min(rank) AS first_rank FROM nb GROUP BY label),
win AS (SELECT label, votes FROM votes ORDER BY votes DESC, first_rank LIMIT 1)"""

KNN_CLASSIFY_PROBE_SQL = f"""WITH {CLEAN_MATRIX},
pts AS (SELECT point_id, features[10]::INT AS label, features[1:9] || features[11:13] AS v FROM clean_matrix),
nb AS (
  SELECT label, row_number() OVER (ORDER BY d2, point_id) AS rank FROM (
    SELECT point_id, label, {sq_sql('v', '[1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0]', range(12))} AS d2 FROM pts
    ORDER BY d2, point_id LIMIT 100)
),
{_VOTE_OF_NB}
SELECT label AS predicted, votes::BIGINT AS votes, (SELECT count(*) FROM nb)::BIGINT AS neighbors FROM win"""

KNN_ACCURACY_BY_K_SQL = f"""{_Q_T},
{_LABELLED_Q},
{knn_ctes('labelled_queries', 'clean_labeled', 8)},
ks AS (SELECT unnest([4, 5, 7, 8]) AS k),
kv AS (SELECT k, query_id, actual, label, count(*) AS votes, min(rank) AS first_rank FROM nb, ks WHERE rank <= k GROUP BY ALL),
kp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, query_id ORDER BY votes DESC, first_rank) r FROM kv) WHERE r = 1)
SELECT ks.k::INT AS k, count(kp.query_id)::BIGINT AS n, count(*) FILTER (WHERE kp.label = kp.actual)::BIGINT AS correct,
  CASE WHEN count(kp.query_id) > 0 THEN 100.0 * count(*) FILTER (WHERE kp.label = kp.actual) / count(kp.query_id) END::DOUBLE AS accuracy_pct
FROM ks LEFT JOIN kp USING (k) GROUP BY ks.k"""

KNN_CONFUSION_MATRIX_SQL = f"""{_Q_T},
{_LABELLED_Q},
{knn_ctes('labelled_queries', 'clean_labeled', 4)}
SELECT actual, predicted, count(*)::BIGINT AS n FROM pred GROUP BY actual, predicted"""

KNN_PER_CLASS_RECALL_SQL = f"""{_Q_T},
{_LABELLED_Q},
{knn_ctes('labelled_queries', 'clean_labeled', 4)}
SELECT actual AS label, count(*)::BIGINT AS n, count(*) FILTER (WHERE predicted = actual)::BIGINT AS correct,
  100.0 * count(*) FILTER (WHERE predicted = actual) / count(*) AS recall_pct
FROM pred GROUP BY actual"""

KNN_SELF_JOIN_SQL = f"""WITH {CLEAN_LABELED}
SELECT * FROM (
  SELECT q.point_id, (row_number() OVER (PARTITION BY q.point_id ORDER BY {dist_sql('q.features', 't.features', 9)}, t.point_id))::INT AS rank,
         t.point_id AS neighbor_id, {dist_sql('q.features', 't.features', 9)} AS distance, t.label
  FROM clean_labeled q JOIN clean_labeled t ON q.source = t.source
) WHERE rank <= 4"""

KNN_SELF_JOIN_EXCLUSIVE_SQL = f"""WITH {CLEAN_LABELED}
SELECT * FROM (
  SELECT q.point_id, (row_number() OVER (PARTITION BY q.point_id ORDER BY {dist_sql('q.features', 't.features', 9)}, t.point_id))::INT AS rank,
         t.point_id AS neighbor_id, {dist_sql('q.features', 't.features', 9)} AS distance, t.label
  FROM clean_labeled q JOIN clean_labeled t ON q.source = t.source AND q.point_id <> t.point_id
) WHERE rank <= 4"""

KNN_LABEL_AUDIT_SQL = f"""WITH {CLEAN_LABELED},
voters AS ({KNN_SELF_JOIN_EXCLUSIVE_SQL.removeprefix(f"WITH {CLEAN_LABELED}")}),
tally AS (SELECT point_id, label, count(*) AS votes, min(rank) AS first_rank FROM voters GROUP BY ALL),
won AS (
  SELECT point_id, label AS predicted, votes, (sum(votes) OVER (PARTITION BY point_id))::BIGINT AS neighbors,
         row_number() OVER (PARTITION BY point_id ORDER BY votes DESC, first_rank) AS place
  FROM tally
)
SELECT c.point_id, c.source, c.label, w.predicted, w.votes, w.neighbors
FROM clean_labeled c JOIN won w ON c.point_id = w.point_id AND w.place = 1
WHERE w.predicted <> c.label"""

# -- reports over raw lines ---------------------------------------------------------------

VALID_LABELED_LINES = r"""tok AS (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r]+') AS t FROM labeled_lines),
valid AS (
  SELECT file_name, line_no, [t[1]::DOUBLE, t[2]::DOUBLE, t[3]::DOUBLE, t[4]::DOUBLE, t[5]::DOUBLE, t[6]::DOUBLE,
         t[7]::DOUBLE, t[8]::DOUBLE, t[9]::DOUBLE] AS features, TRY_CAST(t[10] AS INT) AS label
  FROM tok WHERE len(t) = 10 AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) AND TRY_CAST(t[10] AS INT) IS NOT NULL
)"""

_REPORT_D = dist_sql("q.features", "t.features", 9)

KNN_RESUBSTITUTION_REPORT_SQL = f"""WITH {VALID_LABELED_LINES},
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) r FROM valid) WHERE r <= 400),
nb AS (
  SELECT * FROM (
    SELECT q.file_name, q.line_no AS q_line, q.label AS actual, t.label,
           row_number() OVER (PARTITION BY q.file_name, q.line_no ORDER BY {_REPORT_D}, t.line_no) AS rank
    FROM q JOIN valid t ON q.file_name = t.file_name
  ) WHERE rank <= 4
),
votes AS (SELECT file_name, q_line, actual, label, count(*) votes, min(rank) first_rank FROM nb GROUP BY ALL),
pred AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, q_line ORDER BY votes DESC, first_rank) r FROM votes) WHERE r = 1)
SELECT file_name, 4 AS k, count(*)::BIGINT AS n, count(*) FILTER (WHERE label = actual)::BIGINT AS correct,
  100.0 * count(*) FILTER (WHERE label = actual) / count(*) AS accuracy_pct
FROM pred WHERE actual IS NOT NULL GROUP BY file_name"""

KNN_HOLDOUT_REPORT_SQL = f"""WITH {VALID_LABELED_LINES},
train AS (SELECT * FROM valid WHERE suffix(file_name, '.trn')),
q AS (SELECT * FROM valid WHERE suffix(file_name, '.tst') ORDER BY file_name, line_no LIMIT 30),
nb AS (
  SELECT * FROM (
    SELECT q.file_name AS q_file, q.line_no AS q_line, q.label AS actual, t.label,
           row_number() OVER (PARTITION BY q.file_name, q.line_no ORDER BY {_REPORT_D}, t.file_name, t.line_no) AS rank
    FROM q CROSS JOIN train t
  ) WHERE rank <= 4
),
votes AS (SELECT q_file, q_line, actual, label, count(*) votes, min(rank) first_rank FROM nb GROUP BY ALL),
pred AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY q_file, q_line ORDER BY votes DESC, first_rank) r FROM votes) WHERE r = 1)
SELECT 4 AS k, count(*)::BIGINT AS n, count(*) FILTER (WHERE label = actual)::BIGINT AS correct,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE label = actual) / count(*) END::DOUBLE AS accuracy_pct
FROM pred WHERE actual IS NOT NULL"""

KNN_RANDOM_SPLIT_REPORT_SQL = f"""WITH {VALID_LABELED_LINES},
tagged AS (SELECT *, {hash_u("'42:' || file_name || ':' || line_no::VARCHAR")} < 0.8 AS is_train FROM valid),
train AS (SELECT * FROM tagged WHERE is_train),
q AS (SELECT * FROM tagged WHERE NOT is_train),
nb AS (
  SELECT * FROM (
    SELECT q.file_name, q.line_no AS q_line, t.label,
           row_number() OVER (PARTITION BY q.file_name, q.line_no ORDER BY {_REPORT_D}, t.line_no) AS rank
    FROM q JOIN train t ON q.file_name = t.file_name
  ) WHERE rank <= 1000
),
votes AS (SELECT file_name, q_line, label, count(*) votes, min(rank) first_rank FROM nb GROUP BY ALL),
pred AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, q_line ORDER BY votes DESC, first_rank) r FROM votes) WHERE r = 1),
scored AS (SELECT q.file_name, q.label AS actual, p.label AS predicted FROM q LEFT JOIN pred p ON p.file_name = q.file_name AND p.q_line = q.line_no),
ntrain AS (SELECT file_name, count(*) AS n_train FROM train GROUP BY file_name)
SELECT s.file_name, 1000 AS k, coalesce(max(n.n_train), 0)::BIGINT AS n_train, count(*)::BIGINT AS n_test,
  count(*) FILTER (WHERE s.predicted = s.actual)::BIGINT AS correct,
  100.0 * count(*) FILTER (WHERE s.predicted = s.actual) / count(*) AS accuracy_pct
FROM scored s LEFT JOIN ntrain n USING (file_name) GROUP BY s.file_name"""

VALID_MATRIX_LINES = r"""fld AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM matrix_lines),
valid AS (
  SELECT file_name, line_no, list_transform(f, lambda x: x::DOUBLE) AS features
  FROM fld WHERE len(f) = 13 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
)"""

KNN_PROBE_REPORT_SQL = f"""WITH {VALID_MATRIX_LINES},
pts AS (SELECT file_name, line_no, features[10]::INT AS label, features[1:9] || features[11:13] AS v FROM valid),
nb AS (
  SELECT label, row_number() OVER (ORDER BY d2, file_name, line_no) AS rank FROM (
    SELECT file_name, line_no, label, {sq_sql('v', '[1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0,1.0]', range(12))} AS d2 FROM pts
    ORDER BY d2, file_name, line_no LIMIT 100)
),
{_VOTE_OF_NB}
SELECT (SELECT count(*) FROM valid)::BIGINT AS n_valid, label AS predicted, votes::BIGINT AS votes,
  (SELECT count(*) FROM nb)::BIGINT AS neighbors FROM win"""

KNN_CLASSIFY_STREAM_SQL = f"""{_Q_T},
{knn_ctes('clean_queries', 'clean_labeled', 4)}
SELECT p.query_id, p.predicted, p.actual, q.event_time FROM pred p JOIN clean_queries q USING (query_id)"""
