"""Compare a Spark job's result with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb

SIGNIFICANT = 12


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{SIGNIFICANT}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Problems found (empty when the results agree): columns, row count, values."""
    problems = []
    cols, expected = duck_rows(data_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    got = normalize(tuple(r) for r in spark_df.collect())
    exp = normalize(expected)
    if len(got) != len(exp):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(exp)}")
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    if diff:
        problems.append(f"{len(diff)} rows differ, first: spark {diff[0][0]} vs sql {diff[0][1]}")
    return problems
