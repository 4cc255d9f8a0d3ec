"""Report text built with Spark string functions.

Formats (kept identical to the saved reports users compare against):

* kNN summary:   ``ACCURACY = <pct> in <seconds> SECONDS FOR <k> neighbours and <n> testcases``
* cluster sizes: ``CLUSTER NUMBER <cluster_id> has <n> elements``
* member rows:   ``[v0, v1, ..., v12, cluster_id]`` with the values as decimal integers
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracketed_row(features: str | Column, dim: int, cluster: str | Column) -> Column:
    """``'[' + values and cluster id joined by ', ' + ']'``; values are whole numbers."""
    f = _col(features)
    parts = [F.get(f, i).cast("long").cast("string") for i in range(dim)] + [_col(cluster).cast("string")]
    return F.concat(F.lit("["), F.array_join(F.array(*parts), ", "), F.lit("]"))


def accuracy_line(pct: str | Column, seconds: float, k: str | Column, n: str | Column) -> Column:
    """The one-line kNN summary; a null accuracy (no test rows) is written as ``None``."""
    return F.concat(
        F.lit("ACCURACY = "),
        F.coalesce(_col(pct).cast("string"), F.lit("None")),
        F.lit(" in "),
        F.lit(repr(float(seconds))),
        F.lit(" SECONDS FOR "),
        _col(k).cast("string"),
        F.lit(" neighbours and "),
        _col(n).cast("string"),
        F.lit(" testcases"),
    )


def cluster_size_line(cluster: str | Column, n: str | Column) -> Column:
    """``CLUSTER NUMBER <i> has <n> elements``."""
    return F.concat(F.lit("CLUSTER NUMBER "), _col(cluster).cast("string"), F.lit(" has "), _col(n).cast("string"), F.lit(" elements"))
