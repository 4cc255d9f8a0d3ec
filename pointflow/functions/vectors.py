"""Column expressions over fixed-width numeric vectors stored as ``array<double>``.

Distances are unrolled into one arithmetic expression per dimension so that they stay
inside whole-stage code generation (higher-order functions such as ``zip_with`` are
interpreted). Dimensions are added from left to right, so results are bit-identical to
any engine that evaluates ``sqrt(sum((a[i] - b[i]) * (a[i] - b[i])))`` in index order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Sequence[float]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element(v: str | Column | Vector, i: int) -> Column:
    """Element ``i`` of an array column, or of a literal vector."""
    if isinstance(v, (str, Column)):
        return F.get(_col(v), i)
    return F.lit(float(v[i]))


def truncated(v: str | Column | Vector, dim: int) -> list[Column] | list[float]:
    """Truncate every element toward zero (3.9 -> 3, -4.9 -> -4), keeping doubles."""
    if isinstance(v, (str, Column)):
        return [element(v, i).cast("long").cast("double") for i in range(dim)]
    return [float(math.trunc(x)) for x in v]


def _elements(v, dim: int, truncate: bool):
    if truncate:
        return truncated(v, dim)
    if isinstance(v, (str, Column)):
        return [element(v, i) for i in range(dim)]
    return [float(x) for x in v]


def squared_distance(a, b, dim: int, dims: Sequence[int] | None = None, truncate: bool = False) -> Column:
    """Squared L2 distance between two vectors (columns or literals), over ``dims``.

    ``dims`` defaults to every dimension ``0..dim-1``; terms are summed in the given order.
    """
    ea = _elements(a, dim, truncate)
    eb = _elements(b, dim, truncate)
    idx = list(range(dim)) if dims is None else list(dims)
    terms = []
    for i in idx:
        x = ea[i] if isinstance(ea[i], Column) else F.lit(ea[i])
        y = eb[i] if isinstance(eb[i], Column) else F.lit(eb[i])
        diff = x - y
        terms.append(diff * diff)
    return reduce(lambda acc, t: acc + t, terms)


def euclidean_distance(a, b, dim: int, dims: Sequence[int] | None = None, truncate: bool = False) -> Column:
    """L2 distance: the square root of :func:`squared_distance`."""
    return F.sqrt(squared_distance(a, b, dim, dims, truncate))


def vector_problem(features: str | Column, dim: int) -> Column:
    """Why a vector is unusable, or null when it is clean.

    Checks, in order: ``null_vector``, ``wrong_length``, ``null_element``, ``nan``. The
    element checks are unrolled (no lambdas) and only run once the length is right.
    """
    f = _col(features)
    null_el = reduce(lambda a, b: a | b, [F.get(f, i).isNull() for i in range(dim)])
    nan_el = reduce(lambda a, b: a | b, [F.isnan(F.get(f, i)) for i in range(dim)])
    return (
        F.when(f.isNull(), F.lit("null_vector"))
        .when(F.size(f) != dim, F.lit("wrong_length"))
        .when(null_el, F.lit("null_element"))
        .when(nan_el, F.lit("nan"))
    )


def is_clean_vector(features: str | Column, dim: int) -> Column:
    """True when the vector is non-null, has ``dim`` elements and none is null or NaN."""
    f = _col(features)
    ok = [~F.isnan(F.get(f, i)) for i in range(dim)]
    # isnan(null) is false, so test nulls explicitly
    ok += [F.get(f, i).isNotNull() for i in range(dim)]
    return f.isNotNull() & (F.size(f) == dim) & reduce(lambda a, b: a & b, ok)


def without_negative_zero(features: str | Column) -> Column:
    """Map -0.0 to 0.0 so that numerically equal vectors compare and hash equal."""
    return F.transform(_col(features), lambda x: x + F.lit(0.0))


def validate_vectors(vectors: Sequence[tuple[int, Vector | None]], dim: int, what: str) -> None:
    """Reject null, NaN or ragged literal vectors at the API boundary."""
    for key, v in vectors:
        if v is None:
            raise ValueError(f"{what} {key}: vector is null")
        if len(v) != dim:
            raise ValueError(f"{what} {key}: expected {dim} elements, got {len(v)}")
        for x in v:
            if x is None or (isinstance(x, float) and math.isnan(x)):
                raise ValueError(f"{what} {key}: null or NaN element")
