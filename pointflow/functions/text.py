"""Parsing expressions for raw point files held as text lines.

Two line formats exist:

* labelled points: fields separated by runs of space, tab or CR, with optional white
  space at both ends (``tokens``);
* point matrices: fields separated by single tabs, empty fields kept, after removing one
  trailing CR (``tab_fields``).

A field is an integer token when it is an optional ``+``/``-`` followed by ASCII digits
only; full-width digits, decimals, exponents and letters are not integers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TOKEN = r"\A[+-]?[0-9]+\z"
WHITESPACE_RUN_TOKEN = r"[^ \t\r]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: str | Column) -> Column:
    """Remove exactly one trailing carriage return."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def tokens(line: str | Column) -> Column:
    """Tokens split on runs of space, tab and CR; a blank line gives an empty array."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_RUN_TOKEN), 0)


def tab_fields(line: str | Column) -> Column:
    """Fields of a tab-separated line after removing one trailing CR, empties kept."""
    return F.split(strip_one_cr(line), "\t", -1)


def all_integer_tokens(arr: str | Column, width: int) -> Column:
    """True when the first ``width`` entries of ``arr`` are all integer tokens (unrolled)."""
    a = _col(arr)
    return reduce(lambda x, y: x & y, [F.coalesce(F.get(a, i).rlike(INTEGER_TOKEN), F.lit(False)) for i in range(width)])


def int_tokens_as_doubles(arr: str | Column, indices: list[int]) -> Column:
    """Array of the chosen integer tokens converted to doubles, in the given order."""
    a = _col(arr)
    return F.array(*[F.get(a, i).cast("double") for i in indices])


def is_blank(line: str | Column) -> Column:
    """True when the line is empty or holds only white space."""
    return F.regexp_like(_col(line), F.lit(r"^[ \t\n\x0B\f\r]*$"))
