"""Remove runs of lines that already occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointflow.llm.repeats import remove_later


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line]


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove the lines covered by a window of ``width`` lines that also starts earlier.

    Lines end at ``\\n``; empty ones do not count. Earlier means in a document with a
    smaller ``doc_id``, or further up in the same document. Returns the input's columns
    with the kept lines as ``text``, and ``n_units`` (lines before) and ``n_removed``. A
    text that loses nothing stays as it is, null included; a document of fewer lines than
    a window loses nothing; a null id comes before all others; rows that share an id do
    not count as earlier than each other; an empty table gives an empty one. An input
    column named like an added one is replaced.
    """
    return remove_later(docs, width, b"\n", _lines, b"\n", rewrite=False)
