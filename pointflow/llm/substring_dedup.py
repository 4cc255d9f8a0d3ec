"""Remove word passages that already occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointflow.llm.repeats import remove_later
from pointflow.llm.words import WHITE_SPACE


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same
    document. Windows are judged on the input. Returns the input's columns with ``text``
    as the kept words joined by one space, and ``n_units`` (words before) and
    ``n_removed``. A null text stays null and has no words; a null id comes before all
    others; rows that share an id do not count as earlier than each other; an empty table
    gives an empty one. An input column named like an added one is replaced.
    """
    return remove_later(docs, width, WHITE_SPACE, bytes.split, b" ", rewrite=True)
