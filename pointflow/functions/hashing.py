"""Seeded, partition-independent pseudo-random numbers.

``u = int(first 8 hex digits of md5('<seed>:<part1>:<part2>...'), 16) / 2**32`` lies in
[0, 1) and depends only on the seed and the key, never on partitioning, task retries or
the engine, so samples and splits are reproducible (and equal in SQL engines that have
``md5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_uniform(seed: int | str, *parts: str | Column) -> Column:
    """Uniform [0, 1) value from md5 of ``'<seed>:<part>:...'`` (parts as decimal text)."""
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces.append(F.lit(":"))
        pieces.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").cast("double") / F.lit(TWO_POW_32)


def hash_uniform_text(text: str) -> float:
    """The same value computed on the driver for a literal key (used for tiny tables)."""
    import hashlib

    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / TWO_POW_32
