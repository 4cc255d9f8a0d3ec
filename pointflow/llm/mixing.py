"""Mix document sources to target weights by repeating and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointflow.llm.common import without

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for a null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size`` with ``target`` added.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share the
    sum of all sizes. A source's target stops at ``most`` times its size; what is left
    over is shared again by weight among the others until no target is above its limit.
    The table has one row for each source. Every pass reads one row of sums from it.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_rank") % len(weights))
    ranked = ranked.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(most)).cache()
    level, full = 0.0, -1
    while True:
        capped = F.col("_limit") <= F.col("_weight") * level
        total, limits, open_weight, now_full = ranked.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("_limit"))), F.sum(F.when(~capped, F.col("_weight"))), F.count_if(capped)
        ).first()
        if now_full == full or not open_weight:
            break
        level, full = (total - (limits or 0.0)) / open_weight, now_full
    return ranked.select("source", "source_size", F.least(F.col("_limit"), F.col("_weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies`` added; no row is repeated yet.

    A source's repetition rate is its target divided by its size. A document is taken
    floor(rate) times, and once more with a probability equal to the fraction. That draw
    depends on the seed, the id and the text alone, so a rerun gives the same mix. A null
    text has size 0, and a null source is a source of its own; a source without words has
    target 0 and its documents are taken 0 times. Rows that are equal share their draw. An
    input column named like an added one is replaced.
    """
    docs = without(docs, "size", "source_size", "target", "copies", "_rate", "_source").withColumn("size", word_count())
    # The sizes are needed twice, so only two columns are read again and nothing is kept.
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text")), F.lit(1 << 40)) / float(1 << 40)
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("_rate", rate)
    copies = F.floor("_rate") + F.when(draw < F.col("_rate") - F.floor("_rate"), 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).drop("_rate", "_source")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each document of :func:`mix_sources` as many times as the mix takes it."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")
