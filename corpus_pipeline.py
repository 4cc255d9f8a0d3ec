"""Prepare a corpus for training: filter, de-duplicate, mix and pack its documents.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. It gets the documents
that the stage before it has kept, written as Parquet and read again, so a failure costs
one stage at most. All stages but the last return the columns of ``documents``, whatever
further ones there are and however they are named; only ``text`` and ``n_chars`` change.

Null texts count as empty, and a null id comes before all others. An empty corpus gives
no piece. Of rows with one id and text, the third stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointflow.llm import line_dedup, mixing, ngram_join, packing, quality
from pointflow.llm.common import order_key, saved
from pointflow.llm.tokens import tokenizer_path
from pointflow.session import read_table


#: The columns that the operators read.
READ = ("doc_id", "text", "source", "lang")


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that the operators read, and all others in one, so that no added column meets its name."""
    others = [F.col(c) for c in docs.columns if c not in READ]
    return docs.select(*[c for c in docs.columns if c in READ], F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in READ else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return _together(quality.keep_good(_apart(docs), read_table(spark, data_dir, "labels")), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop runs of three lines that came before, and the documents that have no line left."""
    kept = line_dedup.remove_repeated_lines(_apart(docs)).where("n_removed = 0 or n_removed < n_units")
    kept = _together(kept, docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of rows with its id and text."""
    groups = ngram_join.similar_groups(docs)
    others = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_other")).distinct()
    kept = _apart(docs).join(others, order_key() == F.col("_other"), "left_anti")
    same = docs.groupBy(order_key().alias("_id"), F.xxhash64("text").alias("_hash")).count().where("count > 1")
    same = saved(same.select("_id", "_hash"), "repeated-rows")
    if not same.isEmpty():  # only the rows that do occur twice are brought together by their texts
        twice = (order_key() == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
        kept = kept.join(same, twice, "left_anti").union(kept.join(same, twice, "left_semi").dropDuplicates(["doc_id", "text"]))
    return _together(kept, docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample the documents of each source until the sources have their target sizes."""
    return _together(mixing.emit_copies(mixing.mix_sources(_apart(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row for each piece."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
