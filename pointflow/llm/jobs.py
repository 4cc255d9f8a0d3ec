"""Ready-made jobs over a folder of Parquet tables: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointflow.llm import alignment, fingerprints, line_dedup, mixing, ngram_join, packing, quality, simhash, substring_dedup, token_store, top_products, url_filter
from pointflow.llm.tokens import tokenizer_path
from pointflow.session import checkpoint_root, read_table, run_folder


def substring_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeated 20-word passages, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2(text, 256).alias("kept_sha256"))


def line_dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without runs of three lines that an earlier document holds too."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row for each piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and read place, length and checksum of each back."""
    checkpoint_root(spark)
    path = run_folder(spark, "llm", "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_store.read_tokens(spark, path).drop("ids")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one, components in 64ths."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_products.top_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20, scale=64)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and its edited text, and how like they and the next document's are."""
    found = fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))
    return found.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between those that share 90 % of their three-word shingles."""
    return ngram_join.similar_groups(read_table(spark, data_dir, "documents"), n=3, percent=90)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being bad, and whether the quality classifier accepts it."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score(docs, quality.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", "bad", (F.col("bad") < quality.MOST_BAD).alias("accepted"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, and its group by fingerprints that differ in at most four bits."""
    return simhash.similar_fingerprints(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer go together in every document."""
    ranks, model = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    return alignment.align_documents(read_table(spark, data_dir, "documents"), ranks, model)
