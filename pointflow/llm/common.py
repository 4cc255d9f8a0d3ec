"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointflow.session import checkpoint_root, run_folder


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder that all executors share, and read it back.

    Later steps start from the files, so a lost executor costs no work before them.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    path = run_folder(spark, "llm", name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def saved_by_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`saved`, in buckets by ``key``: later joins on ``key`` leave these rows where they are.

    Spark only knows buckets from its catalog, so the files are listed there while the
    table is opened; the entry is external, and dropping it leaves the files alone.
    """
    spark, count = rows.sparkSession, shuffle_partitions(rows)
    checkpoint_root(spark)
    table = f"pointflow_{uuid.uuid4().hex}"
    rows.repartition(count, key).write.bucketBy(count, key).option("path", run_folder(spark, "llm", name)).saveAsTable(table, format="parquet")
    opened = spark.table(table)
    opened.schema  # resolves the table before its entry goes
    spark.sql(f"DROP TABLE {table}")
    return opened


def order_key(doc_id: str = "doc_id") -> Column:
    """The document id as a long; a null id comes before all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)).cast("long"))


def without(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` without the columns that an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return rows.drop(*[c for c in rows.columns if c.lower() in taken])


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
