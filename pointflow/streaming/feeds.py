"""Structured Streaming jobs: points classified or assigned as they arrive.

Both jobs read a table folder as a file stream, keep only usable rows, and drop an id
seen before with streaming de-duplication (the seen ids live in the state store, which
the checkpoint persists; for very large id sets configure the RocksDB state store
provider). No watermark is used, because a late row must still be processed.

* :func:`assign_centroid_stream` is a plain streaming plan (filter, de-duplicate,
  inline nearest-centroid expression) written by Spark's file sink, whose metadata log
  makes the output exactly-once.
* :func:`knn_classify_stream` needs a per-query top-k, which streaming plans cannot
  express, so each micro-batch is classified with the batch kNN plan inside
  ``foreachBatch``. Its output is written to a new folder per attempt and committed by
  appending ``(batch_id, path)`` to a commit log; a replayed batch that was already
  committed is skipped, and readers only see committed folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointflow.functions.vectors import is_clean_vector
from pointflow.operators.block_search import nearest
from pointflow.operators.centroids import nearest_centroid
from pointflow.operators.neighbors import majority_vote
from pointflow.session import read_table, table_path

COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), False), T.StructField("path", T.StringType(), False)])


def has_part_files(spark: SparkSession, folder: str, table: str) -> bool:
    """Whether ``<folder>/<table>.parquet`` is a folder of files, not a single one."""
    return any(f"/{table}.parquet/" in file for file in read_table(spark, folder, table).inputFiles())


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``<folder>/<table>.parquet``: a single file, or a folder of part files
    where later ones are read as they appear."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    # A stream reads folders only, so a single file is picked out of the folder that holds it.
    return reader.parquet(table_path(folder, table)) if has_part_files(spark, folder, table) else reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def assign_centroid_stream(
    spark: SparkSession,
    points: DataFrame,
    centroids: Sequence[tuple[int, Sequence[float]]],
    dim: int,
    output_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Assign each newly loaded point (clean vector, first time its id is seen) to its
    nearest centroid and append ``point_id, batch, cluster_id`` to ``output_dir``.
    Runs until the available input is processed; returns the output table."""
    best = nearest_centroid("features", centroids, dim).getField("cluster_id")
    assigned = (
        points.where(is_clean_vector("features", dim))
        .dropDuplicates(["point_id"])
        .select("point_id", "batch", best.cast("int").alias("cluster_id"))
    )
    query = (
        assigned.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_dir)


class CommittedBatches:
    """Folder of per-batch outputs plus an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self) -> list:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
        except AnalysisException:
            return []

    def write(self, batch_id: int, df: DataFrame) -> None:
        if any(r.batch_id == batch_id for r in self.committed()):
            return
        path = f"{self.root}/batch_id={batch_id}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(int(batch_id), path)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_commits")

    def read(self, schema: T.StructType) -> DataFrame:
        paths = sorted({r.path for r in self.committed()})
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType(), False),
        T.StructField("predicted", T.IntegerType(), True),
        T.StructField("actual", T.IntegerType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
    ]
)


def knn_classify_stream(
    spark: SparkSession,
    queries: DataFrame,
    train: DataFrame,
    k: int,
    dim: int,
    output_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Classify each arriving query (clean vector, first time its id is seen) by k-NN
    majority vote against ``train`` (``point_id, label, features``) and append
    ``query_id, predicted, actual, event_time``. Runs until the available input is
    processed; returns the committed predictions."""
    usable = queries.where(is_clean_vector("features", dim)).dropDuplicates(["query_id"]).select(
        "query_id", F.col("label").alias("actual"), "event_time", "features"
    )
    sink = CommittedBatches(spark, output_dir)

    def classify_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            key = ["query_id", "actual", "event_time"]
            votes = majority_vote(nearest(batch, train, k, dim, key, votes=True), key)
            sink.write(batch_id, votes.select("query_id", "predicted", "actual", "event_time"))
        finally:
            batch.unpersist()

    query = (
        usable.writeStream.foreachBatch(classify_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.read(PREDICTION_SCHEMA)
