"""Streaming jobs over a data folder.

The output and checkpoint folders are derived from the input folder, the library version
and what the points are compared with, so running the job again continues the same
stream: files already processed are not read again and every id is emitted exactly once.
A stream starts anew if the centroids or the training points change, or if its table is a
single file that was replaced. A table that is a folder goes on with the files added to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointflow import __version__
from pointflow.jobs.common import LABELED_DIM, MATRIX_DIM, labeled_points, seeds
from pointflow.session import full_path, output_path, read_table
from pointflow.streaming import feeds

#: Input of one micro-batch. Each batch visits all partitions of the seen ids, so many small files share one.
BATCH_BYTES = 1 << 30


def _files_state(spark: SparkSession, data_dir: str, table: str) -> str:
    """Changes when a file of the table is added, removed or replaced."""
    meta = [F.col(f"_metadata.file_{c}") for c in ("path", "size", "modification_time")]
    files = read_table(spark, data_dir, table).select(F.xxhash64(*meta).alias("file")).distinct()
    return str(files.agg(F.count("*"), F.bit_xor("file")).first())


def _folders(spark: SparkSession, name: str, data_dir: str, table: str, compared_with: str) -> tuple[str, str]:
    single = "" if feeds.has_part_files(spark, data_dir, table) else _files_state(spark, data_dir, table)
    key = hashlib.md5(f"{full_path(data_dir)}|{__version__}|{single}|{compared_with}".encode()).hexdigest()[:16]
    base = output_path(spark, "streams", name, key)
    return f"{base}/output", f"{base}/checkpoint"


def knn_classify_stream(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Classify query points as they arrive by 4-NN vote against the clean labelled
    points; each query id once. Returns ``query_id, predicted, actual, event_time``."""
    schema = read_table(spark, data_dir, "query_points").schema
    stream = feeds.table_stream(spark, data_dir, "query_points", schema, files_per_trigger=1)
    train = labeled_points(spark, data_dir).select("point_id", "label", "features")
    out, ckpt = _folders(spark, "knn_classify_stream", data_dir, "query_points", _files_state(spark, data_dir, "labeled_points"))
    return feeds.knn_classify_stream(spark, stream, train, k, LABELED_DIM, out, ckpt)


def assign_centroid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign matrix points to the nearest matrix-k3 centroid as they are loaded; each
    point id once. Returns ``point_id, batch, cluster_id``."""
    schema = read_table(spark, data_dir, "matrix_points").schema
    stream = feeds.table_stream(spark, data_dir, "matrix_points", schema, bytes_per_trigger=BATCH_BYTES)
    cents = seeds(spark, data_dir, "matrix-k3", MATRIX_DIM)
    out, ckpt = _folders(spark, "assign_centroid_stream", data_dir, "matrix_points", str(cents))
    return feeds.assign_centroid_stream(spark, stream, cents, MATRIX_DIM, out, ckpt)
