"""Sinks: Parquet tables and text reports.

Every write goes to a path that does not exist yet (``errorifexists``); nothing is
overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MOST_REPORT_LINES = 100_000


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return the table read back."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row. Report tables are small (one line per cluster or
    per file), so they are gathered into one file."""
    lines.select(F.col(column).alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def write_report(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write a short report as one text file of just this name, on any file system that Spark knows.

    The lines, at most ``MOST_REPORT_LINES``, pass through the driver. An existing file is an error.
    """
    rows = lines.select(column).limit(MOST_REPORT_LINES + 1).collect()
    if len(rows) > MOST_REPORT_LINES:
        raise ValueError(f"a report has at most {MOST_REPORT_LINES} lines")
    spark = lines.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(target, False)
    try:
        out.write(bytearray("".join(f"{r[0]}\n" for r in rows).encode()))
    finally:
        out.close()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text report back as ``value`` rows."""
    return spark.read.text(path)
