"""Session helpers: where jobs keep checkpoints and the tables they write.

On a cluster the shared folder comes from ``spark.checkpoint.dir`` (or the more specific
``spark.pointflow.output.dir`` for written tables); jobs never invent a machine-local
folder there. Only for a ``local`` master with nothing configured do we create a fresh
temporary folder and register it as the checkpoint directory, which is what tests and
single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.pointflow.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir``; when it is unset and the master is local, a new
    temporary folder is made and set. On a non-local master an unset folder is an error,
    because a machine-local path would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured
    if current is not None:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running pointflow jobs"
        )
    folder = tempfile.mkdtemp(prefix="pointflow-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and reports."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/pointflow-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """``<output root>/<part>/<part>...`` for a job's table or report."""
    return "/".join([output_root(spark)] + [p.strip("/") for p in parts])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def full_path(path: str) -> str:
    """A path that names the same folder from any working directory; a URI stays as it is."""
    return path.rstrip("/") if "://" in path or path.startswith("file:") else os.path.abspath(path)


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def local_session(app_name: str = "pointflow", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library's tests and examples expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder ``<output root>/<parts>/<time>-<uuid>`` for one run's output.

    Jobs write each run to a fresh folder instead of overwriting, so nothing already
    written (possibly by another run) is ever deleted.
    """
    import time
    import uuid

    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return output_path(spark, *parts, f"{stamp}-{uuid.uuid4().hex[:12]}")
