"""Session helpers: a tuned local session for tests and scripts, and the
shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8,
                app_name: str = "forecastflow", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). On a
    cluster it must be set to shared storage; only a local-mode session
    without one gets a fresh private folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs "
                           "that write tables or checkpoints")
    folder = tempfile.mkdtemp(prefix="forecastflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable path under the shared folder for ``job`` run on input ``source``.

    The same job on the same input gets the same path in every process that
    has the same ``spark.checkpoint.dir``, so a rerun replaces its table and a
    restarted load or stream finds its progress. (Spark puts checkpoints into
    a new subfolder for each application; that one is used only by sessions
    without the setting.)
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = (spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)).rstrip("/")
    return f"{base}/forecastflow/{job}/{digest}"


def files_version(table: DataFrame) -> str:
    """A digest of the files behind a table that changes when any of them does.

    Jobs that must start afresh on a changed input add it to their source.
    """
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    n, total = files.agg(F.count("*"), F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()
    return f"{n}:{total}"
