"""Spark session helpers and shared storage locations.

All jobs run on whatever session the caller hands them. The helpers here only
fill in what a job needs and the caller did not set: a reliable checkpoint
directory (used to cut lineage before key numbering) and a per-run working
folder below it for tables written by the ready-made entry points.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "flightmart",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    ``master`` is left to spark-submit when not given. On a cluster set
    ``spark.checkpoint.dir`` to a shared folder (HDFS, S3, ...).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory.

    It is read from the session. Only a local-mode session without one gets a
    fresh private folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightmart-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running flightmart jobs")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint directory for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/flightmart-runs/{label}-{uuid.uuid4().hex[:12]}"
