"""Spark session and scratch-space helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC wall clock for date, hour and minute,
# adaptive execution to coalesce small shuffles and split skewed partitions.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cardwatch", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs that store tables, stream checkpoints or cut lineage write below it.
    It must be set by whoever starts the session, because only they know a
    folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str) -> str:
    """Where a storing job keeps its table.

    With the setting spark.cardwatch.tables, a shared folder, it is the same folder on every run, so a job goes on from what
    earlier runs stored.  Without the setting each run gets a new folder and stands alone.
    """
    root = spark.conf.get("spark.cardwatch.tables", None)
    return f"{root.rstrip('/')}/{name}" if root else scratch_path(spark, name)
