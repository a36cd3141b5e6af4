"""Versioned table folders: every write goes to a new folder, readers take the newest.

A version becomes visible only once Spark has committed it (its _SUCCESS marker
exists), so a rerun or a crash half-way never leaves readers with a mix of old
and new files.  Older versions are left in place for readers still using them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in path; none when path does not exist."""
    fs, hpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()] if fs.exists(hpath) else []


def committed_versions(spark: SparkSession, table_dir: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return [f"{table_dir.rstrip('/')}/{name}" for name in sorted(names)]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def new_version_path(table_dir: str, prefix: str = VERSION_PREFIX) -> str:
    stamp = f"{int(time.time() * 1000):015d}"
    return f"{table_dir.rstrip('/')}/{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  prefix: str = VERSION_PREFIX) -> str:
    """Write df as a new committed version of the table and return its path."""
    path = new_version_path(table_dir, prefix)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
