"""Intermediate tables in the shared folder of the cluster, so that a lost executor never loses them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df below spark.checkpoint.dir and read it again: its lineage ends there, and its size is known to the planner."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
