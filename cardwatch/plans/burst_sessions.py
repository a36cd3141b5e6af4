"""Sessions of a source's payment attempts, whatever the rules say of them: how many cards it tried, and how many were declined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import ratio, unix_micros


def source_card_burst_sessions(tx: DataFrame, gap_seconds: int = 30, low_below: float = 10.0) -> DataFrame:
    """One row per session; attempts of a source that are at most the gap apart belong to one.

    Attempts in the same slice of time, as long as the gap, are always in one session.  So only the slices' first and last times
    are put in order, at most one row per source and gap, and a busy source's attempts are never sorted in one task.
    Attempts without a source or time are left out.
    """
    gap = gap_seconds * 1_000_000
    rows = tx.where("source_ip is not null and timestamp is not null").withColumn("at", unix_micros("timestamp"))
    # Times in whole microseconds differ by at most the gap within gap + 1 of them.
    rows = rows.withColumn("slice", F.floor(F.col("at") / F.lit(gap + 1)))
    slices = rows.groupBy("source_ip", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("source_ip").orderBy("slice")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    sessions = slices.withColumn("begin", F.when(begins, F.col("first"))).select(
        "source_ip", "slice", F.last("begin", ignorenulls=True).over(in_order).alias("session"))
    return (rows.join(sessions, ["source_ip", "slice"]).groupBy("source_ip", "session")
            .agg(F.max("at").alias("end"), F.count("*").alias("attempts"), F.count_distinct("card_id").alias("cards"),
                 F.count_distinct("merchant_id").alias("merchants"), F.count_if(F.col("status") == "declined").alias("declined"),
                 F.count_if(F.col("amount") < low_below).alias("low_value"))
            .select("source_ip", F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
                    "attempts", "cards", "merchants", "declined",
                    ratio(F.col("declined"), F.col("attempts")).alias("decline_share"), "low_value"))
