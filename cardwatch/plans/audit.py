"""Audits of what the monitor knew at a past moment.

Messages can arrive minutes or days after their event time, and the monitor's
baseline is a merchant's whole history, so an alert can appear or vanish after
it was first shown.  These plans rebuild the monitor from the ingested rows
whose messages were published up to a moment (the ingest job stores each row's
publish_time), and list the minutes whose verdict changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_MONITOR, MINUTE_KEY, TXN_FIELDS, MonitorSettings
from cardwatch.functions.columns import utc_time
from cardwatch.operators.monitor import card_testing_monitor

K = list(MINUTE_KEY)


def published_until(ingested: DataFrame, as_of: str | None) -> DataFrame:
    """Ingested transactions whose message was published at or before as_of (all when None).

    ingested is the stored output of the ingest job with its publish_time; the
    filter is a plain column predicate, so it reaches the Parquet scan.
    """
    if as_of is not None:
        ingested = ingested.where(F.col("publish_time") <= utc_time(as_of))
    return ingested.select(*TXN_FIELDS)


def monitor_as_of(ingested: DataFrame, as_of: str | None,
                  settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """The monitor over exactly the rows that had been published by as_of."""
    return card_testing_monitor(published_until(ingested, as_of), settings)


def alert_restatements(ingested: DataFrame, as_of: str,
                       settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """Merchant-minutes whose alert or severity changed between as_of and now.

    changed_by_late_rows tells whether rows arrived for the minute itself, as
    opposed to only its merchant's baseline moving.  Keys match NULL to NULL.
    """
    then = monitor_as_of(ingested, as_of, settings).select(
        *[F.col(k).alias(f"t_{k}") for k in K],
        F.col("severity_score").alias("severity_then"), F.col("is_alert").alias("alert_then"),
        F.col("total_transactions").alias("total_then"))
    now = monitor_as_of(ingested, None, settings).select(
        *[F.col(k).alias(f"n_{k}") for k in K],
        F.col("severity_score").alias("severity_now"), F.col("is_alert").alias("alert_now"),
        F.col("total_transactions").alias("total_now"))
    cond = None
    for k in K:
        c = F.col(f"t_{k}").eqNullSafe(F.col(f"n_{k}"))
        cond = c if cond is None else cond & c
    present = F.col("total_then").isNotNull()
    joined = then.join(now, cond, "full_outer").select(
        *[F.when(present, F.col(f"t_{k}")).otherwise(F.col(f"n_{k}")).alias(k) for k in K],
        present.alias("present_then"),
        F.coalesce("severity_then", F.lit(0)).cast("long").alias("severity_then"),
        F.coalesce("alert_then", F.lit(False)).alias("alert_then"),
        F.coalesce("severity_now", F.lit(0)).cast("long").alias("severity_now"),
        F.coalesce("alert_now", F.lit(False)).alias("alert_now"),
        (~F.coalesce(F.col("total_then"), F.lit(-1)).eqNullSafe(F.coalesce(F.col("total_now"), F.lit(-1))))
        .alias("changed_by_late_rows"))
    return joined.where((F.col("alert_then") != F.col("alert_now"))
                        | (F.col("severity_then") != F.col("severity_now")))
