"""Summary reports over merchants, days and sources.

They answer the follow-up questions of an alert: which merchants alert, how
often and how badly; which metric usually trips; which source IPs decline the
most small charges, fan out over many cards, or test cards across merchants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import METRIC_NAMES
from cardwatch.functions.columns import hour_start, minute_parts, minute_start
from cardwatch.functions.text import canonical_merchant

LOW_VALUE_BELOW = 10.0


def merchant_alert_summary(monitor: DataFrame) -> DataFrame:
    """Per merchant: minutes, traffic, alerting and flagged minutes, worst severity, first/last alert."""
    alert_start = F.when(F.col("is_alert"), minute_start())
    return (monitor.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("minutes"),
                 F.sum("total_transactions").cast("long").alias("transactions"),
                 F.count_if(F.col("is_alert")).alias("alert_minutes"),
                 F.count_if(F.col("severity_score") >= 1).alias("flagged_minutes"),
                 F.max("severity_score").alias("max_severity"),
                 F.min(alert_start).alias("first_alert"),
                 F.max(alert_start).alias("last_alert")))


def alert_reason_counts(monitor: DataFrame) -> DataFrame:
    """Per UTC day and metric: alerts naming the metric, and alerts naming only it."""
    alerts = monitor.where(F.col("is_alert") & F.col("date").isNotNull())
    exploded = alerts.select("date", F.explode("alerted_on").alias("metric"),
                             (F.size("alerted_on") == 1).alias("_sole"))
    return (exploded.where(F.col("metric").isin(*METRIC_NAMES))
            .groupBy("date", "metric")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("_sole")).alias("sole")))


def merchant_daily_summary(tx: DataFrame, monitor: DataFrame,
                           low_below: float = LOW_VALUE_BELOW) -> DataFrame:
    """Daily health per merchant: volume, decline and low-value shares, alerting minutes."""
    date, _, _ = minute_parts("timestamp")
    daily = (tx.select("merchant_id", date.alias("date"), "status", "amount", "card_id")
             .groupBy("merchant_id", "date")
             .agg(F.count(F.lit(1)).alias("transactions"),
                  F.count_if(F.col("status") == "declined").alias("declined"),
                  F.count_if(F.col("amount") < F.lit(low_below)).alias("low_value"),
                  F.sum("amount").alias("amount_total"),
                  F.count_distinct("card_id").alias("cards")))
    alerts = (monitor.groupBy("merchant_id", "date")
              .agg(F.count_if(F.col("is_alert")).alias("alert_minutes"))
              .withColumnRenamed("merchant_id", "_m").withColumnRenamed("date", "_d"))
    joined = daily.join(alerts, daily["merchant_id"].eqNullSafe(alerts["_m"])
                        & daily["date"].eqNullSafe(alerts["_d"]), "left")
    return joined.select(
        "merchant_id", "date", "transactions", "declined",
        F.try_divide(F.col("declined").cast("double"), F.col("transactions").cast("double"))
        .alias("decline_rate"),
        "low_value", "amount_total", "cards",
        F.coalesce(F.col("alert_minutes"), F.lit(0)).cast("long").alias("alert_minutes"))


def top_declining_sources(tx: DataFrame, k: int = 50, low_below: float = LOW_VALUE_BELOW) -> DataFrame:
    """The k source IPs with the most declined low-value attempts.

    Per-IP totals are a partially aggregated shuffle; the top k is taken with a
    bounded per-task top-k and merge, so no task sees more than k candidates
    from each other task.
    """
    per_ip = (tx.where(F.col("source_ip").isNotNull())
              .groupBy("source_ip")
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count_if((F.col("status") == "declined") & (F.col("amount") < F.lit(low_below)))
                   .alias("declined_low"),
                   F.count_distinct("card_id").alias("cards"),
                   F.count_distinct("merchant_id").alias("merchants"),
                   F.min("timestamp").alias("first_seen"),
                   F.max("timestamp").alias("last_seen")))
    order = [F.col("declined_low").desc(), F.col("source_ip").asc()]
    top = per_ip.orderBy(*order).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"))
    return ranked.select("rank", "source_ip", "attempts", "declined_low", "cards", "merchants",
                         "first_seen", "last_seen").orderBy("rank")


def source_hourly_fanout(tx: DataFrame, low_below: float = LOW_VALUE_BELOW) -> DataFrame:
    """Per source IP and UTC hour: attempts, distinct cards and merchants, declines, low values."""
    return (tx.where(F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull())
            .select("source_ip", hour_start("timestamp").alias("hour_start"), "card_id", "merchant_id",
                    "status", "amount")
            .groupBy("source_ip", "hour_start")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("card_id").alias("cards"),
                 F.count_distinct("merchant_id").alias("merchants"),
                 F.count_if(F.col("status") == "declined").alias("declined"),
                 F.count_if(F.col("amount") < F.lit(low_below)).alias("low_value")))


def card_merchant_spread(tx: DataFrame, min_merchants: int = 2,
                         low_below: float = LOW_VALUE_BELOW) -> DataFrame:
    """Per card and UTC hour: attempts, merchants and declines, for cards tried at several merchants.

    A stolen card being checked is often tried at more than one merchant in a
    short span, which no single merchant's monitor can see.  Merchants are
    compared after the same cleaning as in source_merchant_spread.  The group is
    (card, hour), so a card that holds many rows is still combined map-side, and
    the distinct merchant count is first aggregated by (card, hour, merchant).
    """
    cleaned = (tx.where(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull())
               .select(F.upper("card_id").alias("card"),
                       hour_start("timestamp").alias("hour_start"),
                       canonical_merchant(F.col("merchant_id")).alias("merchant"),
                       (F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")) == "declined").alias("is_declined"),
                       "amount", "timestamp"))
    return (cleaned.groupBy("card", "hour_start")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("merchant").alias("merchants"),
                 F.count_if(F.col("is_declined")).alias("declined"),
                 F.count_if(F.col("amount") < F.lit(low_below)).alias("low_value"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .where(F.col("merchants") >= min_merchants)
            .select("card", "hour_start", "attempts", "merchants", "declined", "low_value",
                    "first_seen", "last_seen"))


def source_merchant_spread(tx: DataFrame, min_merchants: int = 2,
                           low_below: float = LOW_VALUE_BELOW) -> DataFrame:
    """Per source IP and UTC day: merchants, cards and declines, for sources spanning merchants.

    Identifiers are compared after cleaning, so the same merchant written in
    another case, with stray spaces or in decomposed Unicode counts once.
    """
    date, _, _ = minute_parts("timestamp")
    cleaned = (tx.where(F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull())
               .select(F.regexp_replace("source_ip", r"^[ \t]+|[ \t]+$", "").alias("source_ip"),
                       date.alias("date"),
                       canonical_merchant(F.col("merchant_id")).alias("merchant"),
                       F.upper("card_id").alias("card"),
                       (F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")) == "declined").alias("is_declined"),
                       "amount"))
    return (cleaned.groupBy("source_ip", "date")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("merchant").alias("merchants"),
                 F.count_distinct("card").alias("cards"),
                 F.count_if(F.col("is_declined")).alias("declined"),
                 F.count_if(F.col("amount") < F.lit(low_below)).alias("low_value"))
            .where(F.col("merchants") >= min_merchants)
            .select("source_ip", "date", "attempts", "merchants", "cards", "declined", "low_value"))
