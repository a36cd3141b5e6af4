"""The downstream alert feed: flagged transactions and attack windows as messages.

Each message is (kind, key, value) with a JSON value, ready for any message
sink.  Timestamps are ISO-8601 in UTC with six fraction digits and +00:00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": ISO_MICROS}

EVENT_FIELDS = ("transaction_id", "timestamp", "merchant_id", "source_ip", "card_id", "amount",
                "status", "score", "reasons")
WINDOW_FIELDS = ("merchant_id", "source_ip", "window_start", "window_end", "events", "cards",
                 "declines")


def alert_messages(verdicts: DataFrame, windows: DataFrame) -> DataFrame:
    """One 'event' message per fraud verdict and one 'window' message per attack window.

    verdicts must hold the transaction columns with score, is_fraud and reasons.
    """
    events = (verdicts.where(F.col("is_fraud"))
              .select(F.lit("event").alias("kind"), F.col("transaction_id").alias("key"),
                      F.to_json(F.struct(*EVENT_FIELDS), JSON_OPTIONS).alias("value")))
    start_text = F.to_csv(F.struct("window_start"), {"timeZone": "UTC", "timestampFormat": ISO_MICROS})
    win = windows.select(
        F.lit("window").alias("kind"),
        F.concat_ws("|", F.col("merchant_id"), F.col("source_ip"), start_text).alias("key"),
        F.to_json(F.struct(*WINDOW_FIELDS), JSON_OPTIONS).alias("value"))
    return events.unionByName(win)
