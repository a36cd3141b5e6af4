"""What came of attacks: how soon the monitor alerted, and what was bought with cards that had been tested."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import TXN_FIELDS
from cardwatch.functions.columns import MICROS_PER_MINUTE, minute_start, unix_micros
from cardwatch.operators.rolling import with_rules
from cardwatch.operators.sessions import attack_windows

LOW_BELOW = 10.0


def alert_lead_time(tx: DataFrame, labels: DataFrame, monitor: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Per labelled attack burst, the minutes from its first row until the monitor's first alert for the merchant was known.

    A burst holds the attack rows of a merchant with gaps of at most gap_seconds, whatever their source.  An alert is known when
    its minute ends.  A burst without an alert in any of its minutes was missed and has nulls.

    Bursts and alerts meet by merchant and minute.  A burst has at most one minute for each of its rows and one more, so this
    costs no more than the attack rows themselves, and no join compares times.
    """
    attack = labels.where("is_attack").select(F.col("transaction_id").alias("attack_id"))
    rows = tx.where(F.col("merchant_id").isNotNull() & F.col("timestamp").isNotNull())
    attacks = rows.join(attack, F.col("transaction_id") == F.col("attack_id"), "left_semi")
    bursts = attack_windows(attacks.withColumn("source_ip", F.lit("any")), gap_seconds)
    bursts = bursts.select("merchant_id", F.col("window_start").alias("burst_start"), F.col("window_end").alias("burst_end"),
                           F.col("events").alias("attack_transactions"))

    first, last = (F.floor(unix_micros(name) / MICROS_PER_MINUTE) for name in ("burst_start", "burst_end"))
    minutes = bursts.select("*", F.explode(F.sequence(first, last)).alias("minute"))
    alerts = monitor.where("is_alert and merchant_id is not null and date is not null").select(
        "merchant_id", F.floor(unix_micros(minute_start()) / MICROS_PER_MINUTE).alias("minute"), F.lit(True).alias("alerted"))
    found = minutes.join(alerts, ["merchant_id", "minute"], "left").groupBy(*bursts.columns).agg(
        F.min(F.when(F.col("alerted"), F.col("minute"))).alias("minute"))
    known = (F.col("minute") + 1) * MICROS_PER_MINUTE
    return found.select(*bursts.columns, F.timestamp_micros(F.col("minute") * MICROS_PER_MINUTE).alias("alert_minute"),
                        ((known - unix_micros("burst_start")) / F.lit(float(MICROS_PER_MINUTE))).alias("lead_minutes"))


def tested_card_cashouts(tx: DataFrame) -> DataFrame:
    """Per card that attackers found to work, the larger purchases made with it at other merchants afterwards.

    A test is an approved low-value payment from a source with mostly declines.  A purchase follows a test at another merchant
    exactly when it is later than the card's first test or, at the merchant of that one, later than the first test elsewhere.
    So two tests for each card are all that its purchases have to be compared with.
    """
    ruled = with_rules(tx).select(*TXN_FIELDS, "flag_declines").dropDuplicates(list(TXN_FIELDS))
    approved = ruled.where((F.col("status") == "approved") & F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull())
    tests = approved.where((F.col("amount") < LOW_BELOW) & F.col("flag_declines"))

    at_merchant = tests.groupBy("card_id", "merchant_id").agg(F.min("timestamp").alias("at"), F.count("*").alias("tests"))
    by_time = Window.partitionBy("card_id").orderBy("at", "merchant_id")
    ranked = at_merchant.withColumn("rank", F.row_number().over(by_time))
    cards = ranked.groupBy("card_id").agg(
        F.sum("tests").alias("tests"), F.min("at").alias("first_tested_at"),
        F.max(F.when(F.col("rank") == 1, F.col("merchant_id"))).alias("first_merchant"),
        F.max(F.when(F.col("rank") == 2, F.col("at"))).alias("tested_elsewhere_at"))

    purchases = approved.where(F.col("amount") >= LOW_BELOW).join(
        cards.select("card_id", "first_tested_at", "first_merchant", "tested_elsewhere_at"), "card_id")
    earlier = F.when(F.col("merchant_id") == F.col("first_merchant"), F.col("tested_elsewhere_at")).otherwise(F.col("first_tested_at"))
    cashouts = purchases.where(F.col("timestamp") > earlier).groupBy("card_id").agg(
        F.count("*").alias("cashouts"), F.sum("amount").alias("cashout_usd"), F.min("timestamp").alias("first_cashout_at"))
    return cards.join(cashouts, "card_id", "left").select(
        "card_id", "tests", "first_tested_at", F.coalesce("cashouts", F.lit(0)).cast("long").alias("cashouts"),
        F.coalesce("cashout_usd", F.lit(0.0)).alias("cashout_usd"), "first_cashout_at")
