"""Merchant-minute metrics: the first stage of the card-testing monitor.

A card-testing burst shows up inside one merchant's minute as many rows, few
approvals, small amounts, repeated amounts, and many cards from few IPs.  These
operators bucket transactions by UTC minute and compute those signals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_MONITOR, MINUTE_KEY, MonitorSettings
from cardwatch.functions.columns import minute_parts, pct, ratio

K = list(MINUTE_KEY)

MINUTE_METRIC_COLUMNS: tuple[str, ...] = (
    "merchant_id", "date", "hour", "minute",
    "total_transactions", "total_approved_transactions", "total_declined_transactions",
    "pct_success", "avg_amount_usd", "total_low_value_transactions", "pct_low_value",
    "unique_amounts", "transactions_per_amount", "unique_cards", "transactions_per_card",
    "unique_ip_addresses", "transactions_per_ip_address", "retried_cards",
)

CARD, AMOUNT, IP = range(3)  # kinds of values that are counted in a minute


def minute_buckets(tx: DataFrame) -> DataFrame:
    """Tag each transaction with the UTC date, hour and minute of its timestamp."""
    date, hour, minute = minute_parts("timestamp")
    return tx.select(*tx.columns, date.alias("date"), hour.alias("hour"), minute.alias("minute"))


def _bucketed(tx: DataFrame) -> DataFrame:
    return tx if "minute" in tx.columns else minute_buckets(tx)


def retried_cards(tx: DataFrame) -> DataFrame:
    """Cards used more than once in one merchant-minute, with their attempt count.

    NULL merchant, time or card form their own groups here, as in SQL GROUP BY.
    """
    return (_bucketed(tx).groupBy(*K, "card_id")
            .agg(F.count(F.lit(1)).alias("attempts"))
            .where(F.col("attempts") > 1))


def _matchable() -> Column:
    """Rows that can take part in a retry: merchant, time and card all known."""
    return (F.col("merchant_id").isNotNull() & F.col("date").isNotNull()
            & F.col("card_id").isNotNull())


def _retried_groups(bucketed: DataFrame) -> DataFrame:
    return (bucketed.where(_matchable())
            .groupBy(*K, "card_id")
            .agg(F.count(F.lit(1)).alias("attempts"))
            .where(F.col("attempts") > 1))


def retry_marks(tx: DataFrame) -> DataFrame:
    """Mark each transaction whose card was used again in the same merchant-minute.

    The repeated (merchant-minute, card) groups are aggregated first, with a
    map-side combine, and joined back by equality, so rows never multiply and
    NULL keys never match.  A join rather than a window lets adaptive execution
    split a very hot (merchant, minute, card) key across tasks.
    """
    bucketed = _bucketed(tx)
    groups = _retried_groups(bucketed).select(*K, "card_id", F.lit(True).alias("_retried"))
    joined = bucketed.join(groups, on=[*K, "card_id"], how="left")
    return joined.select(*bucketed.columns,
                         F.coalesce(F.col("_retried"), F.lit(False)).alias("is_retried"))


def minute_metrics(tx: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """Per merchant and UTC minute: volume, status counts, low-value share and ratios.

    Plan shape: one scan.  Each row is counted once under its card, once under its amount and once under its IP, so a hot
    merchant-minute is first split by value.  The second aggregate has one row for each value: non-null ones are the distinct
    counts, cards seen more than once are the retries, and the sums over cards are the minute's totals.

    Few rows of a minute share a value, so counting them before the shuffle would only fill the memory of the tasks that
    scan the table, in proportion to their part of it.  They are dealt by value first and counted in shuffle partitions.
    Their number is given, because Spark would otherwise join them up to 64 MB, and a count takes about 16 times that memory.
    """
    partitions = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = _bucketed(tx)
    status, usd = F.col("status"), F.col("usd")
    nothing = [F.lit(None).cast("string").alias("status"), F.lit(None).cast("double").alias("usd")]
    # Adding zero turns -0.0 into 0.0, so that equal amounts are equal texts.
    places = F.array(
        F.struct(F.lit(CARD).alias("kind"), F.col("card_id").alias("value"), status, F.col("amount").alias("usd")),
        F.struct(F.lit(AMOUNT).alias("kind"), (F.col("amount") + F.lit(0.0)).cast("string").alias("value"), *nothing),
        F.struct(F.lit(IP).alias("kind"), F.col("source_ip").alias("value"), *nothing))
    by_value = (bucketed.select(*K, F.inline(places)).repartition(partitions, *K, "kind", "value").groupBy(*K, "kind", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(status == "approved").alias("approved"), F.count_if(status == "declined").alias("declined"),
        F.sum(usd).alias("usd"), F.count(usd).alias("priced"),
        F.count_if(usd < F.lit(float(settings.low_below))).alias("low")))
    of_card = F.col("kind") == CARD

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(of_card, F.col(name))), F.lit(0))

    def distinct(kind: int) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.col("value")))

    repeated = of_card & F.col("merchant_id").isNotNull() & F.col("date").isNotNull() & F.col("value").isNotNull() & (F.col("rows") > 1)
    main = by_value.groupBy(*K).agg(
        total("rows").alias("total_transactions"),
        total("approved").alias("total_approved_transactions"),
        total("declined").alias("total_declined_transactions"),
        F.try_divide(F.sum(F.when(of_card, F.col("usd"))), total("priced")).alias("avg_amount_usd"),
        total("low").alias("total_low_value_transactions"),
        distinct(AMOUNT).alias("unique_amounts"),
        distinct(CARD).alias("unique_cards"),
        distinct(IP).alias("unique_ip_addresses"),
        F.sum(F.when(repeated, F.col("rows"))).alias("_retried_rows"))
    n = F.col("total_transactions")
    return (main
            .select(*K,
                    n.cast("long").alias("total_transactions"),
                    F.col("total_approved_transactions").cast("long").alias("total_approved_transactions"),
                    F.col("total_declined_transactions").cast("long").alias("total_declined_transactions"),
                    pct(F.col("total_approved_transactions"), n).alias("pct_success"),
                    F.col("avg_amount_usd"),
                    F.col("total_low_value_transactions").cast("long").alias("total_low_value_transactions"),
                    pct(F.col("total_low_value_transactions"), n).alias("pct_low_value"),
                    F.col("unique_amounts").cast("long").alias("unique_amounts"),
                    ratio(n, F.col("unique_amounts")).alias("transactions_per_amount"),
                    F.col("unique_cards").cast("long").alias("unique_cards"),
                    ratio(n, F.col("unique_cards")).alias("transactions_per_card"),
                    F.col("unique_ip_addresses").cast("long").alias("unique_ip_addresses"),
                    ratio(n, F.col("unique_ip_addresses")).alias("transactions_per_ip_address"),
                    F.coalesce(F.col("_retried_rows"), F.lit(0)).cast("long").alias("retried_cards")))
