"""Per-transaction rules over a source's trailing minute, and the rule verdict.

Card testing from one source shows up as many attempts in a short time, mostly
small amounts, mostly declined, across many different cards.  Each rule tests
one of those signs on the transaction's frame (see rolling.py); a transaction
is fraud when any rule fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_RULES, RuleSettings
from cardwatch.functions.columns import minute_parts
from cardwatch.operators.rolling import RULE_NAMES, with_rules


def rule_velocity(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Flag transactions whose source made at least velocity_min attempts in the frame."""
    return with_rules(tx, settings).select("transaction_id", "timestamp", "merchant_id", "source_ip",
                                           "window_count", "flag_velocity")


def rule_low_value(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Flag frames with enough low-value attempts that are also most of the attempts."""
    return with_rules(tx, settings).select("transaction_id", "timestamp", "source_ip", "window_count",
                                           "low_count", "flag_low_value")


def decline_rate() -> F.Column:
    return F.try_divide(F.col("declined_count").cast("double"), F.col("window_count").cast("double"))


def rule_declines(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Flag frames with enough attempts of which at least half were declined."""
    return with_rules(tx, settings).select("transaction_id", "timestamp", "source_ip", "window_count",
                                           "declined_count", decline_rate().alias("decline_rate"),
                                           "flag_declines")


def rule_distinct_cards(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Flag sources that tried many distinct cards within the frame."""
    return with_rules(tx, settings).select("transaction_id", "timestamp", "source_ip",
                                           "distinct_cards", "flag_distinct_cards")


def reasons_column() -> F.Column:
    return F.array_compact(F.array(*[F.when(F.col(f"flag_{name}"), F.lit(name))
                                     for name in RULE_NAMES])).cast("array<string>")


def rule_verdicts_full(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """All transaction columns with rule flags, score (1.0 or 0.0), is_fraud and reasons."""
    ruled = with_rules(tx, settings, keep)
    any_flag = (F.col("flag_velocity") | F.col("flag_low_value") | F.col("flag_declines")
                | F.col("flag_distinct_cards"))
    score = F.when(any_flag, F.lit(1.0)).otherwise(F.lit(0.0))
    return ruled.select("*", score.alias("score"), (score >= 0.5).alias("is_fraud"),
                        reasons_column().alias("reasons"))


def rule_verdicts(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Rule-only verdict per transaction: fraud when any rule fires, with the reasons."""
    return rule_verdicts_full(tx, settings).select("transaction_id", "timestamp", "merchant_id",
                                                   "source_ip", "score", "is_fraud", "reasons")


def model_inputs() -> list[F.Column]:
    """The model's six inputs from a frame with rule features: volume, decline rate,
    distinct cards, low-value share, amount and UTC hour of day."""
    _, hour, _ = minute_parts("timestamp")
    return [F.col("window_count"), decline_rate().alias("decline_rate"), F.col("distinct_cards"),
            F.try_divide(F.col("low_count").cast("double"), F.col("window_count").cast("double"))
            .alias("low_share"),
            F.col("amount"), hour.alias("hour_of_day")]


def event_features(tx: DataFrame, labels: DataFrame | None = None,
                   settings: RuleSettings = DEFAULT_RULES, with_verdicts: bool = False) -> DataFrame:
    """Model inputs per transaction, with the producer's label where one exists.

    The label join is an equality join on transaction_id; labels hold one row
    per id, so rows never multiply.  With with_verdicts the rule verdict
    (is_fraud, reasons) is kept too, so rules and model share one frame.
    """
    ruled = rule_verdicts_full(tx, settings) if with_verdicts else with_rules(tx, settings)
    extra = ["is_fraud", "reasons"] if with_verdicts else []
    feats = ruled.select("transaction_id", "timestamp", *model_inputs(), *extra)
    if labels is None:
        return feats.withColumn("is_attack", F.lit(None).cast("boolean"))
    lab = labels.select(F.col("transaction_id").alias("_lid"), F.col("is_attack"))
    return (feats.join(lab, feats["transaction_id"] == lab["_lid"], "left").drop("_lid"))
