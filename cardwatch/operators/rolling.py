"""Trailing-minute features per source, for the per-transaction rules.

For a transaction at time t from source IP s, its frame is every transaction
from s in (t - 60 s, t], across merchants, itself and equal timestamps
included.  The features are the frame's row count, low-value count, declined
count and number of distinct cards.

A sliding RANGE frame would be the obvious plan, but Spark re-aggregates a
sliding frame for every row, so the cost grows with the square of a source's
rows per minute, and a window partitioned by IP puts a carrier NAT address in
one task.  Instead this is a sweep line:

* every row becomes an arrival event (+1) at t and a departure event (-1) at
  t + 60 s; a running sum over events ordered by time, evaluated at a row's own
  arrival, is exactly its frame's count (departures at t included, since the
  frame is open on the left);
* distinct cards use the same sweep over merged intervals: when a card was
  last seen at p and is seen again at s < p + 60 s, a -1 at s and a +1 at
  p + 60 s cancel the overlap, so each card counts once while it is in frame;
* rows are split by source and time bucket; each bucket also receives a copy of
  the rows from the minute before it (as context that is never emitted), so a
  busy source is processed by one task per bucket, not one task in total.

Running sums over an unbounded-preceding frame are computed incrementally, so
the whole operator is one shuffle and two sorts, linear in the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_RULES, TXN_FIELDS, RuleSettings
from cardwatch.functions.columns import MICROS_PER_SECOND, unix_micros

FEATURE_COLUMNS = ("window_count", "low_count", "declined_count", "distinct_cards")


def _event(time, cnt, low, decl, card, emit):
    return F.struct(time.alias("e_time"), cnt.cast("long").alias("d_cnt"),
                    low.cast("long").alias("d_low"), decl.cast("long").alias("d_decl"),
                    card.cast("long").alias("d_card"), emit.alias("e_emit"))


def source_frame_features(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES,
                          source: str = "source_ip") -> DataFrame:
    """Every input row with window_count, low_count, declined_count and distinct_cards.

    Rows whose source or timestamp is NULL keep NULL features.  Input columns
    are passed through unchanged.
    """
    cols = tx.columns
    width = int(settings.window_seconds) * MICROS_PER_SECOND
    bucket = int(settings.bucket_seconds) * MICROS_PER_SECOND

    known = F.col(source).isNotNull() & F.col("timestamp").isNotNull()
    timed = tx.where(known)
    at = unix_micros("timestamp")
    own = F.floor(at / bucket)
    last_needed = F.floor((at + width - 1) / bucket)
    # each row is owned by its bucket and is context for the next one when it
    # can still be inside a frame there
    copies = F.when(last_needed > own, F.array(
        F.struct(own.alias("_b"), F.lit(True).alias("_own")),
        F.struct((own + 1).alias("_b"), F.lit(False).alias("_own")))
    ).otherwise(F.array(F.struct(own.alias("_b"), F.lit(True).alias("_own"))))
    # context is only counted, so it travels without the columns that no count needs
    counted = {source, "timestamp", "card_id", "amount", "status"}
    carried = [F.col(c) if c in counted else F.when(F.col("_own"), F.col(c)).alias(c) for c in cols]
    placed = (timed.select("*", F.inline(copies)).select(*carried, "_b", "_own")
              .repartition(F.col(source), F.col("_b"))
              .withColumn("_t", at))

    by_card = Window.partitionBy(source, "_b", "card_id").orderBy("_t")
    prev = F.when(F.col("card_id").isNotNull(), F.lag("_t").over(by_card))
    with_prev = placed.select("*", prev.alias("_prev"))

    t = F.col("_t")
    one = F.lit(1)
    low = F.coalesce(F.col("amount") < F.lit(float(settings.low_below)), F.lit(False)).cast("int")
    decl = F.coalesce(F.col("status") == "declined", F.lit(False)).cast("int")
    has_card = F.col("card_id").isNotNull().cast("int")
    zero = F.lit(0)
    overlap = F.col("_prev").isNotNull() & (t < F.col("_prev") + width)
    events = F.array(
        _event(t, one, low, decl, has_card, F.col("_own")),
        _event(t + width, -one, -low, -decl, -has_card, F.lit(False)))
    corrections = F.array(
        _event(t, zero, zero, zero, -one, F.lit(False)),
        _event(F.col("_prev") + width, zero, zero, zero, one, F.lit(False)))
    all_events = F.when(overlap, F.concat(events, corrections)).otherwise(events)
    exploded = with_prev.select(*cols, "_b", F.inline(all_events))

    sweep = (Window.partitionBy(source, "_b").orderBy("e_time")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    swept = exploded.select(
        "*",
        F.sum("d_cnt").over(sweep).alias("window_count"),
        F.sum("d_low").over(sweep).alias("low_count"),
        F.sum("d_decl").over(sweep).alias("declined_count"),
        F.sum("d_card").over(sweep).alias("distinct_cards"))
    emitted = swept.where(F.col("e_emit")).select(
        *cols, *[F.col(c).cast("long").alias(c) for c in FEATURE_COLUMNS])

    unknown = tx.where(~known | known.isNull()).select(
        *cols, *[F.lit(None).cast("long").alias(c) for c in FEATURE_COLUMNS])
    return emitted.unionByName(unknown)


def rule_flags(features: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Add flag_velocity, flag_low_value, flag_declines and flag_distinct_cards (NULL -> false)."""
    n, low = F.col("window_count"), F.col("low_count")
    decl, cards = F.col("declined_count"), F.col("distinct_cards")
    rate = F.try_divide(decl.cast("double"), n.cast("double"))
    return features.select(
        "*",
        F.coalesce(n >= settings.velocity_min, F.lit(False)).alias("flag_velocity"),
        F.coalesce((low >= settings.low_min) & (low >= F.lit(settings.low_share) * n),
                   F.lit(False)).alias("flag_low_value"),
        F.coalesce((n >= settings.declines_min) & (rate >= F.lit(settings.decline_rate)),
                   F.lit(False)).alias("flag_declines"),
        F.coalesce(cards >= settings.distinct_cards_min, F.lit(False)).alias("flag_distinct_cards"))


RULE_NAMES = ("velocity", "low_value", "declines", "distinct_cards")


def with_rules(tx: DataFrame, settings: RuleSettings = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions with frame features and the four rule flags (plus the `keep` columns)."""
    return rule_flags(source_frame_features(tx.select(*TXN_FIELDS, *keep), settings), settings)
