"""Attack windows: flagged transactions merged into bursts per merchant and source.

Consecutive flagged events of one (merchant, source) at most gap_seconds apart
belong to one window.  A busy in-store terminal can be flagged all day, so a
single (merchant, source) may hold a large share of all flagged rows; the
windows are therefore found in two passes that never put one key in one task:

1. events are split into time buckets and gaps-and-islands runs inside each
   (merchant, source, bucket), giving local windows;
2. local windows, far fewer than events, are chained across bucket edges with
   the same gap rule, giving each local window its final window start;
3. events are tagged with that start (an equality join on the local window
   key, which still carries the bucket) and counted, distinct cards included,
   with ordinary partially aggregated group-bys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import MICROS_PER_SECOND, unix_micros


def window_fragments(flagged: DataFrame, gap_seconds: int = 30, bucket_seconds: int = 600,
                     source: str = "source_ip") -> DataFrame:
    """Per window and card: keys, _wstart, _wend, card_id, _n, _d, _first, _last (epoch micros).

    A fragment is the mergeable state of a window: its span and, per card, the
    event and decline counts with the first and last time the card was seen.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    bucket = bucket_seconds * MICROS_PER_SECOND
    keys = ["merchant_id", source]
    ev = flagged.select(*keys, "timestamp", "card_id", "status",
                        unix_micros("timestamp").alias("_t"))
    ev = ev.withColumn("_b", F.floor(F.col("_t") / bucket))

    local_order = Window.partitionBy(*keys, "_b").orderBy("_t")
    starts_new = F.coalesce(F.col("_t") - F.lag("_t").over(local_order) > gap, F.lit(True))
    local = ev.withColumn("_new", starts_new.cast("int")).withColumn(
        "_ls", F.sum("_new").over(local_order.rowsBetween(Window.unboundedPreceding, 0)))

    spans = (local.groupBy(*keys, "_b", "_ls")
             .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end")))
    group = _chain_groups(spans, keys, gap, order=("_start", "_b"))
    window_of = (group.withColumn("_wstart", F.min("_start").over(Window.partitionBy(*keys, "_gs")))
                 .withColumn("_wend", F.max("_end").over(Window.partitionBy(*keys, "_gs")))
                 .select(*keys, "_b", "_ls", "_wstart", "_wend"))

    tagged = local.join(window_of, on=[*keys, "_b", "_ls"], how="inner")
    return (tagged.groupBy(*keys, "_wstart", "_wend", "card_id")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.count_if(F.col("status") == "declined").alias("_d"),
                 F.min("_t").alias("_first"), F.max("_t").alias("_last")))


def _chain_groups(spans: DataFrame, keys: list[str], gap: int, order: tuple[str, ...]) -> DataFrame:
    """Number the chains of spans (_start, _end) per key whose gaps are at most gap."""
    chain = Window.partitionBy(*keys).orderBy(*order)
    reach = F.max("_end").over(chain.rowsBetween(Window.unboundedPreceding, -1))
    chained = spans.withColumn("_gnew", F.coalesce(F.col("_start") - reach > gap, F.lit(True)).cast("int"))
    return chained.withColumn("_gs", F.sum("_gnew").over(chain.rowsBetween(Window.unboundedPreceding, 0)))


def merge_fragments(fragments: DataFrame, gap_seconds: int = 30, source: str = "source_ip") -> DataFrame:
    """Merge fragments whose windows lie at most gap_seconds apart into one window each.

    Used to fold new events into windows kept from earlier: only the spans are
    chained (one row per window and key), then the per-card rows are re-keyed
    and summed, so the work grows with windows and cards, not events.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    keys = ["merchant_id", source]
    spans = (fragments.select(*keys, F.col("_wstart").alias("_start"), F.col("_wend").alias("_end"))
             .distinct())
    group = _chain_groups(spans, keys, gap, order=("_start", "_end"))
    target = Window.partitionBy(*keys, "_gs")
    mapping = group.select(*keys, F.col("_start").alias("_wstart"), F.col("_end").alias("_wend"),
                           F.min("_start").over(target).alias("_nws"),
                           F.max("_end").over(target).alias("_nwe"))
    moved = fragments.join(mapping, on=[*keys, "_wstart", "_wend"], how="inner")
    return (moved.groupBy(*keys, F.col("_nws").alias("_wstart"), F.col("_nwe").alias("_wend"), "card_id")
            .agg(F.sum("_n").cast("long").alias("_n"), F.sum("_d").cast("long").alias("_d"),
                 F.min("_first").alias("_first"), F.max("_last").alias("_last")))


def summarize_fragments(fragments: DataFrame, source: str = "source_ip") -> DataFrame:
    """One row per window from its fragments: first and last event, events, cards, declines."""
    keys = ["merchant_id", source]
    return (fragments.groupBy(*keys, "_wstart")
            .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                 F.sum("_n").cast("long").alias("events"),
                 F.count("card_id").alias("cards"),
                 F.sum("_d").cast("long").alias("declines"))
            .select(*keys, F.timestamp_micros("_first").alias("window_start"),
                    F.timestamp_micros("_last").alias("window_end"), "events", "cards", "declines"))


def attack_windows(flagged: DataFrame, gap_seconds: int = 30, bucket_seconds: int = 600,
                   source: str = "source_ip") -> DataFrame:
    """One row per window: merchant, source, first and last event, events, cards, declines."""
    return summarize_fragments(window_fragments(flagged, gap_seconds, bucket_seconds, source), source)
