"""What automatic blocking would have done: every flagged source blocked for a while, replayed over past payments.

A source's first flagged payment starts a block.  The next block starts at the first flagged payment that the one before does
not cover, and so on, so each start depends on the last.  Following that chain payment by payment would put a busy source in
one task.  Here it is found with joins:

* a flagged time with no other in the block length before it always starts a block;
* every flagged time points to the one that would start the next block, found within slices of time as long as a block;
* pointers are joined with themselves, so each round doubles the blocks they skip, and the starts that are known reach as
  many new ones.  A chain of n blocks takes about log2(n) rounds, and no key of these joins has more than one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import MICROS_PER_MINUTE, unix_micros
from cardwatch.operators.rules import rule_verdicts


def block_starts(flagged: DataFrame, length: int) -> DataFrame:
    """(source_ip, at) of every block, from the flagged times (source_ip, at), both in epoch microseconds."""
    times = flagged.distinct().withColumn("slice", _slice("at", length)).checkpoint()
    by_slice = Window.partitionBy("source_ip").orderBy("slice")
    edges = times.groupBy("source_ip", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(by_slice))
    starts = edges.where("before is null").unionByName(edges.where(F.col("first") - F.col("before") > length))
    starts = starts.select("source_ip", F.col("first").alias("at"))

    # A block ends in the slice after its start's.  The next start lies there, or is the first time of the slice behind it.
    points = times.select("source_ip", "slice", "at", F.col("at").alias("point"), F.lit(None).cast("long").alias("asked_by"))
    guests = edges.select("source_ip", F.col("slice") - 1, "first", "first", F.lit(None).cast("long"))
    ends = times.select("source_ip", F.col("slice") + 1, F.col("at") + length, F.lit(None).cast("long"), "at")
    latest_first = Window.partitionBy("source_ip", "slice").orderBy(F.desc("at"), F.col("point").asc_nulls_first())
    following = F.min("point").over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    pointers = points.union(guests).union(ends).withColumn("next", following)
    pointers = pointers.where("asked_by is not null and next is not null").select("source_ip", F.col("asked_by").alias("at"), "next")

    pointers, starts = pointers.checkpoint(), starts.checkpoint()
    while not pointers.isEmpty():
        reached = starts.join(pointers, ["source_ip", "at"]).select("source_ip", F.col("next").alias("at"))
        starts = starts.union(reached).distinct().checkpoint()
        onward = pointers.select("source_ip", F.col("at").alias("next"), F.col("next").alias("after_next"))
        pointers = pointers.join(onward, ["source_ip", "next"]).select("source_ip", "at", F.col("after_next").alias("next")).checkpoint()
    return starts


def _slice(at: Column | str, length: int) -> Column:
    return F.floor(F.col(at) / F.lit(length))


def source_block_backtest(tx: DataFrame, labels: DataFrame, block_minutes: int = 60) -> DataFrame:
    """Per block: the source's payments it would have stopped, and how many of them were attacks or genuine.

    A block covers what comes later than its start and at most block_minutes after it.  Payments without a label count as
    blocked only.  Payments without a source or time can neither start a block nor be stopped.
    """
    length = block_minutes * MICROS_PER_MINUTE
    flagged = rule_verdicts(tx).where("is_fraud and source_ip is not null and timestamp is not null")
    starts = block_starts(flagged.select("source_ip", unix_micros("timestamp").alias("at")), length)

    # Blocks and payments meet by source and slice of time; a slice touches two blocks at most.
    slices = F.array(_slice("at", length), _slice("at", length) + 1)
    blocks = starts.select("source_ip", F.col("at").alias("start"), F.explode(slices).alias("slice"))
    rows = tx.where("source_ip is not null and timestamp is not null").select(
        "source_ip", "transaction_id", unix_micros("timestamp").alias("at"))
    covered = rows.withColumn("slice", _slice("at", length)).join(blocks, ["source_ip", "slice"]).where(
        (F.col("at") > F.col("start")) & (F.col("at") <= F.col("start") + length))
    counts = covered.join(labels.select("transaction_id", "is_attack"), "transaction_id", "left").groupBy("source_ip", "start").agg(
        F.count("*").alias("blocked"), F.count_if("is_attack").alias("blocked_attacks"),
        F.count_if(~F.col("is_attack")).alias("blocked_genuine"))
    found = starts.withColumnRenamed("at", "start").join(counts, ["source_ip", "start"], "left")
    return found.select("source_ip", F.timestamp_micros("start").alias("block_start"), *[
        F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("blocked", "blocked_attacks", "blocked_genuine")])
