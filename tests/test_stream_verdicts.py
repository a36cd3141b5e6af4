"""Live rule verdicts, attack windows and messages against the same work done in one batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardwatch.operators import sessions
from cardwatch.operators.rules import rule_verdicts_full
from cardwatch.plans.feed import alert_messages
from cardwatch.session import scratch_path
from cardwatch.sources.transactions import read_transactions
from cardwatch.streaming.verdicts import VERDICT_COLUMNS, StreamingVerdicts

from .conftest import normalized_rows, spark_rows, tables_dir


def _land_sorted(table, folder: str, parts: int, start: int, stop: int) -> None:
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _same(a, b):
    assert normalized_rows(spark_rows(a)) == normalized_rows(spark_rows(b))


def _batch(spark, src):
    tx = read_transactions(spark, src)
    verdicts = rule_verdicts_full(tx).select(*VERDICT_COLUMNS)
    windows = sessions.attack_windows(verdicts.where(F.col("is_fraud") & F.col("merchant_id").isNotNull()))
    return tx, verdicts, windows


def test_in_order_stream_with_restart_equals_batch(spark):
    src = tables_dir("odd") + "/payment_txns.parquet"
    table = pq.read_table(src).sort_by("timestamp")
    landing = scratch_path(spark, "landing")
    base = scratch_path(spark, "live_rules")
    _land_sorted(table, landing, 5, 0, 2)
    StreamingVerdicts(spark, base, lateness_seconds=5).run(landing, max_files_per_trigger=1)
    _land_sorted(table, landing, 5, 2, 5)
    live = StreamingVerdicts(spark, base, lateness_seconds=5).run(landing, max_files_per_trigger=1)

    _, verdicts, windows = _batch(spark, src)
    got = live.verdicts()
    assert got.where(F.col("settled")).count() > 0
    _same(got.drop("settled"), verdicts)
    _same(live.windows().drop("closed"), windows)

    closed = live.windows().where(F.col("closed")).drop("closed")
    settled = got.where(F.col("settled")).drop("settled")
    _same(live.messages(), alert_messages(settled, closed))


def test_shuffled_stream_emits_every_row_once(spark):
    src = tables_dir("odd") + "/payment_txns.parquet"
    table = pq.read_table(src)
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    landing = scratch_path(spark, "landing")
    base = scratch_path(spark, "live_rules")
    _land_sorted(table.take(order), landing, 4, 0, 4)
    live = StreamingVerdicts(spark, base, lateness_seconds=60).run(landing, max_files_per_trigger=1)

    tx, verdicts, _ = _batch(spark, src)
    got = live.verdicts()
    assert got.count() == tx.count()
    _same(got.select("transaction_id", "timestamp", "amount"), tx.select("transaction_id", "timestamp", "amount"))
    events = live.messages().where(F.col("kind") == "event")
    assert events.count() == got.where(F.col("settled") & F.col("is_fraud")).count()
    # With lateness covering the whole disorder every verdict matches the batch.
    span = tx.agg(F.max("timestamp").cast("long") - F.min("timestamp").cast("long")).first()[0]
    wide = StreamingVerdicts(spark, scratch_path(spark, "live_rules"), lateness_seconds=int(span) + 1)
    _same(wide.run(landing, max_files_per_trigger=1).verdicts().drop("settled"), verdicts)
