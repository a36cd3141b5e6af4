"""Minute metrics count values in shuffle partitions, not in the tasks that scan the table."""

from __future__ import annotations

import datetime as dt

from cardwatch.operators.metrics import minute_metrics
from cardwatch.sources.transactions import TXN_SCHEMA, read_transactions

from .conftest import tables_dir


def test_scanning_tasks_hold_no_counts(spark):
    tx = read_transactions(spark, tables_dir("odd") + "/payment_txns.parquet")
    plan = minute_metrics(tx)._jdf.queryExecution().executedPlan().toString()
    above, scanning = plan.rsplit("Exchange hashpartitioning", 1)
    assert "HashAggregate" in above and "Aggregate" not in scanning


def test_partitions_of_counted_values_are_not_joined(spark):
    """Joined up to 64 MB of shuffled rows, a partition's counts would take a task more than 1 GB."""
    tx = read_transactions(spark, tables_dir("odd") + "/payment_txns.parquet")
    plan = minute_metrics(tx)._jdf.queryExecution().executedPlan().toString()
    counted = next(line for line in reversed(plan.splitlines()) if "Exchange hashpartitioning" in line)
    assert f", {spark.conf.get('spark.sql.shuffle.partitions')}), REPARTITION_BY_NUM" in counted


def test_equal_values_count_once(spark):
    # Made-up payments of one minute, with both zeros, a missing card and a repeated one.
    at = dt.datetime(2024, 5, 6, 0, 0, 1)
    rows = [("1", at, 0.0, "shop", "a", "10.0.0.1", "approved"), ("2", at, -0.0, "shop", "a", "10.0.0.1", "declined"),
            ("3", at, float("nan"), "shop", None, "10.0.0.2", "declined"), ("4", at, None, "shop", "b", None, None)]
    row = minute_metrics(spark.createDataFrame(rows, TXN_SCHEMA)).first()
    assert (row["total_transactions"], row["total_approved_transactions"], row["total_declined_transactions"]) == (4, 1, 2)
    assert (row["unique_amounts"], row["unique_cards"], row["unique_ip_addresses"], row["retried_cards"]) == (2, 2, 2, 2)
    assert row["total_low_value_transactions"] == 2
