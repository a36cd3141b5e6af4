"""The monitor's stages agree with its definition worked out in plain Python, on the sample and the dirty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cardwatch import jobs
from cardwatch.sources.transactions import TXN_SCHEMA

from .conftest import assert_same_rows, normalized_rows, tables_dir
from .monitor_reference import COLUMNS, reference

BUCKETED = """SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, hour("timestamp" AT TIME ZONE 'UTC') AS hour,
  minute("timestamp" AT TIME ZONE 'UTC') AS minute FROM payment_txns"""
CASES = {
    "minute_buckets": (jobs.minute_buckets, BUCKETED),
    "retry_marks": (jobs.retry_marks, f"""SELECT *, merchant_id IS NOT NULL AND date IS NOT NULL AND card_id IS NOT NULL
      AND count(*) OVER (PARTITION BY merchant_id, date, hour, minute, card_id) > 1 AS is_retried FROM ({BUCKETED})"""),
    "minute_metrics": (jobs.minute_metrics, f"SELECT {', '.join(COLUMNS[:-3])} FROM monitor"),
    "merchant_medians": (jobs.merchant_medians, "FROM merchant_medians"),
    "merchant_scales": (jobs.merchant_scales, "FROM merchant_scales"),
    "anomaly_flags": (jobs.anomaly_flags, "FROM anomaly_flags"),
    "card_testing_monitor": (jobs.card_testing_monitor, "FROM monitor"),
    "monitor_view": (jobs.monitor_view, "FROM monitor"),
    "trailing_baseline_monitor": (jobs.trailing_baseline_monitor, "FROM trailing_monitor"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_the_definition(spark, folder, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir(folder)), reference(tables_dir(folder)), sql)


def test_view_deals_payments_once(spark):
    """Each further exchange of payments would add a task's worth of sorted or counted rows to the one before."""
    plan = jobs.monitor_view(spark, tables_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    scored, counted, scanned = plan.split("Exchange hashpartitioning")
    assert "Window" in scored and "Window" not in counted and "Aggregate" not in scanned
    assert "REPARTITION_BY_NUM" in scanned  # not joined to partitions whose counts outgrow a task's memory


def test_view_of_odd_payments_equals_the_monitor(spark, tmp_path):
    # Made-up payments: both zeros, not-a-number and missing amounts, repeated rows, and missing cards, merchants and times.
    at = dt.datetime(2024, 5, 6, 0, 0, 1)
    rows = [("1", at, 0.0, "shop", "a", "10.0.0.1", "approved"), ("2", at, -0.0, "shop", "a", "10.0.0.1", "declined"),
            ("3", at, float("nan"), "shop", None, "10.0.0.2", "declined"), ("4", at, None, "shop", "b", None, None),
            ("5", None, 3.0, "shop", "c", None, "approved"), ("5", None, 3.0, "shop", "c", None, "approved"),
            (None, at, None, None, "d", "10.0.0.3", "pending"), (None, at, None, None, "d", "10.0.0.3", "pending"), (None,) * 7]
    spark.createDataFrame(rows, TXN_SCHEMA).write.parquet(f"{tmp_path}/payment_txns.parquet")
    found, expected = jobs.monitor_view(spark, str(tmp_path)), jobs.card_testing_monitor(spark, str(tmp_path))
    assert normalized_rows(found.collect()) == normalized_rows(expected.collect())
    assert found.count() == 4


def test_view_of_no_payments_is_empty(spark, tmp_path):
    spark.createDataFrame([], TXN_SCHEMA).write.parquet(f"{tmp_path}/payment_txns.parquet")
    assert jobs.monitor_view(spark, str(tmp_path)).count() == 0
