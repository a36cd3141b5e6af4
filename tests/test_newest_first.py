"""The dashboard's ranked tables: their order for odd payments, and that minutes are scored once."""

from __future__ import annotations

import datetime as dt

import pytest

from cardwatch import jobs
from cardwatch.sources.transactions import TXN_SCHEMA

from .conftest import tables_dir


@pytest.mark.parametrize("job", [jobs.monitor_newest_first, jobs.dashboard_table])
def test_minutes_are_not_scored_again_to_count_them(spark, job):
    plan = job(spark, tables_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "Generate" not in plan and "percentile" not in plan


def test_missing_merchants_and_times_are_ranked(spark, tmp_path):
    # Made-up payments in two minutes of two days and at no time, some stored twice, some without a merchant.
    early, late = dt.datetime(2024, 5, 6, 23, 59, 1), dt.datetime(2024, 5, 7, 0, 0, 1)
    keys = [(early, "b"), (early, None), (late, "b"), (late, "a"), (late, "a"), (None, "a"), (None, None), (early, "b")]
    rows = [("id", at, 1.0, merchant, "card", "10.0.0.1", "approved") for at, merchant in keys]
    spark.createDataFrame(rows, TXN_SCHEMA).write.parquet(f"{tmp_path}/payment_txns.parquet")
    found = [(r["rank"], r["date"] and r["date"].day, r["merchant_id"], r["total_transactions"])
             for r in jobs.monitor_newest_first(spark, str(tmp_path)).collect()]
    assert found == [(1, 7, "a", 2), (2, 7, "b", 1), (3, 6, None, 1), (4, 6, "b", 2), (5, None, None, 1), (6, None, "a", 1)]


def test_no_payments_make_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], TXN_SCHEMA).write.parquet(f"{tmp_path}/payment_txns.parquet")
    assert jobs.monitor_newest_first(spark, str(tmp_path)).collect() == []
