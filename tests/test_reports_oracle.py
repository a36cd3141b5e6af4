"""Dashboard and summary reports agree with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.plans import reports_sql as R
from cardwatch.plans.burst_sessions import source_card_burst_sessions

from .conftest import assert_same_rows, tables_dir
from .monitor_reference import reference

CASES = [
    ("monitor_alerts_only", jobs.monitor_alerts_only, R.MONITOR_ALERTS_ONLY_SQL),
    ("monitor_min_severity", jobs.monitor_min_severity, R.MONITOR_MIN_SEVERITY_SQL),
    ("monitor_newest_first", jobs.monitor_newest_first, R.MONITOR_NEWEST_FIRST_SQL),
    ("dashboard_table", jobs.dashboard_table, R.DASHBOARD_TABLE_SQL),
    ("volume_timeline", jobs.volume_timeline, R.VOLUME_TIMELINE_SQL),
    ("flagged_transactions", jobs.flagged_transactions, R.FLAGGED_TRANSACTIONS_SQL),
    ("monitor_for_days", jobs.monitor_for_days, R.MONITOR_FOR_DAYS_SQL),
    ("merchant_alert_summary", jobs.merchant_alert_summary, R.MERCHANT_ALERT_SUMMARY_SQL),
    ("alert_reason_counts", jobs.alert_reason_counts, R.ALERT_REASON_COUNTS_SQL),
    ("merchant_daily_summary", jobs.merchant_daily_summary, R.MERCHANT_DAILY_SUMMARY_SQL),
    ("top_declining_sources", jobs.top_declining_sources, R.TOP_DECLINING_SOURCES_SQL),
    ("source_hourly_fanout", jobs.source_hourly_fanout, R.SOURCE_HOURLY_FANOUT_SQL),
    ("source_merchant_spread", jobs.source_merchant_spread, R.SOURCE_MERCHANT_SPREAD_SQL),
    ("card_merchant_spread", jobs.card_merchant_spread, R.CARD_MERCHANT_SPREAD_SQL),
    ("source_card_burst_sessions", jobs.source_card_burst_sessions, R.SOURCE_CARD_BURST_SESSIONS_SQL),
    ("duplicate_transactions", jobs.duplicate_transactions, R.DUPLICATE_TRANSACTIONS_SQL),
    ("monitor_with_settings", jobs.monitor_with_settings, "FROM monitor_with_settings"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), reference(path), sql)


def test_ranked_tables_are_in_rank_order(spark):
    path = tables_dir("odd")
    ranks = [r["rank"] for r in jobs.monitor_newest_first(spark, path).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_keeps_one_row_per_id_and_all_null_ids(spark, folder):
    path = tables_dir(folder)
    con = reference(path)
    out = jobs.dedup_transactions(spark, path)
    rows = [tuple(r) for r in out.collect()]
    ids = [r[0] for r in rows if r[0] is not None]
    assert len(ids) == len(set(ids))
    want_ids = {r[0] for r in con.execute(
        "SELECT DISTINCT transaction_id FROM payment_txns WHERE transaction_id IS NOT NULL").fetchall()}
    assert set(ids) == want_ids
    null_rows = con.execute("SELECT count(*) FROM payment_txns WHERE transaction_id IS NULL").fetchone()[0]
    assert sum(1 for r in rows if r[0] is None) == null_rows
    # every kept row is one of the stored copies of its id
    stored = {tuple(r) for r in con.execute("SELECT * FROM payment_txns").fetchall()}
    from .conftest import _norm
    stored = {tuple(_norm(v, 12) for v in r) for r in stored}
    assert all(tuple(_norm(v, 12) for v in r) in stored for r in rows)


def test_attempts_exactly_the_gap_apart_are_one_session(spark):
    # Made-up attempts of one source, in seconds.
    rows = [(at, "9.9.9.9", f"card{at}", "shop", "declined", 5.0) for at in (0, 30, 61, 61, 91, 122)]
    tx = spark.createDataFrame(rows, "at long, source_ip string, card_id string, merchant_id string, status string, amount double")
    found = source_card_burst_sessions(tx.withColumn("timestamp", F.timestamp_seconds("at")))
    assert sorted((r["attempts"], r["cards"]) for r in found.collect()) == [(1, 1), (2, 2), (3, 2)]
