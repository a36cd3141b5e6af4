"""The sweep-line frame features equal a direct scan of every row's trailing minute."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cardwatch.config import RuleSettings
from cardwatch.operators.rolling import source_frame_features
from cardwatch.sources.transactions import TXN_SCHEMA, read_transactions

from .conftest import tables_dir
from .rolling_reference import brute_force_features

EPOCH = dt.datetime(1970, 1, 1)


def _micros(ts):
    return None if ts is None else (ts - EPOCH) // dt.timedelta(microseconds=1)


def _check(df, settings=RuleSettings()):
    out = source_frame_features(df, settings).collect()
    rows = [dict(r.asDict(), timestamp=_micros(r["timestamp"])) for r in out]
    want = brute_force_features(rows, settings.window_seconds * 1_000_000, settings.low_below)
    got = [(r["window_count"], r["low_count"], r["declined_count"], r["distinct_cards"]) for r in out]
    assert got == want


def test_frame_edges_and_ties(spark):
    base = dt.datetime(2024, 5, 6, 0, 0, 0)
    rows = [("a1", base, 1.0, "m", "a", "ip", "declined"),
            ("a2", base, 1.0, "m", "b", "ip", "declined"),
            ("a3", base + dt.timedelta(seconds=59.999999), 20.0, "m", "a", "ip", "approved"),
            ("a4", base + dt.timedelta(seconds=60), 1.0, "m", "c", "ip", None),
            ("a5", None, 1.0, "m", "c", "ip", "declined"),
            ("a6", base, 1.0, "m", "c", None, "declined")]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    got = {r["transaction_id"]: (r["window_count"], r["distinct_cards"])
           for r in source_frame_features(df).collect()}
    assert got == {"a1": (2, 2), "a2": (2, 2), "a3": (3, 2), "a4": (2, 2),
                   "a5": (None, None), "a6": (None, None)}


@pytest.mark.parametrize("bucket_seconds", [60, 120, 300])
def test_matches_brute_force_on_dirty_rows(spark, bucket_seconds):
    tx = read_transactions(spark, tables_dir("odd") + "/payment_txns.parquet")
    _check(tx, RuleSettings(bucket_seconds=bucket_seconds))


def test_matches_brute_force_on_one_busy_source(spark):
    # made-up burst: one source, many cards, many equal timestamps, across buckets
    base = dt.datetime(2024, 5, 6, 0, 1, 50)
    rows = []
    for i in range(400):
        ts = base + dt.timedelta(milliseconds=(i // 3) * 500)
        rows.append((f"b{i}", ts, float(i % 13), "m", f"card{i % 37}", "10.0.0.1",
                     "declined" if i % 4 else "approved"))
    _check(spark.createDataFrame(rows, TXN_SCHEMA), RuleSettings(bucket_seconds=60))


def test_context_rows_carry_only_what_is_counted(spark):
    tx = read_transactions(spark, tables_dir("odd") + "/payment_txns.parquet")
    plan = source_frame_features(tx)._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.rsplit("Exchange hashpartitioning", 1)[1]
    for name in ("transaction_id", "merchant_id"):
        assert re.search(rf"CASE WHEN _own#\d+ THEN {name}#\d+ END AS {name}", shuffled)
