"""The alert feed: what it holds for odd payments, and that the rules run once for both kinds of message."""

from __future__ import annotations

import datetime as dt
import json

from cardwatch import jobs
from cardwatch.sources.transactions import TXN_SCHEMA

from .conftest import tables_dir

AT = dt.datetime(2024, 5, 6, 12, 0, tzinfo=dt.timezone.utc)


def _feed(spark, folder, rows):
    spark.createDataFrame(rows, TXN_SCHEMA).write.parquet(f"{folder}/payment_txns.parquet")
    messages = jobs.alert_messages(spark, str(folder)).collect()
    return sorted(((r["kind"], r["key"] or "", json.loads(r["value"])) for r in messages), key=lambda m: m[:2])


def test_events_and_windows_share_the_flagged_rows(spark, monkeypatch):
    plans, messages_of = [], jobs.feed.alert_messages

    def remembered(verdicts, windows):
        messages = messages_of(verdicts, windows)
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        return messages

    monkeypatch.setattr(jobs.feed, "alert_messages", remembered)
    assert jobs.alert_messages(spark, tables_dir("odd")).count() > 0
    assert len(plans) == 1 and "Generate" not in plans[0]  # the rules' features are generated rows


def test_missing_merchants_and_repeated_ids(spark, tmp_path):
    # Made-up payments: one address tries ten cards in ten seconds; two share an id, two have no merchant, one has no id.
    rows = [(f"t{min(i, 8)}" if i else None, AT + dt.timedelta(seconds=i), 1.0, None if i < 2 else "shop", f"card {i}", "10.0.0.1", "declined")
            for i in range(10)]
    found = _feed(spark, tmp_path, rows)
    assert [key for kind, key, _ in found if kind == "event"] == ["t4", "t5", "t6", "t7", "t8", "t8"]
    (key, window), = [(key, value) for kind, key, value in found if kind == "window"]
    assert key == "shop|10.0.0.1|2024-05-06T12:00:04.000000+00:00"
    assert (window["events"], window["cards"], window["declines"]) == (6, 6, 6)


def test_flagged_rows_without_a_merchant_make_no_window(spark, tmp_path):
    # Made-up payments of one address, none with a merchant.
    rows = [(None, AT, 1.0, None, None, "10.0.0.1", "declined")] * 5
    found = _feed(spark, tmp_path, rows)
    assert [kind for kind, _, _ in found] == ["event"] * 5
    assert {(key, value["transaction_id"], value["merchant_id"]) for _, key, value in found} == {("", None, None)}


def test_quiet_payments_make_an_empty_feed(spark, tmp_path):
    assert _feed(spark, tmp_path, [("t1", AT, 50.0, "shop", "card", "10.0.0.1", "approved")]) == []
