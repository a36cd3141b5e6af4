"""Lead times and cash-outs against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators.monitor import card_testing_monitor
from cardwatch.plans import attack_outcomes

from .conftest import normalized_rows, spark_rows, tables_dir
from .rolling_reference import brute_force_features

FIELDS = ("transaction_id", "timestamp", "amount", "merchant_id", "card_id", "source_ip", "status")


def payments(spark, folder: str) -> list[dict]:
    """All rows, with their time in epoch microseconds."""
    tx = jobs.transactions(spark, tables_dir(folder)).withColumn("timestamp", F.unix_micros("timestamp"))
    return [row.asDict() for row in tx.collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cashouts_of_tested_cards(spark, folder):
    rows = payments(spark, folder)
    distinct = {tuple(r[f] for f in FIELDS): (r, f) for r, f in zip(rows, brute_force_features(rows))}
    good = [(r, f) for r, f in distinct.values() if r["status"] == "approved" and r["card_id"] and r["merchant_id"] and r["amount"] is not None]
    tests, later = defaultdict(list), defaultdict(list)
    for r, (count, _, declined, _) in good:
        if r["amount"] < 10 and count is not None and count >= 5 and declined / count >= 0.5:
            tests[r["card_id"]].append(r)
    for r, _ in good:
        if r["amount"] >= 10 and r["timestamp"] is not None and any(
                t["timestamp"] < r["timestamp"] and t["merchant_id"] != r["merchant_id"] for t in tests.get(r["card_id"], [])):
            later[r["card_id"]].append(r)
    expected = [(card, len(t), min(r["timestamp"] for r in t), len(later[card]), float(sum(r["amount"] for r in later[card])),
                 min((r["timestamp"] for r in later[card]), default=None)) for card, t in tests.items()]
    found = jobs.tested_card_cashouts(spark, tables_dir(folder)).withColumns(
        {name: F.unix_micros(name) for name in ("first_tested_at", "first_cashout_at")})
    assert expected and normalized_rows(spark_rows(found)) == normalized_rows(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lead_times_of_bursts(spark, folder):
    minute = 60_000_000
    attack = {r["transaction_id"] for r in jobs.labels(spark, tables_dir(folder)).where("is_attack").collect()}
    alerts = {(r["merchant_id"], r["at"] // minute) for r in card_testing_monitor(jobs.transactions(spark, tables_dir(folder))).where(
        "is_alert and date is not null").selectExpr("merchant_id", "unix_micros(timestamp(date)) + (hour * 60 + minute) * 60000000 at").collect()}
    times = defaultdict(list)
    for r in payments(spark, folder):
        if r["merchant_id"] is not None and r["timestamp"] is not None and r["transaction_id"] in attack:
            times[r["merchant_id"]].append(r["timestamp"])
    expected = []
    for merchant, own in times.items():
        bursts: list[list[int]] = []
        for t in sorted(own):
            if bursts and t - bursts[-1][-1] <= 30_000_000:
                bursts[-1].append(t)
            else:
                bursts.append([t])
        for b in bursts:
            hit = next((m for m in range(b[0] // minute, b[-1] // minute + 1) if (merchant, m) in alerts), None)
            lead = None if hit is None else ((hit + 1) * minute - b[0]) / minute
            expected.append((merchant, b[0], b[-1], len(b), None if hit is None else hit * minute, lead))
    found = jobs.alert_lead_time(spark, tables_dir(folder)).withColumns(
        {name: F.unix_micros(name) for name in ("burst_start", "burst_end", "alert_minute")})
    assert expected and normalized_rows(spark_rows(found)) == normalized_rows(expected)


def test_an_alert_is_known_when_its_minute_ends(spark):
    # A made-up burst from 10:00:45 to 10:01:20 that alerts in its second minute only.
    times = [dt.datetime(2024, 5, 6, 10, 0, 45), dt.datetime(2024, 5, 6, 10, 1, 10), dt.datetime(2024, 5, 6, 10, 1, 20)]
    tx = spark.createDataFrame([(str(i), t, 1.0, "shop", "card", f"10.0.0.{i}", "declined") for i, t in enumerate(times)],
                               jobs.transactions(spark, tables_dir("odd")).schema)
    labels = spark.createDataFrame([(str(i), True) for i in range(3)], "transaction_id string, is_attack boolean")
    alerts = spark.createDataFrame([("shop", dt.date(2024, 5, 6), 10, m, m == 1) for m in (0, 1)],
                                   "merchant_id string, date date, hour long, minute long, is_alert boolean")
    row = attack_outcomes.alert_lead_time(tx, labels, alerts).first()
    assert (row["attack_transactions"], row["lead_minutes"]) == (3, 1.25)
