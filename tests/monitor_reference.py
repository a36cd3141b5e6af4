"""The monitor worked out in plain Python from its definition, one merchant-minute at a time, as DuckDB tables for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache
from statistics import median

import duckdb
import pyarrow as pa

from .conftest import duck_for

# Each metric with the direction that is suspicious.
METRICS = {"pct_success": -1, "pct_low_value": 1, "transactions_per_amount": 1, "transactions_per_card": 1,
           "transactions_per_ip_address": 1}
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
COUNTS = ("total_transactions", "total_approved_transactions", "total_declined_transactions", "total_low_value_transactions",
          "unique_amounts", "unique_cards", "unique_ip_addresses", "retried_cards", "severity_score", "hour", "minute")
COLUMNS = ("merchant_id", "date", "hour", "minute", "total_transactions", "total_approved_transactions",
           "total_declined_transactions", "pct_success", "avg_amount_usd", "total_low_value_transactions", "pct_low_value",
           "unique_amounts", "transactions_per_amount", "unique_cards", "transactions_per_card", "unique_ip_addresses",
           "transactions_per_ip_address", "retried_cards", "severity_score", "is_alert", "alerted_on")


def percent(part: int, whole: int) -> float:
    return float(Decimal(repr(part / whole * 100)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def minute_row(merchant: str | None, at: int | None, rows: list[dict], low_below: float) -> dict:
    n = len(rows)
    status = Counter(r["status"] for r in rows)
    cards = Counter(r["card_id"] for r in rows if r["card_id"] is not None)
    amounts = [r["amount"] for r in rows if r["amount"] is not None]
    low = sum(a < low_below for a in amounts)
    row = {"merchant_id": merchant, "at": at, "date": None, "hour": None, "minute": None, "total_transactions": n,
           "total_approved_transactions": status["approved"], "total_declined_transactions": status["declined"],
           "pct_success": percent(status["approved"], n), "avg_amount_usd": sum(amounts) / len(amounts) if amounts else None,
           "total_low_value_transactions": low, "pct_low_value": percent(low, n),
           "retried_cards": 0 if merchant is None or at is None else sum(c for c in cards.values() if c > 1)}
    if at is not None:
        time = EPOCH + dt.timedelta(minutes=at)
        row |= {"date": time.date(), "hour": time.hour, "minute": time.minute}
    distinct = {"amount": ("amounts", set(amounts)), "card": ("cards", set(cards)),
                "ip_address": ("ip_addresses", {r["source_ip"] for r in rows} - {None})}
    for name, (plural, values) in distinct.items():
        row |= {f"unique_{plural}": len(values), f"transactions_per_{name}": n / len(values) if values else None}
    return row


def baseline(history: list[dict]) -> dict:
    """Median and scale of each metric over some minutes of a merchant."""
    found = {}
    for name in METRICS:
        values = [r[name] for r in history if r[name] is not None]
        middle = median(values) if values else None
        found[name] = (middle, 1.4826 * median(abs(v - middle) for v in values) if values else None)
    return found


def judged(row: dict, usual: dict, z: float, least: int) -> dict:
    scores = {name: sign * (row[name] - usual[name][0]) / usual[name][1] if row[name] is not None and usual[name][1] else None
              for name, sign in METRICS.items()}
    reasons = [name for name, score in scores.items() if score is not None and score > z]
    return row | {f"score_{m}": s for m, s in scores.items()} | {f"flag_{m}": m in reasons for m in METRICS} | {
        "severity_score": len(reasons), "alerted_on": reasons, "is_alert": row["total_transactions"] >= least and bool(reasons)}


def monitor_rows(transactions: list[dict], low_below: float = 10, z: float = 3, least: int = 10,
                 trailing: int | None = None) -> tuple[list[dict], dict]:
    """All merchant-minutes, and each merchant's baseline; trailing takes it from that many minutes up to each one."""
    minutes, merchants = defaultdict(list), defaultdict(list)
    for r in transactions:
        at = None if r["timestamp"] is None else (r["timestamp"] - EPOCH) // dt.timedelta(minutes=1)
        minutes[r["merchant_id"], at].append(r)
    for (merchant, at), rows in minutes.items():
        merchants[merchant].append(minute_row(merchant, at, rows, low_below))
    usual = {merchant: baseline(rows) for merchant, rows in merchants.items()}
    if trailing is None:
        return [judged(r, usual[m], z, least) for m, rows in merchants.items() for r in rows], usual
    nothing = dict.fromkeys(METRICS, (None, None))
    return [judged(r, nothing if r["at"] is None else baseline(
        [h for h in rows if h["at"] is not None and r["at"] - trailing < h["at"] <= r["at"]]), z, least)
        for rows in merchants.values() for r in rows], usual


def as_table(rows: list[dict], columns: list[str]) -> pa.Table:
    kinds = {"merchant_id": pa.string(), "date": pa.date32(), "is_alert": pa.bool_(), "alerted_on": pa.list_(pa.string()),
             "minutes": pa.int64()} | dict.fromkeys(COUNTS, pa.int64())
    schema = pa.schema([(c, kinds.get(c, pa.bool_() if c.startswith("flag_") else pa.float64())) for c in columns])
    return pa.Table.from_pylist([{c: r[c] for c in columns} for r in rows], schema=schema)


def add_monitor(con: duckdb.DuckDBPyConnection) -> duckdb.DuckDBPyConnection:
    """Tables monitor, monitor_with_settings, trailing_monitor, anomaly_flags, merchant_medians and merchant_scales."""
    transactions = con.sql("SELECT * FROM payment_txns").to_arrow_table().to_pylist()
    rows, usual = monitor_rows(transactions)
    sizes = Counter(r["merchant_id"] for r in rows)
    tables = {
        "monitor": as_table(rows, COLUMNS),
        "monitor_with_settings": as_table(monitor_rows(transactions, 5, 2.5, 5)[0], COLUMNS),
        "trailing_monitor": as_table(monitor_rows(transactions, trailing=60)[0], COLUMNS),
        "anomaly_flags": as_table(rows, ["merchant_id", "date", "hour", "minute", *(f"score_{m}" for m in METRICS),
                                         *(f"flag_{m}" for m in METRICS)]),
        "merchant_medians": as_table([{"merchant_id": m, "minutes": sizes[m]} | {f"median_{k}": v[0] for k, v in u.items()}
                                      for m, u in usual.items()],
                                     ["merchant_id", "minutes", *(f"median_{m}" for m in METRICS)]),
        "merchant_scales": as_table([{"merchant_id": m} | {f"sd_{k}": v[1] for k, v in u.items()} for m, u in usual.items()],
                                    ["merchant_id", *(f"sd_{m}" for m in METRICS)]),
    }
    for name, table in tables.items():
        con.register(f"{name}_rows", table)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return con


@lru_cache
def reference(path: str) -> duckdb.DuckDBPyConnection:
    """The tables in a folder and the monitor's own."""
    return add_monitor(duck_for(path))
