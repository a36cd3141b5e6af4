"""Approximate variants stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from cardwatch import jobs

from .conftest import tables_dir
from .monitor_reference import reference


def _within(got, exact, loose=False):
    if exact == 0:
        return got == 0
    bound = max(2, 0.2 * exact) if loose else max(1, 0.05 * exact)
    return abs(got - exact) <= bound


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_sketched_distinct_counts(spark, folder):
    path = tables_dir(folder)
    exact = {tuple(r[:4]): r for r in reference(path).execute(
        "SELECT merchant_id, date, hour, minute, unique_amounts, unique_cards, unique_ip_addresses "
        "FROM monitor").fetchall()}
    got = jobs.approx_minute_metrics(spark, path).collect()
    assert len(got) == len(exact)
    misses = 0
    for r in got:
        e = exact[(r["merchant_id"], r["date"], r["hour"], r["minute"])]
        for col, want in zip(("unique_amounts", "unique_cards", "unique_ip_addresses"), e[4:]):
            assert _within(r[col], want, loose=True)
            misses += not _within(r[col], want)
    assert misses <= 0.02 * 3 * len(got)


def test_sketched_medians_rank_bounds(spark):
    path = tables_dir("sf0.1")
    con = reference(path)
    values = {}
    for row in con.execute("SELECT merchant_id, pct_success, transactions_per_card FROM monitor").fetchall():
        values.setdefault(row[0], []).append(row[1:])
    for r in jobs.approx_merchant_medians(spark, path).collect():
        for i, col in enumerate(("median_pct_success", "median_transactions_per_card")):
            v = sorted(x[i] for x in values[r["merchant_id"]] if x[i] is not None)
            if not v:
                assert r[col] is None
                continue
            n = len(v)
            lo, hi = max(1, math.ceil(0.49 * n)), min(n, math.ceil(0.51 * n) + 1)
            assert v[lo - 1] <= r[col] <= v[hi - 1]


def test_top_sources_bounds(spark):
    path = tables_dir("sf0.1")
    con = reference(path)
    counts = dict(con.execute("SELECT source_ip, count(*) FROM payment_txns WHERE source_ip IS NOT NULL "
                              "GROUP BY 1").fetchall())
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = jobs.approx_top_sources(spark, path).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    listed = {r["source_ip"] for r in got}
    for r in got:
        assert abs(r["attempts"] - counts[r["source_ip"]]) <= 0.0005 * n
        assert counts[r["source_ip"]] >= c20 - 0.001 * n
    assert all(ip in listed for ip, c in counts.items() if c > c20 + 0.001 * n)


def test_distinct_cards_per_source_bounds(spark):
    path = tables_dir("sf0.1")
    exact = {(r[0], r[1]): r[2:] for r in reference(path).execute(
        "SELECT source_ip, CAST(make_timestamp(epoch_us(\"timestamp\")) AS DATE), count(*), "
        "count(DISTINCT card_id) FROM payment_txns WHERE source_ip IS NOT NULL AND \"timestamp\" IS NOT NULL "
        "GROUP BY 1, 2").fetchall()}
    got = jobs.approx_distinct_cards_per_source(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        attempts, d = exact[(r["source_ip"], r["date"])]
        assert r["attempts"] == attempts and _within(r["cards"], d, loose=True)
