"""Brute-force trailing-minute features: scan every row's frame directly."""

from __future__ import annotations

import bisect
from collections import defaultdict


def brute_force_features(rows, window_us: int = 60_000_000, low_below: float = 10.0):
    """rows: dicts with transaction_id, timestamp (epoch us or None), source_ip, card_id, amount, status.

    Returns a list of (window_count, low_count, declined_count, distinct_cards) per input row.
    """
    by_source = defaultdict(list)
    for i, r in enumerate(rows):
        if r["source_ip"] is not None and r["timestamp"] is not None:
            by_source[r["source_ip"]].append(i)
    out = [(None, None, None, None)] * len(rows)
    for idx in by_source.values():
        idx.sort(key=lambda i: rows[i]["timestamp"])
        times = [rows[i]["timestamp"] for i in idx]
        for i in idx:
            t = rows[i]["timestamp"]
            lo = bisect.bisect_right(times, t - window_us)
            hi = bisect.bisect_right(times, t)
            frame = [rows[j] for j in idx[lo:hi]]
            out[i] = (len(frame),
                      sum(1 for f in frame if f["amount"] is not None and f["amount"] < low_below),
                      sum(1 for f in frame if f["status"] == "declined"),
                      len({f["card_id"] for f in frame if f["card_id"] is not None}))
    return out
