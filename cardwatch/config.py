"""Settings shared by the detection jobs.

The monitor's constants come from its original definition: a transaction below
10 dollars is "low value", the median absolute deviation is scaled by 1.4826 so
it estimates a normal standard deviation, a metric flags when it lies more than
3 of those deviations on the suspicious side of the median, and a minute needs
at least 10 transactions to raise an alert.
"""

from __future__ import annotations

from dataclasses import dataclass

# The five monitored metrics in their fixed order, with the direction that is
# suspicious: a low success rate, or a high value of each of the other four.
METRICS: tuple[tuple[str, str], ...] = (
    ("pct_success", "low"),
    ("pct_low_value", "high"),
    ("transactions_per_amount", "high"),
    ("transactions_per_card", "high"),
    ("transactions_per_ip_address", "high"),
)
METRIC_NAMES: tuple[str, ...] = tuple(name for name, _ in METRICS)

# Grain of the monitor: one row per merchant and UTC calendar minute.
MINUTE_KEY: tuple[str, ...] = ("merchant_id", "date", "hour", "minute")

# The seven fields of a transaction message, in message order.
TXN_FIELDS: tuple[str, ...] = (
    "transaction_id",
    "timestamp",
    "amount",
    "merchant_id",
    "card_id",
    "source_ip",
    "status",
)


@dataclass(frozen=True)
class MonitorSettings:
    """Thresholds of the merchant-minute monitor."""

    z: float = 3.0
    min_volume: int = 10
    low_below: float = 10.0
    scale_factor: float = 1.4826


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds of the rolling per-source rules.

    The frame of a transaction at time t is every transaction from the same
    source in (t - window_seconds, t], across merchants.  bucket_seconds is a
    physical setting: rows are split into time buckets of that width so that
    one very busy source is processed by many tasks instead of one.
    """

    window_seconds: int = 60
    velocity_min: int = 10
    low_below: float = 10.0
    low_min: int = 5
    low_share: float = 0.8
    declines_min: int = 5
    decline_rate: float = 0.5
    distinct_cards_min: int = 8
    bucket_seconds: int = 120

    def __post_init__(self) -> None:
        if self.bucket_seconds < self.window_seconds:
            raise ValueError("bucket_seconds must be at least window_seconds")


DEFAULT_MONITOR = MonitorSettings()
DEFAULT_RULES = RuleSettings()
