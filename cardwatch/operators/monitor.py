"""The card-testing monitor: scored merchant-minutes with severity, alert and reasons.

For each merchant and UTC minute with traffic it reports volume and the five
metrics, compares each metric with the merchant's own baseline, and counts the
metrics that are more than z robust standard deviations on the suspicious side.
A minute alerts when it has enough volume and at least one metric flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_MONITOR, METRICS, MINUTE_KEY, MonitorSettings
from cardwatch.functions.columns import (
    MICROS_PER_MINUTE,
    alerted_on,
    flag_column,
    minute_start,
    robust_score,
    severity,
    unix_micros,
)
from cardwatch.operators.baseline import verdict_columns, with_baseline
from cardwatch.operators.metrics import MINUTE_METRIC_COLUMNS, minute_metrics

K = list(MINUTE_KEY)

MONITOR_COLUMNS: tuple[str, ...] = MINUTE_METRIC_COLUMNS + ("severity_score", "is_alert", "alerted_on")


def score_minutes(metrics: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """Score minute metrics against each merchant's whole history (21 columns)."""
    scored = with_baseline(metrics, settings)
    return scored.select(*MINUTE_METRIC_COLUMNS, *verdict_columns(settings))


def card_testing_monitor(tx: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """The monitor over a transaction DataFrame, with the given thresholds.

    The baseline is the merchant's whole history, including later minutes, so new
    data can create or remove earlier alerts.  Never filter the input by time to
    get a smaller report: filter the output instead (see monitor_for_days).
    """
    return score_minutes(minute_metrics(tx, settings), settings)


def monitor_with_settings(tx: DataFrame, z: float = 3.0, min_volume: int = 10,
                          low_below: float = 10.0, scale_factor: float = 1.4826) -> DataFrame:
    """The monitor with its four thresholds as parameters."""
    return card_testing_monitor(tx, MonitorSettings(z=z, min_volume=min_volume,
                                                    low_below=low_below, scale_factor=scale_factor))


def hour_of_day_baseline_monitor(tx: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """The monitor with each merchant's baseline taken per UTC hour of day.

    A merchant whose normal traffic peaks at lunch would otherwise alert every
    day at noon; here a minute in hour h is compared only with the merchant's
    minutes in hour h on any day.  The baseline window is keyed by (merchant,
    hour), which also spreads a busy merchant over up to 24 tasks.
    """
    scored = with_baseline(minute_metrics(tx, settings), settings, by=["merchant_id", "hour"])
    return scored.select(*MINUTE_METRIC_COLUMNS, *verdict_columns(settings))


def _sorted_median(s: Column) -> Column:
    """Interpolated median of an ascending array of doubles; NULL for an empty one."""
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / F.lit(2.0))


def trailing_baseline_monitor(tx: DataFrame, window_minutes: int = 60,
                              settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """Monitor variant whose baseline ages out.

    A minute starting at s is scored against the same merchant's minutes that
    start in (s - window_minutes, s], itself included and later minutes not, so
    a result never changes when later minutes arrive.  The sliding frame holds
    at most window_minutes values, which are gathered into an array; median and
    MAD are then computed with array functions, because the MAD of each minute
    is taken around that minute's own median.

    Each frame is sorted once, its median becomes a column of its own, and the
    deviations take that median through zip_with rather than inside a lambda, so
    the work per minute stays O(w log w) instead of re-sorting per element.
    """
    metrics = minute_metrics(tx, settings)
    start = unix_micros(minute_start())
    w = (Window.partitionBy("merchant_id", F.col("date").isNull()).orderBy(start)
         .rangeBetween(-(window_minutes * MICROS_PER_MINUTE) + 1, 0))
    framed = metrics.select(
        "*", *[F.sort_array(F.collect_list(F.col(m)).over(w)).alias(f"_vals_{m}") for m, _ in METRICS])
    centred = framed.select(
        "*", *[_sorted_median(F.col(f"_vals_{m}")).alias(f"_med_{m}") for m, _ in METRICS])
    spread = centred.select("*", *[
        F.sort_array(F.zip_with(F.col(f"_vals_{m}"),
                                F.array_repeat(F.col(f"_med_{m}"), F.size(F.col(f"_vals_{m}"))),
                                lambda v, c: F.abs(v - c))).alias(f"_dev_{m}")
        for m, _ in METRICS])
    cols = []
    for m, direction in METRICS:
        sd = _sorted_median(F.col(f"_dev_{m}")) * F.lit(float(settings.scale_factor))
        score = robust_score(F.col(m), F.col(f"_med_{m}"), sd, direction)
        cols.append(F.when(F.col("date").isNotNull(), flag_column(score, settings.z))
                    .otherwise(F.lit(False)).alias(f"flag_{m}"))
    flagged = spread.select(*MINUTE_METRIC_COLUMNS, *cols)
    return flagged.select(*MINUTE_METRIC_COLUMNS, *verdict_columns(settings))


__all__ = [
    "MONITOR_COLUMNS",
    "alerted_on",
    "card_testing_monitor",
    "hour_of_day_baseline_monitor",
    "monitor_with_settings",
    "score_minutes",
    "severity",
    "trailing_baseline_monitor",
]
