"""Per-merchant robust baselines and one-sided anomaly scores.

Every merchant has its own normal volume and mix, so each metric of a minute is
compared with that merchant's median over all its minutes, in units of the
scaled median absolute deviation (MAD).  Median and MAD resist being dragged by
the attack minutes themselves, unlike a mean and standard deviation.

Scale note: the baseline works on minute rows, not transactions.  A merchant
adds at most 1,440 minute rows a day whatever its traffic, so a per-merchant
window (one task per merchant) stays bounded even for the busiest merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_MONITOR, METRICS, MINUTE_KEY, MonitorSettings
from cardwatch.functions.columns import alerted_on, flag_column, robust_score, severity

K = list(MINUTE_KEY)


def _median(col):
    """Exact median; the mean of the two middle values for an even count."""
    return F.percentile(col, F.lit(0.5))


def with_baseline(metrics: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR,
                  by: str | list[str] = "merchant_id") -> DataFrame:
    """Add median_<m>, sd_<m>, score_<m> and flag_<m> for the five metrics.

    Two stacked whole-partition windows on the same key share one shuffle and
    one sort: the first takes the medians, the second the median of the
    absolute deviations from them.
    """
    w = Window.partitionBy(*([by] if isinstance(by, str) else by))
    with_medians = metrics.select(
        "*", *[_median(F.col(m)).over(w).alias(f"median_{m}") for m, _ in METRICS])
    with_scales = with_medians.select(
        "*", *[(_median(F.abs(F.col(m) - F.col(f"median_{m}"))).over(w)
                * F.lit(float(settings.scale_factor))).alias(f"sd_{m}") for m, _ in METRICS])
    scores = [robust_score(F.col(m), F.col(f"median_{m}"), F.col(f"sd_{m}"), d).alias(f"score_{m}")
              for m, d in METRICS]
    scored = with_scales.select("*", *scores)
    return scored.select("*", *[flag_column(F.col(f"score_{m}"), settings.z).alias(f"flag_{m}")
                                for m, _ in METRICS])


def verdict_columns(settings: MonitorSettings = DEFAULT_MONITOR):
    """severity_score, is_alert and alerted_on from the flag_<m> columns."""
    flags = [F.col(f"flag_{m}") for m, _ in METRICS]
    sev = severity(flags)
    return [
        sev.alias("severity_score"),
        ((F.col("total_transactions") >= F.lit(int(settings.min_volume))) & (sev >= 1)).alias("is_alert"),
        alerted_on([m for m, _ in METRICS], flags).alias("alerted_on"),
    ]


def merchant_medians(metrics: DataFrame) -> DataFrame:
    """Each merchant's exact median of the five metrics over all its minutes."""
    return (metrics.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("minutes"),
                 *[_median(F.col(m)).alias(f"median_{m}") for m, _ in METRICS]))


def merchant_scales(metrics: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """Each merchant's robust spread: scale_factor times the MAD of each metric."""
    w = Window.partitionBy("merchant_id")
    devs = metrics.select(
        "merchant_id",
        *[F.abs(F.col(m) - _median(F.col(m)).over(w)).alias(f"dev_{m}") for m, _ in METRICS])
    return (devs.groupBy("merchant_id")
            .agg(*[(_median(F.col(f"dev_{m}")) * F.lit(float(settings.scale_factor))).alias(f"sd_{m}")
                   for m, _ in METRICS]))


def anomaly_flags(metrics: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """Per merchant-minute: the five one-sided robust scores and their flags."""
    scored = with_baseline(metrics, settings)
    return scored.select(*K, *[f"score_{m}" for m, _ in METRICS], *[f"flag_{m}" for m, _ in METRICS])
