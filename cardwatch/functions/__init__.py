"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cardwatch.functions.columns import (
    alerted_on,
    flag_column,
    minute_parts,
    minute_start,
    pct,
    ratio,
    robust_score,
    severity,
    trimmed,
    unix_micros,
)

__all__ = [
    "alerted_on",
    "flag_column",
    "minute_parts",
    "minute_start",
    "pct",
    "ratio",
    "robust_score",
    "severity",
    "trimmed",
    "unix_micros",
]
