"""Column expressions used across the jobs.

They are plain compositions of pyspark.sql.functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def unix_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch; NULL for a NULL timestamp."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def minute_parts(ts: Column | str) -> tuple[Column, Column, Column]:
    """UTC calendar date, hour (0-23) and minute (0-59) of a timestamp.

    Computed from epoch microseconds, so the result does not depend on the
    session time zone; the hour and minute are 64-bit integers.
    """
    micros = unix_micros(ts)
    date = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
    hour = F.pmod(F.floor(micros / MICROS_PER_HOUR), F.lit(24)).cast("long")
    minute = F.pmod(F.floor(micros / MICROS_PER_MINUTE), F.lit(60)).cast("long")
    return date, hour, minute


def minute_start(date: Column | str = "date", hour: Column | str = "hour",
                 minute: Column | str = "minute") -> Column:
    """Start of a UTC minute given as date, hour and minute."""
    d = F.col(date) if isinstance(date, str) else date
    h = F.col(hour) if isinstance(hour, str) else hour
    m = F.col(minute) if isinstance(minute, str) else minute
    micros = (F.unix_date(d).cast("long") * MICROS_PER_DAY + h * MICROS_PER_HOUR
              + m * MICROS_PER_MINUTE)
    return F.timestamp_micros(micros)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_time(at: Column | datetime | str) -> Column:
    """A moment given as a parameter: without an offset it is UTC, whatever the session time zone.  Columns stay as they are."""
    if isinstance(at, Column):
        return at
    moment = datetime.fromisoformat(at) if isinstance(at, str) else at
    moment = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((moment - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(part: Column, whole: Column) -> Column:
    """Share as a percentage rounded to 2 places, halves away from zero."""
    return F.round(ratio(part, whole) * F.lit(100.0), 2)


def robust_score(value: Column, median: Column, scale: Column, direction: str) -> Column:
    """Signed distance from the median in robust standard deviations.

    Positive means suspicious.  NULL when any input is NULL or the scale is 0.
    """
    diff = (median - value) if direction == "low" else (value - median)
    return F.try_divide(diff, scale)


def flag_column(score: Column, z: float) -> Column:
    """True only when the score is strictly above z; NULL scores never flag."""
    return F.coalesce(score > F.lit(float(z)), F.lit(False))


def severity(flags: Sequence[Column]) -> Column:
    """Number of true flags, as a 64-bit integer."""
    total = F.lit(0).cast("long")
    for flag in flags:
        total = total + flag.cast("long")
    return total


def alerted_on(names: Sequence[str], flags: Sequence[Column]) -> Column:
    """Names of the true flags, in the given order; empty when none."""
    return F.array_compact(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in zip(names, flags)])
    ).cast("array<string>")


def trimmed(col: Column) -> Column:
    """Text with leading and trailing spaces and tabs removed."""
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")
