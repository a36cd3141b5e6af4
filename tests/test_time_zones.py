"""Results do not depend on the session's time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs

from .conftest import spark_rows

JOBS = [jobs.source_hourly_fanout, jobs.card_merchant_spread, jobs.alert_messages, jobs.monitor_as_of, jobs.validate_transactions,
        jobs.minute_metrics]


def rows_in_zone(spark, job, folder: str, zone: str) -> list:
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = job(spark, folder)
        times = {name: F.unix_micros(name) for name, kind in found.dtypes if kind == "timestamp"}
        usd = {name: F.round(name, 6) for name, kind in found.dtypes if kind == "double"}
        return sorted(spark_rows(found.withColumns(times | usd)), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_in_a_half_hour_zone(spark, odd, job):
    in_utc = rows_in_zone(spark, job, odd, "UTC")
    assert in_utc and rows_in_zone(spark, job, odd, "Asia/Kolkata") == in_utc
