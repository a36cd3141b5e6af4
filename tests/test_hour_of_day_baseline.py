"""The hour-of-day baseline equals the whole-history monitor run on one hour of traffic at a time."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators.metrics import minute_buckets
from cardwatch.operators.monitor import card_testing_monitor, hour_of_day_baseline_monitor

from .conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_baseline_equals_monitor_per_hour(spark, folder):
    path = tables_dir(folder)
    bucketed = minute_buckets(jobs.transactions(spark, path))
    got = hour_of_day_baseline_monitor(bucketed).where(F.col("hour").isNotNull())
    hours = [r["hour"] for r in bucketed.where(F.col("hour").isNotNull()).select("hour").distinct().collect()]
    per_hour = [card_testing_monitor(bucketed.where(F.col("hour") == h)) for h in hours]
    expected = reduce(lambda a, b: a.unionByName(b), per_hour)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_hourly_baseline_job_keeps_every_minute(spark):
    path = tables_dir("sf0.001")
    assert (jobs.hour_of_day_baseline_monitor(spark, path).count()
            == jobs.card_testing_monitor(spark, path).count())
