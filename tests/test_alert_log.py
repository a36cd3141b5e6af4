"""Alert log: append is idempotent, dedup and drift match SQL, backfill equals a run-by-run replay."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.config import METRICS
from cardwatch.operators.baseline import merchant_medians, merchant_scales
from cardwatch.operators.monitor import card_testing_monitor
from cardwatch.plans import backfill
from cardwatch.plans import alert_log_sql as S
from cardwatch.session import scratch_path

from .conftest import assert_same_rows, tables_dir
from .monitor_reference import reference


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", [
    ("alert_log_append", jobs.alert_log_append, S.ALERT_LOG_APPEND_SQL),
    ("alert_log_dedup", jobs.alert_log_dedup, S.ALERT_LOG_DEDUP_SQL),
    ("alert_drift", jobs.alert_drift, S.ALERT_DRIFT_SQL),
], ids=["append", "dedup", "drift"])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), reference(path), sql)


@pytest.fixture
def lasting(spark):
    spark.conf.set("spark.cardwatch.tables", scratch_path(spark, "tables"))
    yield
    spark.conf.unset("spark.cardwatch.tables")


def test_second_run_appends_nothing(spark, lasting):
    first = jobs.alert_log_append(spark, tables_dir("odd")).count()
    again = jobs.alert_log_append(spark, tables_dir("odd"), "2024-05-08 00:05:00").count()
    assert first > 0 and again == 0


def test_storing_again_replaces_and_ingesting_again_resumes(spark, lasting):
    path = tables_dir("odd")
    for job in (jobs.store_transactions_by_day, jobs.ingest_messages):
        first = job(spark, path).count()
        assert first > 0 and job(spark, path).count() == first


def test_runs_with_one_median_share_their_counts(spark):
    """A merchant's counts are copied once for each median, not once for each run."""
    counts = spark.createDataFrame([(None, "pct_success", run, 50.0 if run < 40 else 80.0, 1) for run in range(100)],
                                   "merchant string, metric string, since long, value double, count long")
    stretches = backfill.median_stretches(counts).orderBy("begin").select("median", "begin", "end").collect()
    assert [tuple(row) for row in stretches] == [(50.0, 0, 78), (65.0, 79, 79), (80.0, 80, 99)]


def test_baselines_of_each_run_match_its_minutes(spark):
    """Medians that move and come back, and metrics without a value, against the baseline of each run's own minutes."""
    names = [name for name, _ in METRICS]
    rows = [(merchant, since, *[None if (since + i) % 4 == 0 else float((since * since + 3 * i) % 7) for i in range(len(names))])
            for merchant in (None, "shop") for since in (0, 0, 1, 3, 4, 4, 7, 8)]
    minutes = spark.createDataFrame(rows, f"merchant_id string, since long, {', '.join(f'{n} double' for n in names)}")
    got = {(r["merchant"], r["run"]): r.asDict() for r in backfill.run_baselines(minutes).collect()}
    assert len(got) == 12
    for run in (0, 1, 3, 4, 7, 8):
        seen = minutes.where(F.col("since") <= run)
        for part in (merchant_medians(seen).drop("minutes"), merchant_scales(seen)):
            for want in part.collect():
                found = got[want["merchant_id"], run]
                assert {k: found[k] for k in want.asDict() if k != "merchant_id"} == pytest.approx(
                    {k: v for k, v in want.asDict().items() if k != "merchant_id"})
