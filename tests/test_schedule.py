"""The scheduled job against the monitor computed from scratch at each run, and its repetition after stops."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from cardwatch.config import TXN_FIELDS
from cardwatch.operators.monitor import card_testing_monitor
from cardwatch.plans.schedule import ScheduledDetection, run_name, scheduled_detection
from cardwatch.session import scratch_path
from cardwatch.sources.messages import accepted_transactions, decode_messages, read_messages

FIRST = datetime(2024, 5, 6, 0, 10, tzinfo=timezone.utc)
RUNS = [FIRST, FIRST + timedelta(minutes=10), datetime(2024, 6, 1, tzinfo=timezone.utc)]
KEY = ("merchant_id", "date", "hour", "minute")


def log_from_scratch(messages) -> dict:
    """The log when every run decodes and scores all messages published by then."""
    accepted = accepted_transactions(decode_messages(messages)).cache()
    log: dict = {}
    for at in RUNS:
        seen = accepted.where(accepted["publish_time"] <= at).select(*TXN_FIELDS)
        for row in card_testing_monitor(seen).where("is_alert").collect():
            log.setdefault(tuple(row[k] for k in KEY), (row["severity_score"], tuple(row["alerted_on"]), at.replace(tzinfo=None)))
    accepted.unpersist()
    return log


def as_log(df) -> dict:
    rows = df.selectExpr("*", "date_format(to_utc_timestamp(recorded_at, current_timezone()), 'yyyy-MM-dd HH:mm:ss') at").collect()
    log = {tuple(r[k] for k in KEY): (r["severity_score"], tuple(r["alerted_on"]), datetime.fromisoformat(r["at"])) for r in rows}
    assert len(log) == len(rows)
    return log


@pytest.fixture(scope="module")
def messages(spark, odd):
    return read_messages(spark, f"{odd}/payment_messages.parquet").cache()


def test_log_equals_runs_from_scratch_and_repeating_changes_nothing(spark, messages):
    base = scratch_path(spark, "schedule")
    expected = log_from_scratch(messages)
    assert len(expected) > 0
    assert as_log(scheduled_detection(spark, messages, RUNS, base)) == expected
    job = ScheduledDetection(spark, base)
    tables = (job.transactions, job.quarantine, job.minutes, job.alert_log)
    before = [table.finished() for table in tables]
    assert as_log(scheduled_detection(spark, messages, RUNS, base)) == expected
    assert [table.finished() for table in tables] == before
    with pytest.raises(ValueError):
        job.run(messages, FIRST + timedelta(minutes=1))


def test_a_run_that_stopped_is_finished_by_the_next(spark, messages, monkeypatch):
    base = scratch_path(spark, "schedule")
    job = ScheduledDetection(spark, base)
    job.run(messages, RUNS[0])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(job, "_touched_minutes", stop)
        with pytest.raises(RuntimeError):
            job.run(messages, RUNS[1])
    assert run_name(RUNS[1]) in job.transactions.finished() and run_name(RUNS[1]) not in job.alert_log.finished()
    ScheduledDetection(spark, base).run(messages, RUNS[2])
    assert as_log(job.alert_log.read()) == log_from_scratch(messages)
