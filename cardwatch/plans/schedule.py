"""The scheduled detection job: from the message topic to the alert log, each run building on the tables of earlier ones.

A run takes the messages published since the run before, stores the valid ones and quarantines the others.  It recomputes the
metrics of the merchant-minutes that got new rows, from the stored rows of just these days.  Then it scores all stored
minutes, because any new minute can move a merchant's baseline, and logs the alerts that the log does not have yet.

Each of the four tables records its own finished runs.  A run that stopped is repeated from the first table that lacks it, and
repeating a finished run changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.config import DEFAULT_MONITOR, MINUTE_KEY, TXN_FIELDS, MonitorSettings
from cardwatch.operators.metrics import MINUTE_METRIC_COLUMNS, minute_buckets, minute_metrics
from cardwatch.operators.monitor import score_minutes
from cardwatch.plans.alert_log import LOG_COLUMNS, LOG_SCHEMA, new_alerts
from cardwatch.sources.messages import accepted_transactions, decode_messages, rejected_messages
from cardwatch.sources.runs import RunTable
from cardwatch.sources.transactions import TXN_SCHEMA
from cardwatch.streaming.ingest import INGESTED_SCHEMA, STORED_QUARANTINE_SCHEMA

K = list(MINUTE_KEY)
RUN_NAME = "%Y%m%dT%H%M%S.%fZ"


def run_name(at: datetime) -> str:
    """Names sort like the times they stand for."""
    if at.tzinfo is None:
        raise ValueError(f"run time {at} has no time zone")
    return at.astimezone(timezone.utc).strftime(RUN_NAME)


def run_time(name: str) -> datetime:
    return datetime.strptime(name, RUN_NAME).replace(tzinfo=timezone.utc)


def _moment(at: datetime):
    """A timestamp that does not depend on the session's time zone."""
    return F.timestamp_micros(F.lit(round(at.timestamp() * 1_000_000)))


class ScheduledDetection:
    """The tables of the job below base_dir: transactions, quarantine, minutes and alert_log."""

    def __init__(self, spark: SparkSession, base_dir: str, settings: MonitorSettings = DEFAULT_MONITOR):
        self.spark, self.settings = spark, settings
        base = base_dir.rstrip("/")
        without_batch = [f for f in INGESTED_SCHEMA if f.name != "batch_id"]
        self.transactions = RunTable(spark, f"{base}/transactions", T.StructType(without_batch), ("date",))
        self.quarantine = RunTable(spark, f"{base}/quarantine", T.StructType([f for f in STORED_QUARANTINE_SCHEMA if f.name != "batch_id"]))
        empty = minute_metrics(spark.createDataFrame([], TXN_SCHEMA), settings)
        self.minutes = RunTable(spark, f"{base}/minutes", empty.schema)
        self.alert_log = RunTable(spark, f"{base}/alert_log", LOG_SCHEMA)

    def run(self, messages: DataFrame, at: datetime) -> DataFrame:
        """Makes the run of this time unless it has finished; returns the alerts that it logged."""
        name, done = run_name(at), self.alert_log.finished()
        if name in done:
            return self.alert_log.of(name).select(*LOG_COLUMNS)
        # The quarantine is written first, so it knows every run that has begun.
        begun = [run for run in self.quarantine.finished() if run not in done and run != name]
        for run in begun:
            if run < name:
                self.run(messages, run_time(run))
        done = self.alert_log.finished()
        later = max([*done, *begun], default="")
        if later > name:
            raise ValueError(f"run {name} comes before run {later}, which has taken its messages")
        published = F.col("publish_time") <= _moment(at)
        if done:
            published &= F.col("publish_time") > _moment(run_time(max(done)))
        decoded = decode_messages(messages.where(published), keep=("data", "attributes"))
        self.quarantine.add(name, rejected_messages(decoded))
        added = self.transactions.add(name, accepted_transactions(decoded))
        self.minutes.add(name, self._touched_minutes(added))
        return self.alert_log.add(name, new_alerts(self.monitor(), self.alert_log.read(), _moment(at))).select(*LOG_COLUMNS)

    def _touched_minutes(self, added: DataFrame) -> DataFrame:
        """Metrics of the minutes in which rows were added, from all stored rows of these minutes."""
        # One value for each UTC day in the new rows; the filter keeps other days' files from being read.
        days = [row[0] for row in added.select("date").distinct().collect()]
        near = F.col("date").isin([day for day in days if day is not None])
        stored = self.transactions.read().where(near | F.col("date").isNull() if None in days else near)
        rows = minute_buckets(stored.select(*TXN_FIELDS))
        touched = minute_buckets(added.select(*TXN_FIELDS)).select(*[F.col(k).alias(f"touched_{k}") for k in K]).distinct()
        same = [rows[k].eqNullSafe(touched[f"touched_{k}"]) for k in K]
        return minute_metrics(rows.join(touched, same, "left_semi").select(*TXN_FIELDS), self.settings)

    def monitor(self) -> DataFrame:
        """All stored minutes, each as its last run left it, scored against their merchants' whole history."""
        newest = self.minutes.read().groupBy(*K).agg(F.max_by(F.struct(*[c for c in MINUTE_METRIC_COLUMNS if c not in K]), "run").alias("newest"))
        return score_minutes(newest.select(*K, "newest.*").select(*MINUTE_METRIC_COLUMNS), self.settings)


def scheduled_detection(spark: SparkSession, messages: DataFrame, run_times: list[datetime], base_dir: str) -> DataFrame:
    """The alert log after the runs of these times, in order; those that have finished before are not repeated."""
    job = ScheduledDetection(spark, base_dir)
    for at in sorted(run_times):
        job.run(messages, at)
    return job.alert_log.read().select(*LOG_COLUMNS)
