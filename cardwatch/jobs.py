"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet dataset per table (payment_txns.parquet,
payment_messages.parquet, attack_labels.parquet, alert_events.parquet).  Each
job reads what it needs, builds a lazy plan from the operators and returns the
result DataFrame; jobs that maintain tables or run streams return what they
stored, read back.  With the setting spark.cardwatch.tables they go on from
what earlier runs stored there; without it each run starts with empty tables.
Parameters default to the settings the jobs are deployed with.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from cardwatch.functions.columns import unix_micros
from cardwatch.operators import approx, baseline, metrics, model, monitor, rules, sessions
from cardwatch.plans import (
    accuracy,
    alert_log,
    attack_outcomes,
    audit,
    backfill,
    blocking,
    burst_sessions,
    dashboard,
    feed,
    refresh,
    schedule,
    summaries,
)
from cardwatch.plans.model_registry import ModelRegistry, SavedModel, promote_better
from cardwatch.session import lasting_path, scratch_path
from cardwatch.sources import messages as msgsrc
from cardwatch.sources import transactions as txsrc
from cardwatch.sources.tables import write_version
from cardwatch.sources.transactions import read_labels, read_transactions
from cardwatch.streaming import ingest
from cardwatch.streaming import monitor as stream_monitor_mod
from cardwatch.streaming.verdicts import StreamingVerdicts


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(tables_dir, "payment_txns"))


# --- monitor stages -------------------------------------------------------

def minute_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction tagged with its UTC date, hour and minute."""
    return metrics.minute_buckets(transactions(spark, tables_dir))


def retried_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards used more than once within one merchant-minute."""
    return metrics.retried_cards(transactions(spark, tables_dir))


def retry_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction, marked when its card repeats within the merchant-minute."""
    return metrics.retry_marks(transactions(spark, tables_dir))


def minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, status counts, low-value share and repetition ratios per merchant-minute."""
    return metrics.minute_metrics(transactions(spark, tables_dir))


def merchant_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's median of the five monitored metrics."""
    return baseline.merchant_medians(metrics.minute_metrics(transactions(spark, tables_dir)))


def merchant_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's robust spread (1.4826 x MAD) of the five metrics."""
    return baseline.merchant_scales(metrics.minute_metrics(transactions(spark, tables_dir)))


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant-minute robust scores and three-deviation flags."""
    return baseline.anomaly_flags(metrics.minute_metrics(transactions(spark, tables_dir)))


def card_testing_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor: every merchant-minute scored, with severity, alert and reasons."""
    return monitor.card_testing_monitor(transactions(spark, tables_dir))


# --- dashboard and reports -------------------------------------------------

def _monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.card_testing_monitor(transactions(spark, tables_dir))


def monitor_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the monitor as analytics.vw_card_testing_monitor and read it back."""
    return dashboard.monitor_view(spark, table_path(tables_dir, "payment_txns"))


def monitor_alerts_only(spark: SparkSession, tables_dir: str, enabled: bool = True) -> DataFrame:
    """Dashboard alert switch: only alerting minutes when enabled."""
    return dashboard.only_alerts(_monitor(spark, tables_dir), enabled).select(*dashboard.DASHBOARD_COLUMNS)


def monitor_min_severity(spark: SparkSession, tables_dir: str, minimum: int = 2,
                         alerts_only: bool = False) -> DataFrame:
    """Dashboard severity filter."""
    return (dashboard.min_severity(_monitor(spark, tables_dir), minimum, alerts_only)
            .select(*dashboard.DASHBOARD_COLUMNS))


def monitor_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All monitor rows ranked newest minute first."""
    return dashboard.monitor_newest_first(_monitor(spark, tables_dir))


def dashboard_table(spark: SparkSession, tables_dir: str, alerts_only: bool = True,
                    minimum: int = 1) -> DataFrame:
    """Alerts of at least a severity, newest first."""
    return dashboard.dashboard_table(_monitor(spark, tables_dir), alerts_only, minimum)


def volume_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute volume, alerting merchants and spike marks for the volume chart."""
    return dashboard.volume_timeline(_monitor(spark, tables_dir))


def flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions behind every alert."""
    tx = transactions(spark, tables_dir)
    return dashboard.flagged_transactions(tx, monitor.card_testing_monitor(tx))


def monitor_for_days(spark: SparkSession, tables_dir: str, first_day: str = "2024-05-06",
                     last_day: str = "2024-05-06") -> DataFrame:
    """Monitor rows of a day range, scored against the whole history."""
    return dashboard.monitor_for_days(_monitor(spark, tables_dir), first_day, last_day)


def monitor_with_settings(spark: SparkSession, tables_dir: str, z: float = 2.5, min_volume: int = 5,
                          low_below: float = 5.0, scale_factor: float = 1.4826) -> DataFrame:
    """The monitor with tuned thresholds."""
    return monitor.monitor_with_settings(transactions(spark, tables_dir), z, min_volume,
                                         low_below, scale_factor)


def hour_of_day_baseline_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor with a baseline per merchant and UTC hour of day."""
    return monitor.hour_of_day_baseline_monitor(transactions(spark, tables_dir))


def trailing_baseline_monitor(spark: SparkSession, tables_dir: str, window_minutes: int = 60) -> DataFrame:
    """The monitor with a baseline of the trailing window_minutes only."""
    return monitor.trailing_baseline_monitor(transactions(spark, tables_dir), window_minutes)


def merchant_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: traffic, alerting minutes, worst severity, first and last alert."""
    return summaries.merchant_alert_summary(_monitor(spark, tables_dir))


def alert_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how often each metric caused an alert."""
    return summaries.alert_reason_counts(_monitor(spark, tables_dir))


def merchant_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health per merchant."""
    tx = transactions(spark, tables_dir)
    return summaries.merchant_daily_summary(tx, monitor.card_testing_monitor(tx))


def top_declining_sources(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The source IPs with the most declined low-value attempts."""
    return summaries.top_declining_sources(transactions(spark, tables_dir), k)


def source_hourly_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source IP and hour: attempts, cards, merchants, declines, low values."""
    return summaries.source_hourly_fanout(transactions(spark, tables_dir))


def card_merchant_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and UTC hour, cards tried at two or more merchants."""
    return summaries.card_merchant_spread(transactions(spark, tables_dir))


def source_card_burst_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Per source IP, sessions of attempts with their cards and share of declines, to rank whole attack campaigns."""
    return burst_sessions.source_card_burst_sessions(transactions(spark, tables_dir), gap_seconds)


def source_merchant_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source IP and day, sources that reach two or more merchants."""
    return summaries.source_merchant_spread(transactions(spark, tables_dir))


# --- transaction table hygiene -------------------------------------------------

def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table with its declared seven-column schema."""
    return transactions(spark, tables_dir)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with stored copies collapsed."""
    return txsrc.dedup_transactions(transactions(spark, tables_dir))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids stored more than once."""
    return txsrc.duplicate_transactions(transactions(spark, tables_dir))


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report of the staging table."""
    return txsrc.validate_transactions(transactions(spark, tables_dir))


def store_transactions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staging rows as a day-partitioned, clustered table and read it back."""
    target = lasting_path(spark, "transactions_by_day")
    version = txsrc.store_transactions_by_day(transactions(spark, tables_dir), target)
    return txsrc.read_stored_transactions(spark, version)


# --- messages and ingest ---------------------------------------------------------

def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msgsrc.read_messages(spark, table_path(tables_dir, "payment_messages"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered message with typed fields, label and rejection reason."""
    return msgsrc.decode_messages(messages(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages, written to a quarantine table and read back."""
    target = lasting_path(spark, "quarantine")
    version = write_version(msgsrc.quarantine_messages(messages(spark, tables_dir)), target)
    return spark.read.schema(msgsrc.QUARANTINE_SCHEMA).parquet(version)


def ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest job: validated rows by UTC day, rejects quarantined, checkpointed."""
    return ingest.ingest(spark, table_path(tables_dir, "payment_messages"),
                         lasting_path(spark, "ingest"))


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic appended continuously to the day-partitioned table (run until caught up)."""
    return ingest.ingest(spark, table_path(tables_dir, "payment_messages"),
                         lasting_path(spark, "stream_ingest"), max_files_per_trigger=1)


def stream_ingest_dedup(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Streaming ingest that drops repeated deliveries of a transaction within a delay."""
    return ingest.ingest(spark, table_path(tables_dir, "payment_messages"),
                         lasting_path(spark, "stream_ingest_dedup"), dedup_seconds=delay_seconds)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions turned back into topic messages, written to a message sink."""
    labels = read_labels(spark, table_path(tables_dir, "attack_labels"))
    encoded = msgsrc.encode_messages(transactions(spark, tables_dir), labels)
    version = write_version(encoded, scratch_path(spark, "encoded_messages"))
    return spark.read.parquet(version).select("transaction_id", "value", "attributes")


def message_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions delivered more than once on the topic."""
    return msgsrc.message_retries(msgsrc.decode_messages(messages(spark, tables_dir)))


def publish_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily late and early message counts."""
    return msgsrc.publish_delays(msgsrc.decode_messages(messages(spark, tables_dir)))


def publish_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delay percentiles, to choose the streaming watermark."""
    return msgsrc.publish_delay_quantiles(msgsrc.decode_messages(messages(spark, tables_dir)))


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest(spark, table_path(tables_dir, "payment_messages"),
                         lasting_path(spark, "ingest"), with_publish_time=True)


def monitor_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2024-05-06 00:10:00") -> DataFrame:
    """The monitor as it stood at as_of (UTC), from the messages published by then."""
    return audit.monitor_as_of(_ingested(spark, tables_dir), as_of)


def alert_restatements(spark: SparkSession, tables_dir: str,
                       as_of: str = "2024-05-06 00:10:00") -> DataFrame:
    """Merchant-minutes whose alert or severity changed since as_of (UTC)."""
    return audit.alert_restatements(_ingested(spark, tables_dir), as_of)


# --- per-transaction rules ---------------------------------------------------------

def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_labels(spark, table_path(tables_dir, "attack_labels"))


def rule_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose source made 10 or more attempts in the trailing minute."""
    return rules.rule_velocity(transactions(spark, tables_dir))


def rule_low_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose source made mostly low-value attempts in the trailing minute."""
    return rules.rule_low_value(transactions(spark, tables_dir))


def rule_declines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose source had mostly declines in the trailing minute."""
    return rules.rule_declines(transactions(spark, tables_dir))


def rule_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose source tried 8 or more cards in the trailing minute."""
    return rules.rule_distinct_cards(transactions(spark, tables_dir))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-only fraud verdict and reasons per transaction."""
    return rules.rule_verdicts(transactions(spark, tables_dir))


def event_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model feature rows per transaction with the producer's label."""
    return rules.event_features(transactions(spark, tables_dir), labels(spark, tables_dir))


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_verdicts_full(transactions(spark, tables_dir))


def attack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged transactions merged into attack windows per merchant and source."""
    verdicts = _flagged(spark, tables_dir)
    return sessions.attack_windows(verdicts.where(F.col("is_fraud") & F.col("merchant_id").isNotNull()))


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert feed, published to a message sink and read back.

    Events and windows both come from the flagged rows.  These are stored first, so that the rules, which shuffle every
    transaction, run once.
    """
    flagged = _flagged(spark, tables_dir).where(F.col("is_fraud")).select(*feed.EVENT_FIELDS, "is_fraud")
    verdicts = spark.read.schema(flagged.schema).parquet(write_version(flagged, scratch_path(spark, "flagged_events")))
    windows = sessions.attack_windows(verdicts.where(F.col("merchant_id").isNotNull()))
    version = write_version(feed.alert_messages(verdicts, windows), scratch_path(spark, "alert_feed"))
    return spark.read.parquet(version).select("kind", "key", "value")


def rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each rule against the labels."""
    return accuracy.rule_accuracy(_flagged(spark, tables_dir), labels(spark, tables_dir))


def rule_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each rule over a grid of thresholds."""
    from cardwatch.operators.rolling import source_frame_features
    feats = source_frame_features(transactions(spark, tables_dir))
    return accuracy.rule_threshold_sweep(feats, labels(spark, tables_dir))


def monitor_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per outcome of the monitor's alerts against labelled attack minutes."""
    tx = transactions(spark, tables_dir)
    return accuracy.monitor_accuracy(monitor.card_testing_monitor(tx), tx, labels(spark, tables_dir))


def monitor_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts and label agreement over a grid of z and volume gates."""
    return accuracy.monitor_threshold_sweep(transactions(spark, tables_dir), labels(spark, tables_dir))


def alert_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled attack burst, how long it took until the monitor alerted, or nulls where it did not."""
    tx = transactions(spark, tables_dir)
    return attack_outcomes.alert_lead_time(tx, labels(spark, tables_dir), monitor.card_testing_monitor(tx))


def tested_card_cashouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards that attackers found to work, with the larger purchases made on them elsewhere afterwards."""
    return attack_outcomes.tested_card_cashouts(transactions(spark, tables_dir))


def source_block_backtest(spark: SparkSession, tables_dir: str, block_minutes: int = 60) -> DataFrame:
    """Had each flagged source been blocked for an hour: attacks stopped and genuine payments lost, per block."""
    return blocking.source_block_backtest(transactions(spark, tables_dir), labels(spark, tables_dir), block_minutes)


# --- alert log ---------------------------------------------------------------------

def alert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_log.read_log(spark, table_path(tables_dir, "alert_events")).select(*alert_log.LOG_COLUMNS)


def alert_log_append(spark: SparkSession, tables_dir: str,
                     recorded_at: str = "2024-05-08 00:00:00") -> DataFrame:
    """Append this run's new alerts to the alert log; return the appended rows.

    The log begins with the alerts that were recorded before it, which are imported once.
    """
    log_dir = lasting_path(spark, "alert_log")
    alert_log.stored_log(spark, log_dir).add("imported", alert_events(spark, tables_dir))
    return alert_log.append_alerts(spark, _monitor(spark, tables_dir), log_dir, recorded_at)


def alert_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old alert log cleaned to one first record per merchant-minute, stored as a new version."""
    cleaned = alert_log.dedup_log(alert_events(spark, tables_dir))
    return spark.read.parquet(write_version(cleaned, lasting_path(spark, "alert_log_clean")))


def alert_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current alerts against the logged ones: new, gone, changed, same."""
    return alert_log.alert_drift(_monitor(spark, tables_dir), alert_events(spark, tables_dir))


def alert_log_backfill(spark: SparkSession, tables_dir: str, first: str = "2024-05-06T00:05:00+00:00",
                       last: str = "2024-05-08T00:00:00+00:00", every_minutes: int = 5) -> DataFrame:
    """The alert log a five-minute schedule would have written, rebuilt with resumable chunks."""
    runs = backfill.run_schedule(datetime.fromisoformat(first), datetime.fromisoformat(last),
                                 timedelta(minutes=every_minutes))
    return backfill.backfill_alert_log(spark, transactions(spark, tables_dir), runs, lasting_path(spark, "alert_log_backfill"))


DETECTION_RUNS = ("2024-05-06T00:10:00+00:00", "2024-05-06T00:20:00+00:00", "2024-06-01T00:00:00+00:00")


def scheduled_detection(spark: SparkSession, tables_dir: str, run_times: tuple[str, ...] = DETECTION_RUNS) -> DataFrame:
    """The alert log after the scheduled job ran at these times, each run going on from the tables of the one before."""
    times = [datetime.fromisoformat(at) for at in run_times]
    return schedule.scheduled_detection(spark, messages(spark, tables_dir), times, lasting_path(spark, "scheduled_detection"))


# --- attack model ------------------------------------------------------------------

def _model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, labels and rule verdicts of every transaction, materialised once.

    Training scans its input several times (split point, bagging, scoring), so
    the frame is checkpointed to the session's checkpoint folder first.
    """
    frame = rules.event_features(transactions(spark, tables_dir), labels(spark, tables_dir),
                                 with_verdicts=True)
    return frame.checkpoint(eager=True)


def _registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, lasting_path(spark, "attack_models"))


def _trained(spark: SparkSession, tables_dir: str, seed: int = 42) -> tuple[SavedModel, DataFrame]:
    """The model of a new training, saved and in use from now on, and the frame of every transaction that it was fitted from."""
    frame, registry = _model_frame(spark, tables_dir), _registry(spark)
    settings = model.ForestSettings(seed=seed)
    saved = registry.fit_until(frame, settings.train_share, settings)
    registry.promote(saved)
    return saved, frame


def _test_scores(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    """The later rows that a new training has not seen, scored by its model."""
    saved, frame = _trained(spark, tables_dir, seed)
    rows = model.training_rows(frame)
    test = rows.where(unix_micros("timestamp") >= model.split_time(rows, model.ForestSettings().train_share))
    return model.score(test, saved.model)


def train_attack_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train the forest on the earlier 70% of labelled rows and save it; scores of the later 30%."""
    return _test_scores(spark, tables_dir, seed).select("transaction_id", "timestamp", "is_attack", "score")


def _scored(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    """Every transaction scored by the model in use; where one must be trained first, its frame is scored, not made again."""
    saved = _registry(spark).current()
    if saved is None:
        saved, frame = _trained(spark, tables_dir, seed)
    else:
        frame = rules.event_features(transactions(spark, tables_dir), labels(spark, tables_dir), with_verdicts=True)
    return model.score(frame, saved.model)


def attack_model_scores(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every transaction scored by the model in use."""
    return _scored(spark, tables_dir, seed).select("transaction_id", "timestamp", "score")


def hybrid_verdicts(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Rules first, the model in use for the rest, fraud at a score of 0.5."""
    return model.hybrid_verdicts(_scored(spark, tables_dir, seed))


def model_evaluation(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Held-out quality of a newly trained forest: counts, ROC area, precision and recall."""
    return model.evaluation(_test_scores(spark, tables_dir, seed))


def attack_model_promotion(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Retrain on newer data and promote the new model if it does better than the one in use on the latest period."""
    return promote_better(_registry(spark), _model_frame(spark, tables_dir), model.ForestSettings(seed=seed))


# --- approximate variants --------------------------------------------------------------

def approx_minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute metrics with sketched distinct counts."""
    return approx.approx_minute_metrics(transactions(spark, tables_dir)).select(*approx.APPROX_MINUTE_COLUMNS)


def approx_merchant_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-merchant medians from a quantile sketch over the exact minute metrics."""
    return approx.approx_merchant_medians(metrics.minute_metrics(transactions(spark, tables_dir)))


def approx_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor with sketched distinct counts, medians and MADs."""
    return approx.approx_monitor(transactions(spark, tables_dir))


def approx_top_sources(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The busiest source IPs found in one pass."""
    return approx.approx_top_sources(transactions(spark, tables_dir), k)


def approx_distinct_cards_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source IP and day, about how many distinct cards it tried."""
    return approx.approx_distinct_cards_per_source(transactions(spark, tables_dir))


# --- stored monitor --------------------------------------------------------------------

def monitor_table_refresh(spark: SparkSession, tables_dir: str, cutoff: str = "2024-05-06 00:10:00") -> DataFrame:
    """Stored monitor built from rows before cutoff, then merged with the rest."""
    return refresh.monitor_table_refresh(spark, transactions(spark, tables_dir), cutoff,
                                         lasting_path(spark, "monitor_store"))


# --- streaming monitor ---------------------------------------------------------------

def _stream_monitor(spark: SparkSession, tables_dir: str, name: str, **kwargs):
    live = stream_monitor_mod.StreamingMonitor(spark, lasting_path(spark, name), **kwargs)
    return live.run(table_path(tables_dir, "payment_txns"))


def stream_minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute metrics kept current by the live stream, late rows included."""
    live = _stream_monitor(spark, tables_dir, "stream_minute_metrics", keep_alert_log=False,
                           keep_timeline=False)
    return live.minute_metrics()


def stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor run continuously over the stream; its stored, rescored history."""
    return _stream_monitor(spark, tables_dir, "stream_monitor").monitor()


def stream_volume_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live per-minute volume timeline, rebuilt after every micro-batch."""
    return _stream_monitor(spark, tables_dir, "stream_volume_timeline").volume_timeline()


# --- streaming rules, windows, feed and model ---------------------------------------

def _stream_verdicts(spark: SparkSession, tables_dir: str, name: str, **kwargs) -> StreamingVerdicts:
    live = StreamingVerdicts(spark, lasting_path(spark, name), **kwargs)
    return live.run(table_path(tables_dir, "payment_txns"))


def stream_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule verdicts emitted once each as the stream's watermark passes them,
    plus the provisional verdicts of rows still ahead of it (settled = false)."""
    return _stream_verdicts(spark, tables_dir, "stream_verdicts").verdicts()


def stream_attack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack windows built from the stream's flagged rows: closed ones and those still open."""
    return _stream_verdicts(spark, tables_dir, "stream_attack_windows").windows()


def stream_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published while the stream ran: one per flagged row and per closed window."""
    return _stream_verdicts(spark, tables_dir, "stream_alert_messages").messages()


def stream_model_scores(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The score that the model in use gives every transaction as the stream settles it."""
    saved = _registry(spark).current() or _trained(spark, tables_dir, seed)[0]
    live = _stream_verdicts(spark, tables_dir, "stream_model_scores", model_path=saved.path)
    return live.verdicts().select("transaction_id", "timestamp", "merchant_id", "source_ip",
                                  "model_score", "score", "is_fraud", "settled")
