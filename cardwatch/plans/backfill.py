"""Rebuilding the alert log as a schedule of monitor runs would have written it.

Each run sees the minutes that began before it, so every merchant's medians and deviations change from run to run.  They are
exact, and are taken from counts: how many of a merchant's minutes had which value of a metric.  Such counts add up, so the
history before a chunk of runs is one set of them, whatever its length, and each run of the chunk adds its own minutes.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_MONITOR, METRICS, MINUTE_KEY, MonitorSettings
from cardwatch.functions.columns import MICROS_PER_MINUTE, flag_column, minute_start, robust_score, unix_micros, utc_time
from cardwatch.operators.baseline import verdict_columns
from cardwatch.operators.metrics import minute_metrics
from cardwatch.plans.alert_log import LOG_COLUMNS, new_alerts, stored_log
from cardwatch.session import scratch_path

K = list(MINUTE_KEY)
ROUNDING = 1e-6  # far more than a threshold can be off by floating-point arithmetic


def run_schedule(first: datetime, last: datetime, every: timedelta) -> list[datetime]:
    """Run times from first to last inclusive; they must fall on whole minutes."""
    runs, r = [], first
    while r <= last:
        if r.second or r.microsecond:
            raise ValueError("schedule runs must fall on whole minutes")
        runs.append(r)
        r += every
    return runs


def _to_us(moment: datetime) -> int:
    return (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def with_first_run(minutes: DataFrame, runs: list[datetime]) -> DataFrame:
    """Minutes with first_run, the number of the first run after their start; those before all runs have 0."""
    times = F.array(*[F.lit(_to_us(r)) for r in runs])
    between = F.sequence(F.get(times, F.col("id")), F.get(times, F.col("id") + 1) - MICROS_PER_MINUTE, F.lit(MICROS_PER_MINUTE))
    later = minutes.sparkSession.range(len(runs) - 1).select(F.explode(between).alias("start"), (F.col("id") + 1).alias("number"))
    return (minutes.join(later, unix_micros(minute_start()) == F.col("start"), "left")
            .select(*minutes.columns, F.coalesce("number", F.lit(0)).alias("first_run")))


def value_counts(minutes: DataFrame) -> DataFrame:
    """(merchant, since, metric, value, count): minutes of a merchant with this value, by the first run that sees them."""
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m, _ in METRICS])
    return (minutes.select(F.col("merchant_id").alias("merchant"), "since", F.inline(values))
            .groupBy("merchant", "since", "metric", "value").count())


def median_stretches(counts: DataFrame) -> DataFrame:
    """(merchant, metric, stretch, median, begin, end): successive runs that a metric's median stays the same for."""
    of_metric = Window.partitionBy("merchant", "metric").orderBy("since")
    medians = (counts.withColumn("median", F.percentile("value", F.lit(0.5), F.col("count")).over(of_metric))
               .groupBy("merchant", "metric", "since").agg(F.first("median").alias("median")))
    moved = (~F.col("median").eqNullSafe(F.lag("median").over(of_metric))).cast("int")
    return (medians.withColumn("moved", moved).withColumn("stretch", F.sum("moved").over(of_metric))
            .groupBy("merchant", "metric", "stretch")
            .agg(F.first("median").alias("median"), F.min("since").alias("begin"), F.max("since").alias("end")))


def run_baselines(minutes: DataFrame, settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """(merchant, run, median_<m>, sd_<m>) for each run that sees new minutes (merchant_id, since, metrics) of a merchant.

    Counts are added up from run to run, never copied to each run.  Deviations add up only as long as the median stays the
    same, so the counts are copied once for each stretch of runs with one median.
    """
    counts = value_counts(minutes)
    stretches = median_stretches(counts).withColumnsRenamed({"merchant": "of", "metric": "measured"})
    seen = counts.join(stretches, counts["merchant"].eqNullSafe(stretches["of"]) & (F.col("metric") == F.col("measured"))
                       & (F.col("since") <= F.col("end")))
    deviations = (seen.groupBy("merchant", "metric", "stretch", "median", F.greatest("since", "begin").alias("run"),
                               F.abs(F.col("value") - F.col("median")).alias("deviation"))
                  .agg(F.sum("count").alias("count")))
    of_stretch = Window.partitionBy("merchant", "metric", "stretch").orderBy("run")
    spread = F.percentile("deviation", F.lit(0.5), F.col("count")).over(of_stretch) * settings.scale_factor
    return deviations.withColumn("sd", spread).groupBy("merchant", "run").agg(*[
        F.max(F.when(F.col("metric") == m, F.col(part))).alias(f"{part}_{m}") for m, _ in METRICS for part in ("median", "sd")])


def _within_reach(settings: MonitorSettings) -> Column:
    """Whether a minute passes the threshold that is easiest to pass among all of its merchant's runs."""
    reached = F.lit(False)
    for m, direction in METRICS:
        value, easiest = F.col(m), F.col(f"easiest_{m}")
        beyond = value < easiest + ROUNDING if direction == "low" else value > easiest - ROUNDING
        reached = reached | F.coalesce(beyond, F.lit(False))
    return reached & (F.col("total_transactions") >= settings.min_volume)


def first_alerts(minutes: DataFrame, begin: int, runs: list[datetime], settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """For each minute that alerts at any of the runs, its log row as of the first such run.

    The minutes have their first_run; begin is the number of the first of these runs.  Few minutes ever come near a threshold, so
    only these are compared with each run's own baseline.
    """
    times = F.array(*[F.lit(_to_us(r)) for r in runs])
    dated = minutes.withColumn("since", F.greatest(F.col("first_run") - begin, F.lit(0))).where(F.col("since") < len(runs))
    # A merchant without a minute of enough volume never alerts, so it needs no baselines.
    busy = dated.where(F.col("total_transactions") >= settings.min_volume).select(F.col("merchant_id").alias("busy")).distinct()
    seen = dated.join(busy, dated["merchant_id"].eqNullSafe(busy["busy"]), "left_semi")
    table = scratch_path(minutes.sparkSession, "run_baselines")
    run_baselines(seen, settings).write.parquet(table)
    baselines = minutes.sparkSession.read.parquet(table)

    easiest = []
    for m, direction in METRICS:
        away = F.when(F.col(f"sd_{m}") > 0, F.col(f"sd_{m}") * float(settings.z))
        easiest.append((F.max(F.col(f"median_{m}") - away) if direction == "low" else F.min(F.col(f"median_{m}") + away))
                       .alias(f"easiest_{m}"))
    reach = baselines.groupBy(F.col("merchant").alias("reached_by")).agg(*easiest)
    near = seen.join(reach, seen["merchant_id"].eqNullSafe(reach["reached_by"])).where(_within_reach(settings))

    judged = near.join(baselines, near["merchant_id"].eqNullSafe(baselines["merchant"]) & (F.col("run") >= F.col("since")))
    flags = {f"flag_{m}": flag_column(robust_score(F.col(m), F.col(f"median_{m}"), F.col(f"sd_{m}"), direction), settings.z)
             for m, direction in METRICS}
    alerts = judged.withColumns(flags).select(*K, "run", *verdict_columns(settings)).where("is_alert")
    first = alerts.groupBy(*K).agg(F.min(F.struct("run", "severity_score", "alerted_on")).alias("first"))
    return first.select(*K, "first.severity_score", "first.alerted_on",
                        F.timestamp_micros(F.get(times, F.col("first.run"))).alias("recorded_at"))


def backfill_alert_log(spark: SparkSession, tx: DataFrame, runs: list[datetime], log_dir: str, runs_per_chunk: int = 288,
                       settings: MonitorSettings = DEFAULT_MONITOR) -> DataFrame:
    """The alert log in log_dir after all runs, each of which sees the transactions before it.

    The runs are replayed in chunks.  A chunk's new alerts are added to the log all at once, so a backfill that stopped goes on
    after its last finished chunk, and repeating a finished one changes nothing.  Transactions without a timestamp belong to
    no run.
    """
    log = stored_log(spark, log_dir)
    chunks = {f"until-{_to_us(runs[at:at + runs_per_chunk][-1])}": at for at in range(0, len(runs), runs_per_chunk)}
    finished = log.finished()
    left = {name: at for name, at in chunks.items() if name not in finished}
    if left:
        table = scratch_path(spark, "backfill_minutes")
        minutes = minute_metrics(tx.where(F.col("timestamp") < utc_time(runs[-1])), settings)
        with_first_run(minutes, runs).write.parquet(table)
        minutes = spark.read.parquet(table)
        for name, at in left.items():
            found = first_alerts(minutes, at, runs[at:at + runs_per_chunk], settings).withColumn("is_alert", F.lit(True))
            log.add(name, new_alerts(found, log.read(), F.col("recorded_at")))
    return log.read().select(*LOG_COLUMNS)
