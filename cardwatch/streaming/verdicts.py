"""Per-transaction verdicts, model scores, attack windows and the alert feed on a live stream.

A transaction's verdict depends on its source's trailing minute, which may
still be arriving, so a verdict is final only once the stream's event time has
moved past it.  Each micro-batch therefore:

1. stores its rows (by UTC day and batch id) and moves the watermark to the
   newest event time seen so far minus the allowed lateness;
2. emits the verdicts of the rows the watermark has just passed, each row
   once: rows in (previous watermark, watermark] from any batch so far, plus
   this batch's rows that were already behind the previous watermark (late
   rows; they are judged at once with everything stored, but verdicts emitted
   earlier are not restated) and its rows without a timestamp, which belong to
   no minute and are never flagged;
3. computes those verdicts from the stored rows of the frames involved only:
   the time range of the on-time rows and the minute buckets of the late
   ones, read with partition and row-group pruning;
4. folds the newly flagged transactions into the open attack windows, kept as
   per-card fragments, and closes windows the watermark has left more than the
   gap behind (a later on-time event can no longer join them);
5. publishes one message per newly flagged transaction and per closed window.

Every write is keyed by the batch id (dynamic partition overwrite) and the
batch's watermark is committed last, so a batch replayed after a failure
rewrites exactly its own output.  Only scalars (the batch's time range) reach
the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import DEFAULT_RULES, TXN_FIELDS, RuleSettings
from cardwatch.functions.columns import MICROS_PER_SECOND, unix_micros
from cardwatch.operators import model, sessions
from cardwatch.operators.rules import model_inputs, rule_verdicts_full
from cardwatch.plans.feed import alert_messages
from cardwatch.sources.tables import path_exists
from cardwatch.sources.transactions import TXN_SCHEMA
from cardwatch.streaming.ingest import parquet_stream

VERDICT_COLUMNS = ("transaction_id", "timestamp", "merchant_id", "source_ip", "card_id", "amount",
                   "status", "score", "is_fraud", "reasons")

ROW_SCHEMA = T.StructType(TXN_SCHEMA.fields + [T.StructField("date", T.DateType(), True),
                                               T.StructField("batch_id", T.LongType(), True)])

PROGRESS_SCHEMA = T.StructType([T.StructField("max_event", T.LongType(), True),
                                T.StructField("watermark", T.LongType(), True),
                                T.StructField("batch_id", T.LongType(), True)])

FRAGMENT_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType(), True),
    T.StructField("source_ip", T.StringType(), True),
    T.StructField("_wstart", T.LongType(), True),
    T.StructField("_wend", T.LongType(), True),
    T.StructField("card_id", T.StringType(), True),
    T.StructField("_n", T.LongType(), True),
    T.StructField("_d", T.LongType(), True),
    T.StructField("_first", T.LongType(), True),
    T.StructField("_last", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True)])


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


class StreamingVerdicts:
    """Folder layout, per-batch work and read-back of the live rules.

    lateness_seconds is how far event time may trail the newest event before a
    row counts as late; choose it from the publish-delay percentiles.  With
    model_path set (a saved forest, see operators.model) every emitted verdict
    also carries the forest's score as model_score.
    """

    def __init__(self, spark: SparkSession, base_dir: str, lateness_seconds: int = 120,
                 settings: RuleSettings = DEFAULT_RULES, model_path: str | None = None,
                 gap_seconds: int = 30, bucket_seconds: int = 600):
        self.spark = spark
        self.base = base_dir.rstrip("/")
        self.lateness = int(lateness_seconds) * MICROS_PER_SECOND
        self.width = int(settings.window_seconds) * MICROS_PER_SECOND
        self.settings = settings
        self.model_path = model_path
        self._model: PipelineModel | None = None
        self.gap_seconds = gap_seconds
        self.bucket_seconds = bucket_seconds
        self.rows_dir = f"{self.base}/rows"
        self.verdicts_dir = f"{self.base}/verdicts"
        self.open_dir = f"{self.base}/open_windows"
        self.closed_dir = f"{self.base}/closed_windows"
        self.messages_dir = f"{self.base}/messages"
        self.progress_dir = f"{self.base}/progress"

    # --- stored state ----------------------------------------------------------

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _progress_before(self, batch_id: int) -> tuple[int | None, int | None]:
        """(newest event, watermark) committed by the batch before batch_id, in epoch micros."""
        if batch_id == 0 or not path_exists(self.spark, self.progress_dir):
            return None, None
        done = self._read(self.progress_dir, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
        last = done.orderBy(F.col("batch_id").desc()).select("max_event", "watermark").first()
        return (last[0], last[1]) if last else (None, None)

    def _committed(self) -> tuple[int | None, int | None]:
        """Last committed batch id and its watermark."""
        if not path_exists(self.spark, self.progress_dir):
            return None, None
        last = (self._read(self.progress_dir, PROGRESS_SCHEMA).orderBy(F.col("batch_id").desc())
                .select("batch_id", "watermark").first())
        return (last[0], last[1]) if last else (None, None)

    def _open_fragments(self, batch_id: int | None) -> DataFrame:
        frags = self._read(self.open_dir, FRAGMENT_SCHEMA)
        if batch_id is None:
            return frags.where(F.lit(False)).drop("batch_id")
        return frags.where(F.col("batch_id") == batch_id).drop("batch_id")

    def _model_fit(self) -> PipelineModel | None:
        if self.model_path and self._model is None:
            self._model = PipelineModel.load(self.model_path)
        return self._model

    # --- verdicts --------------------------------------------------------------

    def _judge(self, context: DataFrame, chosen: F.Column) -> DataFrame:
        """Verdicts (and model scores) of the context rows selected by `chosen`."""
        ruled = rule_verdicts_full(context, self.settings, keep=("batch_id",))
        picked = ruled.where(chosen)
        fitted = self._model_fit()
        if fitted is None:
            return picked.select(*VERDICT_COLUMNS)
        frame = picked.select(*[F.col(c).alias("_rule_score") if c == "score" else F.col(c)
                                for c in VERDICT_COLUMNS], *model_inputs())
        scored = model.score(frame, fitted)
        return scored.select(*[F.col("_rule_score").alias("score") if c == "score" else F.col(c)
                               for c in VERDICT_COLUMNS], F.col("score").alias("model_score"))

    def _stored_since(self, since: int | None, up_to_batch: int | None = None) -> DataFrame:
        """Stored rows with event time after `since` (all when None), pruned by day."""
        rows = self._read(self.rows_dir, ROW_SCHEMA)
        if up_to_batch is not None:
            rows = rows.where(F.col("batch_id") <= up_to_batch)
        if since is not None:
            first_day = F.to_date(F.timestamp_micros(F.lit(since)))
            rows = rows.where((F.col("date") >= first_day) & (unix_micros("timestamp") > F.lit(since)))
        return rows

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        b = int(batch_id)
        rows = (batch.select(*TXN_FIELDS).withColumn("date", F.to_date("timestamp"))
                .withColumn("batch_id", F.lit(b).cast("long")))
        dated = F.col("timestamp").isNotNull()
        _overwrite_partitions(rows.where(dated), self.rows_dir, ["date", "batch_id"])
        undated = rows.where(~dated)

        prev_max, prev_wm = self._progress_before(b)
        mine = self._read(self.rows_dir, ROW_SCHEMA).where(F.col("batch_id") == b)
        t = unix_micros("timestamp")
        late_row = t <= F.lit(prev_wm) if prev_wm is not None else F.lit(False)
        stats = mine.agg(F.max(t).alias("hi"), F.min(F.when(late_row, t)).alias("late_lo")).first()
        newest = max(v for v in (prev_max, stats["hi"]) if v is not None) \
            if (prev_max is not None or stats["hi"] is not None) else None
        wm = newest - self.lateness if newest is not None else None
        if prev_wm is not None and (wm is None or wm < prev_wm):
            wm = prev_wm

        if wm is not None:
            on_time = t <= F.lit(wm)
            if prev_wm is not None:
                on_time = on_time & (t > F.lit(prev_wm))
            chosen = on_time | ((F.col("batch_id") == b) & late_row)
            since = prev_wm - self.width if prev_wm is not None else None
            context = self._stored_since(since, b)
            if stats["late_lo"] is not None:
                context = context.unionByName(self._late_context(since, b, late_row))
            context = context.where(t <= F.lit(max(wm, stats["hi"] or wm)))
            emitted = self._judge(context.unionByName(undated), chosen | ~dated)
        else:
            emitted = self._judge(undated, F.lit(True))
        emitted = emitted.withColumn("batch_id", F.lit(b).cast("long"))
        _overwrite_partitions(emitted, self.verdicts_dir, ["batch_id"])
        verdicts = self._read(self.verdicts_dir, emitted.schema).where(F.col("batch_id") == b).drop("batch_id")

        closed = self._fold_windows(verdicts, b, wm)
        published = alert_messages(verdicts, closed).withColumn("batch_id", F.lit(b).cast("long"))
        _overwrite_partitions(published, self.messages_dir, ["batch_id"])

        progress = self.spark.createDataFrame([(newest, wm, b)], PROGRESS_SCHEMA)
        _overwrite_partitions(progress, self.progress_dir, ["batch_id"])

    def _late_context(self, since: int | None, b: int, late_row: F.Column) -> DataFrame:
        """Stored rows in the minute buckets late rows need, minus those already in the on-time range.

        A late row at t needs (t - width, t]: its own bucket and the one before.
        Only the days of these buckets are read, however old the oldest late row is.
        """
        width = F.lit(self.width)
        late_buckets = (self._read(self.rows_dir, ROW_SCHEMA).where((F.col("batch_id") == b) & late_row)
                        .select(F.floor(unix_micros("timestamp") / width).alias("_k")).distinct())
        needed = late_buckets.select(F.explode(F.array(F.col("_k"), F.col("_k") - 1)).alias("_k")).distinct()
        begin = F.col("_k") * width
        ends = F.array(*[F.to_date(F.timestamp_micros(at)) for at in (begin, begin + width - 1)])
        days = [r[0] for r in needed.select(F.explode(ends)).distinct().collect()]
        rows = self._read(self.rows_dir, ROW_SCHEMA).where(F.col("date").isin(days) & (F.col("batch_id") <= b))
        if since is not None:
            rows = rows.where(unix_micros("timestamp") <= F.lit(since))
        return (rows.withColumn("_k", F.floor(unix_micros("timestamp") / width))
                .join(needed, "_k", "left_semi").drop("_k"))

    # --- attack windows -------------------------------------------------------------

    def _flagged(self, verdicts: DataFrame) -> DataFrame:
        return verdicts.where(F.col("is_fraud") & F.col("merchant_id").isNotNull())

    def _fold_windows(self, verdicts: DataFrame, b: int, wm: int | None) -> DataFrame:
        """Merge this batch's flagged rows into the open windows; store and return the closed ones."""
        prev_open = self._open_fragments(b - 1 if b > 0 else None)
        fresh = sessions.window_fragments(self._flagged(verdicts), self.gap_seconds, self.bucket_seconds)
        merged = sessions.merge_fragments(fresh.unionByName(prev_open), self.gap_seconds)
        gap = self.gap_seconds * MICROS_PER_SECOND
        is_closed = (F.col("_wend") + F.lit(gap) <= F.lit(wm)) if wm is not None else F.lit(False)
        merged = merged.withColumn("_closed", is_closed).withColumn("batch_id", F.lit(b).cast("long"))
        merged.persist()
        try:
            _overwrite_partitions(merged.where(~F.col("_closed")).drop("_closed"), self.open_dir, ["batch_id"])
            closed = sessions.summarize_fragments(merged.where(F.col("_closed")))
            _overwrite_partitions(closed.withColumn("batch_id", F.lit(b).cast("long")),
                                  self.closed_dir, ["batch_id"])
        finally:
            merged.unpersist()
        return self._read(self.closed_dir, _closed_schema()).where(F.col("batch_id") == b).drop("batch_id")

    # --- running ------------------------------------------------------------------

    def start(self, source: str, max_files_per_trigger: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        stream = parquet_stream(self.spark, source, TXN_SCHEMA, max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self.handle)
                  .option("checkpointLocation", f"{self.base}/_checkpoint"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, source: str, max_files_per_trigger: int | None = None) -> "StreamingVerdicts":
        self.start(source, max_files_per_trigger).awaitTermination()
        return self

    # --- read-back ------------------------------------------------------------------

    def _pending(self) -> DataFrame:
        """Verdicts of stored rows the watermark has not passed yet, from what is stored now."""
        last, wm = self._committed()
        if wm is None:
            rows = self._stored_since(None, last)
            return self._judge(rows, F.lit(True))
        context = self._stored_since(wm - self.width, last)
        return self._judge(context, unix_micros("timestamp") > F.lit(wm))

    def verdicts(self) -> DataFrame:
        """Emitted verdicts (settled) and the provisional ones still ahead of the watermark."""
        emitted = self._read_emitted().withColumn("settled", F.lit(True))
        return emitted.unionByName(self._pending().withColumn("settled", F.lit(False)))

    def _read_emitted(self) -> DataFrame:
        if not path_exists(self.spark, self.verdicts_dir):
            return self._judge(self._read(self.rows_dir, ROW_SCHEMA), F.lit(False))
        last, _ = self._committed()
        schema = self._judge(self._read(self.rows_dir, ROW_SCHEMA), F.lit(False)).schema
        stored = self._read(self.verdicts_dir, schema.add("batch_id", T.LongType(), True))
        if last is not None:
            stored = stored.where(F.col("batch_id") <= last)
        cols = [*VERDICT_COLUMNS, *(["model_score"] if self.model_path else [])]
        return stored.select(*cols)

    def windows(self) -> DataFrame:
        """Closed windows, and the open ones with the provisional flagged rows folded in."""
        last, _ = self._committed()
        closed = self._read(self.closed_dir, _closed_schema())
        if last is not None:
            closed = closed.where(F.col("batch_id") <= last)
        closed = closed.drop("batch_id").withColumn("closed", F.lit(True))
        pending = sessions.window_fragments(self._flagged(self._pending()), self.gap_seconds,
                                            self.bucket_seconds)
        still_open = sessions.merge_fragments(pending.unionByName(self._open_fragments(last)), self.gap_seconds)
        return closed.unionByName(sessions.summarize_fragments(still_open).withColumn("closed", F.lit(False)))

    def messages(self) -> DataFrame:
        """Every message published so far: kind, key, value."""
        schema = T.StructType([T.StructField("kind", T.StringType(), True),
                               T.StructField("key", T.StringType(), True),
                               T.StructField("value", T.StringType(), True),
                               T.StructField("batch_id", T.LongType(), True)])
        last, _ = self._committed()
        published = self._read(self.messages_dir, schema)
        if last is not None:
            published = published.where(F.col("batch_id") <= last)
        return published.select("kind", "key", "value")


def _closed_schema() -> T.StructType:
    return T.StructType([
        T.StructField("merchant_id", T.StringType(), True),
        T.StructField("source_ip", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("events", T.LongType(), True),
        T.StructField("cards", T.LongType(), True),
        T.StructField("declines", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True)])
