"""Topic messages: decoding with validation, quarantine, encoding, and delivery audits.

A message carries one UTF-8 JSON object with the seven transaction fields and a
map of attributes, where the producer puts the attack label (is_attack = 'true'
or 'false').  Decoding never drops a message: every row gets either typed
fields or a rejection reason, so accepted and quarantined rows always add up to
what was delivered.  Parsing uses Spark's VARIANT type, which keeps each JSON
value's own type, so a number where text belongs is told apart from text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.config import TXN_FIELDS
from cardwatch.functions.columns import MICROS_PER_SECOND, minute_parts, unix_micros

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("data", T.BinaryType(), True),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), True),
])

QUARANTINE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("error", T.StringType(), True)])

TEXT_FIELDS = ("transaction_id", "merchant_id", "card_id", "source_ip", "status")

# Accepted event-time text: date, 'T', time, optional 1-6 digit fraction, then Z or +-HH:MM.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# JSON numbers spelled NaN or Infinity are not JSON; they are rewritten to an
# object so that the parse succeeds and the field then fails its type check.
_NON_FINITE = r"([:\[,]\s*)(-?Infinity|NaN)(\s*[,}\]])"
_NON_FINITE_REPLACEMENT = '$1{"non_finite":"$2"}$3'

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

DECODED_COLUMNS = ("message_id", "publish_time", *TXN_FIELDS, "is_attack", "error")


def read_messages(spark, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def attack_label(attributes: Column) -> Column:
    """The producer's label: true/false for exactly 'true'/'false', else NULL."""
    raw = F.try_element_at(attributes, F.lit("is_attack"))
    return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))


def _only_json(text: Column) -> Column:
    """The one JSON value that a text consists of, else NULL.

    The parser ignores what follows a value.  Nothing but one value fits both into an array and into an object's field.
    """
    item, field = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))
    return F.when(F.try_parse_json(item).isNotNull() & F.try_parse_json(field).isNotNull(), F.try_parse_json(text))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every message into typed fields, the label and a rejection reason.

    Rejection reasons, first match wins: empty, not_utf8, not_json, bad_timestamp,
    bad_amount, bad_field_type, no_fields.  Rejected rows have all seven fields
    NULL; the label is decoded for every row.  Columns named in keep are passed
    through unchanged after the decoded ones.

    The work is staged in narrow projections (payload, then each field once,
    then its JSON type, then the verdict) so every expression stays small enough
    for whole-stage code generation.
    """
    passthrough = list(dict.fromkeys(["attributes", *keep]))
    base = ["message_id", "publish_time", *passthrough]
    data = F.col("data")
    text = F.try_validate_utf8(data.cast("string"))
    parsed = F.coalesce(_only_json(text), _only_json(F.regexp_replace(text, _NON_FINITE, _NON_FINITE_REPLACEMENT)))
    # The payload is parsed inside a one-row inline (a Generate), so predicates
    # on the decoded columns stop above it and never repeat the parse.
    staged = messages.select(*base, F.inline(F.array(F.struct(
        F.coalesce(F.length(data), F.lit(0)).alias("_len"),
        text.isNull().alias("_bad_utf8"), parsed.alias("_v")))))

    fields = staged.select(
        *base, "_len", "_bad_utf8",
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[F.variant_get("_v", f"$.{name}", "variant").alias(f"_f_{name}") for name in TXN_FIELDS])

    kinds = fields.select(
        *base, "_len", "_bad_utf8", "_object",
        *[F.coalesce(F.schema_of_variant(f"_f_{name}"), F.lit("VOID")).alias(f"_k_{name}")
          for name in TXN_FIELDS],
        *[F.try_variant_get(f"_f_{name}", "$", "string").alias(name) for name in TEXT_FIELDS],
        F.try_variant_get("_f_timestamp", "$", "string").alias("_ts_text"),
        F.try_variant_get("_f_amount", "$", "double").alias("_amount"))

    ts_text = F.col("_ts_text")
    ts_parsed = F.try_to_timestamp(ts_text)
    converted = kinds.select("*", ts_parsed.alias("_ts"))

    def missing(name: str):
        return F.col(f"_k_{name}") == "VOID"

    amt = F.col("_amount")
    ts_ok = missing("timestamp") | (
        (F.col("_k_timestamp") == "STRING")
        & F.coalesce(ts_text.rlike(TIMESTAMP_PATTERN), F.lit(False)) & F.col("_ts").isNotNull())
    amt_ok = missing("amount") | (
        F.col("_k_amount").rlike(_NUMBER_TYPES)
        & amt.isNotNull() & ~F.isnan(amt) & (F.abs(amt) != float("inf")))
    text_ok = F.lit(True)
    for name in TEXT_FIELDS:
        text_ok = text_ok & (missing(name) | (F.col(f"_k_{name}") == "STRING"))
    all_missing = F.lit(True)
    for name in TXN_FIELDS:
        all_missing = all_missing & missing(name)

    error = (F.when(F.col("_len") == 0, "empty")
             .when(F.col("_bad_utf8"), "not_utf8")
             .when(~F.col("_object"), "not_json")
             .when(~ts_ok, "bad_timestamp")
             .when(~amt_ok, "bad_amount")
             .when(~text_ok, "bad_field_type")
             .when(all_missing, "no_fields"))
    judged = converted.select("*", error.alias("error"))

    ok = F.col("error").isNull()
    typed = {name: F.col(name) for name in TEXT_FIELDS}
    typed["timestamp"] = F.col("_ts")
    typed["amount"] = F.when(amt == 0, F.lit(0.0)).otherwise(amt)
    return judged.select(
        "message_id", "publish_time",
        *[F.when(ok, typed[name]).cast(TXN_TYPES[name]).alias(name) for name in TXN_FIELDS],
        attack_label(F.col("attributes")).alias("is_attack"),
        "error", *keep)


TXN_TYPES = {
    "transaction_id": "string", "timestamp": "timestamp", "amount": "double",
    "merchant_id": "string", "card_id": "string", "source_ip": "string", "status": "string",
}


def accepted_transactions(decoded: DataFrame) -> DataFrame:
    """Accepted rows as stored transactions with the label and the UTC date."""
    date, _, _ = minute_parts("timestamp")
    return (decoded.where(F.col("error").isNull())
            .select("message_id", "publish_time", *TXN_FIELDS, "is_attack", date.alias("date")))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Rejected rows of a decode that kept data and attributes: raw payload and reason."""
    return (decoded.where(F.col("error").isNotNull())
            .select("message_id", "publish_time", "data", "attributes", "error"))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that fail validation, with the raw payload and the rejection reason."""
    return rejected_messages(decode_messages(messages, keep=("data", "attributes")))


def encode_messages(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Turn transactions back into topic messages: JSON payload plus label attribute.

    NULL fields are written as JSON null; timestamps as ISO-8601 UTC with six
    fraction digits and a +00:00 offset.  The label join is an equality join on
    transaction_id, so NULL ids get an empty attribute map.
    """
    lab = labels.select(F.col("transaction_id").alias("_lid"), F.col("is_attack").alias("_label"))
    joined = tx.join(lab, tx["transaction_id"] == lab["_lid"], "left")
    payload = F.to_json(F.struct(*[F.col(n) for n in TXN_FIELDS]),
                        {"ignoreNullFields": "false", "timeZone": "UTC",
                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"})
    attrs = F.when(F.col("_label").isNotNull(),
                   F.create_map(F.lit("is_attack"), F.lower(F.col("_label").cast("string")))
                   ).otherwise(F.create_map().cast("map<string,string>"))
    return joined.select("transaction_id", F.encode(payload, "UTF-8").alias("value"),
                         attrs.alias("attributes"))


def message_retries(decoded: DataFrame) -> DataFrame:
    """Transactions delivered more than once, by redelivery or producer retry."""
    return (decoded.where(F.col("error").isNull() & F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("message_id").alias("message_ids"),
                 F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish"))
            .where(F.col("deliveries") > 1))


def _delays(decoded: DataFrame) -> DataFrame:
    accepted = decoded.where(F.col("error").isNull() & F.col("timestamp").isNotNull())
    delay = unix_micros("publish_time") - unix_micros("timestamp")
    return accepted.select("timestamp", "publish_time", delay.alias("delay_us"))


def publish_delays(decoded: DataFrame) -> DataFrame:
    """Per UTC event day: messages, late beyond 2 min and 1 h, early, and the largest delay."""
    date, _, _ = minute_parts("timestamp")
    d = F.col("delay_us")
    return (_delays(decoded).select(date.alias("date"), "delay_us")
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(d > 120 * MICROS_PER_SECOND).alias("late_2min"),
                 F.count_if(d > 3600 * MICROS_PER_SECOND).alias("late_1h"),
                 F.count_if(d < 0).alias("early"),
                 (F.max(d) / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_seconds")))


def publish_delay_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC publish day: message count and the 50th, 95th and 99th delay percentiles.

    percentile_approx keeps a bounded sketch per group (rank error about
    1/accuracy of the count), so one busy day needs no sort of all its delays.
    """
    date, _, _ = minute_parts("publish_time")
    q = F.percentile_approx(F.col("delay_us") / F.lit(float(MICROS_PER_SECOND)),
                            [0.5, 0.95, 0.99], accuracy)
    return (_delays(decoded).select(date.alias("date"), "delay_us")
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("date", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))
