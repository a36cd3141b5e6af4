"""The transaction table: declared schema, loading, day-partitioned storage and hygiene.

A transaction is the seven-field message a payment producer publishes.  The
schema is fixed and declared, never inferred; every column may be NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.config import TXN_FIELDS
from cardwatch.functions.columns import minute_parts, utc_time
from cardwatch.sources.tables import write_version

TXN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("merchant_id", T.StringType(), True),
    T.StructField("card_id", T.StringType(), True),
    T.StructField("source_ip", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
])

STORED_SCHEMA = T.StructType(TXN_SCHEMA.fields + [T.StructField("date", T.DateType(), True)])

LABEL_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("is_attack", T.BooleanType(), True),
])


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Every stored transaction with exactly the seven declared columns.

    The schema is imposed on the Parquet reader, and a column missing from a file
    reads as NULL.  The reader would convert some other types, such as float
    amounts or timestamps without a zone, so the types that the table was stored
    with are compared first and a wrong one fails the job.  No filter or time
    bound is applied, so later jobs see the whole history.
    """
    stored = {field.name: field.dataType for field in spark.read.parquet(path).schema}
    wrong = [f"{field.name} is {stored[field.name].simpleString()}, not {field.dataType.simpleString()}"
             for field in TXN_SCHEMA if stored.get(field.name, field.dataType) != field.dataType]
    if wrong:
        raise TypeError(f"{path}: {'; '.join(wrong)}")
    return spark.read.schema(TXN_SCHEMA).parquet(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Producer attack labels: transaction_id and is_attack."""
    return spark.read.schema(LABEL_SCHEMA).parquet(path)


def with_date(tx: DataFrame) -> DataFrame:
    """Add the UTC calendar day of the timestamp as column date."""
    date, _, _ = minute_parts("timestamp")
    return tx.withColumn("date", date)


def store_transactions_by_day(tx: DataFrame, table_dir: str, partitions: int | None = None) -> str:
    """Write transactions partitioned by UTC day, clustered by merchant, card and IP.

    Rows are range-partitioned on (date, merchant_id, card_id, source_ip), so a
    busy day or merchant is spread over many tasks, and sorted within each task
    so Parquet statistics let readers skip row groups by merchant.  Each run
    writes a new committed version folder, which makes the overwrite atomic for
    readers.  Returns the path of the written version.
    """
    spark = tx.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["date", "merchant_id", "card_id", "source_ip"]
    clustered = (with_date(tx)
                 .repartitionByRange(n, *keys)
                 .sortWithinPartitions(*keys))
    return write_version(clustered, table_dir, partition_by=["date"])


def read_stored_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned transaction table with its fixed schema plus date."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*STORED_SCHEMA.fieldNames())


def dedup_transactions(tx: DataFrame) -> DataFrame:
    """Collapse stored copies of one transaction id to a single row.

    Copies of a message are identical, so any one of them may be kept.  Rows
    without a transaction id cannot be matched and are all kept.
    """
    with_id = tx.where(F.col("transaction_id").isNotNull()).dropDuplicates(["transaction_id"])
    without_id = tx.where(F.col("transaction_id").isNull())
    return with_id.unionByName(without_id)


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids stored more than once, and whether the copies agree."""
    return (tx.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*TXN_FIELDS)).alias("variants"),
                 F.min("timestamp").alias("first_timestamp"))
            .where(F.col("copies") > 1))


# Data-quality rules, in report order.  Each maps a rule name to the condition a
# failing row meets.
VALIDATION_RULES: tuple[str, ...] = tuple(
    [f"null_{name}" for name in TXN_FIELDS]
    + ["bad_status", "bad_amount", "zero_amount", "time_outside", "untrimmed_text", "repeated_id"]
)


def _rule_conditions():
    amount = F.col("amount")
    conditions = {f"null_{name}": F.col(name).isNull() for name in TXN_FIELDS}
    conditions["bad_status"] = (F.col("status").isNotNull()
                                & ~F.col("status").isin("approved", "declined"))
    conditions["bad_amount"] = amount.isNotNull() & ((amount < 0) | F.isnan(amount)
                                                     | (F.abs(amount) == float("inf")))
    conditions["zero_amount"] = amount == 0
    conditions["time_outside"] = F.col("timestamp").isNotNull() & (
        (F.col("timestamp") < utc_time("2024-01-01"))
        | (F.col("timestamp") > utc_time("2030-01-01")))
    untrimmed = None
    for name in ("merchant_id", "card_id", "source_ip"):
        # \s-class white space at either end, as str.strip() understands it
        cond = F.col(name) != F.regexp_replace(F.col(name), r"^\s+|\s+$", "")
        untrimmed = cond if untrimmed is None else (untrimmed | cond)
    conditions["untrimmed_text"] = untrimmed
    return conditions


def validate_transactions(tx: DataFrame) -> DataFrame:
    """Count the rows that break each data-quality rule, and their share of all rows.

    One pass: rows are first combined per transaction id (map-side, so the
    NULL-id group costs one row per task), which yields both the per-rule counts
    and how often each id repeats; a global sum then gives the report.
    """
    conditions = _rule_conditions()
    row_rules = [name for name in VALIDATION_RULES if name in conditions]
    per_id = (tx.groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.count_if(F.coalesce(conditions[name], F.lit(False))).alias(name)
                     for name in row_rules]))
    repeated = F.when(F.col("transaction_id").isNotNull() & (F.col("n") > 1), F.col("n"))
    totals = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in row_rules],
        F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("repeated_id"))
    stack = ", ".join(f"'{name}', `{name}`" for name in VALIDATION_RULES)
    return (totals.selectExpr("rows", f"stack({len(VALIDATION_RULES)}, {stack}) as (rule, rows_failed)")
            .select("rule", F.col("rows_failed").cast("long").alias("rows_failed"),
                    F.try_divide(F.col("rows_failed").cast("double"), F.col("rows").cast("double"))
                    .alias("share")))
