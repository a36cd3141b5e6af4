"""Loading, checking and storing the transaction table, with made-up rows and the shared tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cardwatch import jobs
from cardwatch.session import scratch_path
from cardwatch.sources.transactions import TXN_SCHEMA, read_transactions, validate_transactions

from .conftest import duck_for, normalized_rows, spark_rows, tables_dir

NOON = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("column, stored", [
    ("amount", "1"), ("amount", "cast(1 as float)"), ("status", "cast('approved' as binary)"),
    ("timestamp", "timestamp_ntz'2024-05-06 12:00:00'")])
def test_a_column_of_another_type_fails_the_job(spark, column, stored):
    path = scratch_path(spark, "transactions")
    spark.sql(f"select 'a' as transaction_id, {stored} as {column}").write.parquet(path)
    with pytest.raises(TypeError, match=column):
        read_transactions(spark, path)


def test_a_missing_column_reads_as_null(spark):
    path = scratch_path(spark, "transactions")
    spark.sql("select 'a' as transaction_id, 1.5D as amount, 7 as extra").write.parquet(path)
    loaded = read_transactions(spark, path)
    assert loaded.schema == TXN_SCHEMA
    assert spark_rows(loaded) == [("a", None, 1.5, None, None, None, None)]


def test_every_broken_rule_is_counted(spark):
    rows = [("a", NOON, 5.0, "shop", "card", "1.1.1.1", "approved"), ("a", NOON, 0.0, "shop ", "card", "1.1.1.1", "APPROVED"),
            ("b", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), -1.0, "shop", "card", "1.1.1.1\t", "declined"),
            (None, None, float("nan"), None, None, None, None), (None, NOON, None, "shop", "card", "1.1.1.1", "approved")]
    found = {r["rule"]: r["rows_failed"] for r in validate_transactions(spark.createDataFrame(rows, TXN_SCHEMA)).collect()}
    assert found == {"null_transaction_id": 2, "null_timestamp": 1, "null_amount": 1, "null_merchant_id": 1, "null_card_id": 1,
                     "null_source_ip": 1, "null_status": 1, "bad_status": 1, "bad_amount": 2, "zero_amount": 1, "time_outside": 1,
                     "untrimmed_text": 2, "repeated_id": 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_stored_table_holds_every_row_under_its_day(spark, folder):
    path = tables_dir(folder)
    want = duck_for(path).execute(
        "SELECT *, CAST(make_timestamp(epoch_us(\"timestamp\")) AS DATE) AS date FROM payment_txns").fetchall()
    assert normalized_rows(spark_rows(jobs.store_transactions_by_day(spark, path))) == normalized_rows(want)
