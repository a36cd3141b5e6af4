"""Streams processed in several micro-batches and restarts equal the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators.metrics import minute_metrics
from cardwatch.operators.monitor import card_testing_monitor
from cardwatch.sources.messages import  decode_messages, read_messages

from .conftest import normalized_rows, spark_rows, tables_dir


def _land(table_path: str, folder: str, parts: int, start: int, stop: int) -> None:
    """Write row slices [start, stop) of `parts` equal slices as separate files, in order."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _same(a, b):
    assert normalized_rows(spark_rows(a)) == normalized_rows(spark_rows(b))


def _message(number: int, second: int, transaction: str | None) -> tuple:
    """A made-up message; without a transaction its payload is broken."""
    at = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    data = f'{{"transaction_id":"{transaction}","amount":5}}' if transaction else "{"
    return number, at, bytearray(data.encode()), None


def test_messages_of_one_file_are_decoded_by_several_tasks(spark):
    day = jobs.stream_ingest(spark, tables_dir("odd")).where("date = '2024-05-06'")
    assert day.select(F.input_file_name()).distinct().count() == spark.sparkContext.defaultParallelism > 1
