"""The stored monitor, merged batch by batch, equals the monitor over all rows."""

from __future__ import annotations

import pytest

from cardwatch import jobs
from cardwatch.operators.monitor import card_testing_monitor
from cardwatch.sources.transactions import read_transactions

from .conftest import normalized_rows, spark_rows, tables_dir


def _same(a, b):
    assert normalized_rows(spark_rows(a)) == normalized_rows(spark_rows(b))


@pytest.mark.parametrize("cutoff", ["2024-05-06 00:10:00", "2024-05-06 00:20:00"])
def test_refresh_equals_full_monitor(spark, cutoff):
    path = tables_dir("odd")
    _same(jobs.monitor_table_refresh(spark, path, cutoff),
          card_testing_monitor(read_transactions(spark, path + "/payment_txns.parquet")))
