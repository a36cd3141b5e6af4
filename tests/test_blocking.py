"""Backtested blocks against a plain loop over each source's payments."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.plans.blocking import block_starts

from .conftest import spark_rows, tables_dir

MINUTE = 60_000_000


def starts_in_order(times: list[int], length: int) -> list[int]:
    starts: list[int] = []
    for at in sorted(times):
        if not starts or at > starts[-1] + length:
            starts.append(at)
    return starts


@pytest.mark.parametrize(("folder", "minutes"), [("odd", 60), ("sf0.01", 60), ("sf0.01", 1)])
def test_blocks_of_flagged_sources(spark, folder, minutes):
    path, length = tables_dir(folder), minutes * MINUTE
    label = {r["transaction_id"]: r["is_attack"] for r in jobs.labels(spark, path).collect()}
    rows, flagged = defaultdict(list), defaultdict(list)
    for r in jobs.rule_verdicts(spark, path).withColumn("at", F.unix_micros("timestamp")).collect():
        if r["source_ip"] is not None and r["at"] is not None:
            rows[r["source_ip"]].append((r["at"], label.get(r["transaction_id"])))
            if r["is_fraud"]:
                flagged[r["source_ip"]].append(r["at"])
    expected = []
    for source, times in flagged.items():
        for start in starts_in_order(times, length):
            stopped = [attack for at, attack in rows[source] if start < at <= start + length]
            expected.append((source, start, len(stopped), stopped.count(True), stopped.count(False)))
    found = jobs.source_block_backtest(spark, path, minutes).withColumn("block_start", F.unix_micros("block_start"))
    assert expected and sorted(spark_rows(found)) == sorted(expected)


def test_long_chains_of_blocks(spark):
    rng = random.Random(5)
    # Made-up times: a source flagged all the time, one with pauses, and one whose times lie exactly a block apart.
    times = {"busy": [rng.randrange(3000) for _ in range(1500)], "pauses": [rng.randrange(100_000) for _ in range(900)],
             "edges": [0, 10, 60, 61, 121, 122, -1, -61]}
    flagged = spark.createDataFrame([(source, at) for source, own in times.items() for at in own], "source_ip string, at long")
    expected = {(source, at) for source, own in times.items() for at in starts_in_order(own, 60)}
    found = spark_rows(block_starts(flagged, 60))
    assert len(found) == len(expected) and set(found) == expected
    assert block_starts(flagged.limit(0), 60).isEmpty()
