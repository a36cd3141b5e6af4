"""Messages are accepted only when they are exactly one JSON object with a well-formed timestamp."""

from __future__ import annotations

import datetime as dt

import pytest

from cardwatch import jobs
from cardwatch.sources.messages import MESSAGE_SCHEMA, decode_messages

from .conftest import tables_dir

# Made up for the test.
GOOD = '{"transaction_id":"a","timestamp":"2024-05-06T00:00:00Z","amount":1.5}'
CASES = [(GOOD, None), (f" {GOOD}\n", None), (f"{GOOD} garbage", "not_json"), (GOOD + GOOD, "not_json"),
         (f"{GOOD},{GOOD}", "not_json"), (f'{GOOD},"x":1', "not_json"), (GOOD[:-1], "not_json"),
         (GOOD.replace('Z"', 'Z\\n"'), "bad_timestamp"), (GOOD.replace("1.5", "NaN"), "bad_amount"), ("", "empty")]


def test_only_one_object_is_accepted(spark):
    now = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    rows = [{"message_id": i, "publish_time": now, "data": bytearray(text.encode()), "attributes": None}
            for i, (text, _) in enumerate(CASES)]
    found = {r["message_id"]: r["error"] for r in decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert found == {i: error for i, (_, error) in enumerate(CASES)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_and_quarantined_messages_add_up(spark, folder):
    path = tables_dir(folder)
    decoded = jobs.decode_messages(spark, path)
    assert decoded.where("error is not null").count() == jobs.quarantine_messages(spark, path).count()
