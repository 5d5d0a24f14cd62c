"""Payloads that only look like an event, a JSON object or a time; all are made up for the test."""

import os
import shutil

import pytest

from event_tiers.operators.events import parse_messages
from event_tiers.operators.quality import checked_messages, split_quarantine, validation_status
from event_tiers.plans import streams
from tests.helpers import messages

GOOD = '{"user_id": 7, "event_type": "click", "timestamp": 1704067260, "event_id": "e"}'
NOT_AN_OBJECT = [GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), "[1]", "null", "", "{"]
NOT_AN_OBJECT += [GOOD + "] junk", GOOD + "],[1", GOOD + "} junk", GOOD + '],"v":[', '{"a": [1]}] x']
NOT_A_TIME = ['"2026"', '"123456"', '"10:00"', '"2026-03-01T10:00:00"', "1704067260000000", "1.5", '"n/a"', '"2026-03-01T10:00"', '"2026-02-30T10:00Z"']


@pytest.mark.parametrize("text", NOT_AN_OBJECT)
def test_only_one_json_object_is_an_event(spark, text):
    log = messages(spark, [(text.encode(), 0, 0, 0)])
    row = parse_messages(log).first()
    assert (row["user_id"], row["event_type"], row["timestamp"], row["event_id"]) == (None,) * 4
    assert "malformed" in str(validation_status(checked_messages(log)).first())


@pytest.mark.parametrize("value", NOT_A_TIME)
def test_other_values_are_no_times(spark, value):
    row = parse_messages(messages(spark, [(GOOD.replace("1704067260", value).encode(), 0, 0, 0)])).first()
    assert row["timestamp"] is None and row["event_id"] == "e"


def test_whole_seconds_and_times_with_an_offset(spark):
    forms = ["02:01:00+02:00", "00:01:00.000000Z", "00:01Z", "01:01:00+0100", "01:01:00+01", "00:01:00.123456789Z"]
    texts = [GOOD, *[GOOD.replace("1704067260", f'"2024-01-01T{form}"') for form in forms]]
    rows = parse_messages(messages(spark, [(t.encode(), 0, i, 0) for i, t in enumerate(texts)]))
    assert [r[0] for r in rows.selectExpr("unix_seconds(timestamp)").collect()] == [1704067260] * len(texts)


def test_closed_brackets_inside_an_event(spark):
    texts = [GOOD.replace('"e"', '"e]"'), GOOD[:-1] + ', "props": {"a": [1, 2]}}']
    log = messages(spark, [(t.encode(), 0, i, 0) for i, t in enumerate(texts)])
    assert {r["event_id"] for r in parse_messages(log).collect()} == {"e]", "e"}
    assert {r["status"] for r in validation_status(checked_messages(log)).collect()} == {"ok"}


@pytest.mark.parametrize("text", [GOOD + "] junk", GOOD + "],[1"])
def test_quarantine_calls_text_after_the_object_malformed(spark, text):
    _, rejected = split_quarantine(messages(spark, [(text.encode(), 0, 0, 0)]))
    assert rejected.first()["reasons"] == ["malformed"]


@pytest.mark.parametrize("job", [streams.bronze_ingest, streams.incremental_silver_feed, streams.quarantine_events])
def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch, job):
    for name in ("messages", "stored_events"):
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copy(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet/part-0.parquet")
    assert job(spark, scratch).count() == job(spark, small_dir).count() > 0
