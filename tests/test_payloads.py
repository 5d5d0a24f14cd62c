"""Typing payloads: each change to a valid payload and what it parses to."""

from pyspark.sql import functions as F

from event_tiers.operators.events import parse_messages, valid_events
from event_tiers.operators.quality import checked_messages, rejection_reasons, validation_status
from tests.helpers import messages

# Payloads made up for the test, one per edge case.
CASES = [
    (b'{"user_id": 7, "event_type": "click", "timestamp": 1704067200, "event_id": "a"}', (7, "click", 1704067200, "a")),
    (b'{"user_id": 7, "event_type": "click", "timestamp": "2024-01-01T02:00:00+02:00", "event_id": "b"}', (7, "click", 1704067200, "b")),
    (b'{"user_id": 7, "event_type": "click", "timestamp": 1704067200.5, "event_id": "c"}', (7, "click", None, "c")),
    (b'{"user_id": 7, "event_type": "click", "timestamp": "1704067200", "event_id": "d"}', (7, "click", None, "d")),
    (b'{"user_id": "7", "event_type": "click", "timestamp": 1704067200, "event_id": "e"}', (None, "click", 1704067200, "e")),
    (b'{"user_id": 3000000000, "event_type": "click", "timestamp": 1704067200, "event_id": "f"}', (None, "click", 1704067200, "f")),
    (b'{"USER_ID": 7, "event_type": "click", "timestamp": 1704067200, "event_id": "g"}', (None, "click", 1704067200, "g")),
    (b'{"user_id": 7, "event_type": "click", "timestamp": 1704067200, "event_id": 101}', (7, "click", 1704067200, "101")),
    (b'{"user_id": 7, "event_type": " Click", "timestamp": 1704067200, "event_id": ""}', (7, " Click", 1704067200, "")),
    (b'{"user_id": 7, "event_type": "click", "timestamp": 1704067200, "event_id": "h", "extra": [1]}', (7, "click", 1704067200, "h")),
    (b'{"user_id": 7, "event_type": "cl', (None, None, None, None)),
    (b"plain text", (None, None, None, None)),
    (b"null", (None, None, None, None)),
    (b'[{"user_id": 7, "event_type": "click", "timestamp": 1704067200, "event_id": "i"}]', (None, None, None, None)),
    (b'{"user_id": 7, "event_type": "cl\xffck", "timestamp": 1704067200, "event_id": "j"}', (None, None, None, None)),
    (b"", (None, None, None, None)),
    (b"{}", (None, None, None, None)),
]


def test_each_edge_case_parses_as_specified(spark):
    df = messages(spark, [(v, 0, i, 0) for i, (v, _) in enumerate(CASES)])
    parsed = parse_messages(df).select(
        "offset", "user_id", "event_type", F.unix_seconds("timestamp").alias("ts"), "event_id"
    )
    got = {r["offset"]: (r["user_id"], r["event_type"], r["ts"], r["event_id"]) for r in parsed.collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, (CASES[i][0], got[i], want)


def test_millisecond_time_is_kept_far_in_the_future(spark):
    df = messages(spark, [(b'{"user_id": 1, "event_type": "view", "timestamp": 1704067200000, "event_id": "m"}', 0, 0, 0)])
    row = valid_events(df).select(F.year("timestamp").alias("y")).first()
    assert row["y"] > 50000


def test_status_and_reasons(spark):
    values = [
        b'{"user_id": 7, "event_type": "click", "timestamp": 1704067200, "event_id": "a"}',
        b"not json",
        b'{"user_id": 7, "event_type": "click", "timestamp": "n/a", "event_id": "b"}',
        b'{"user_id": "x", "event_type": null, "timestamp": 1704067200}',
    ]
    df = messages(spark, [(v, 0, i, 0) for i, v in enumerate(values)])
    checked = checked_messages(df, keep=())
    status = {r["offset"]: (r["status"], r["user_status"]) for r in validation_status(checked).collect()}
    assert status == {
        0: ("ok", "ok"),
        1: ("malformed", None),
        2: ("mistyped", "ok"),
        3: ("missing", "mistyped"),
    }
    reasons = {
        r["offset"]: r["reasons"] for r in checked.select("offset", rejection_reasons(checked).alias("reasons")).collect()
    }
    assert reasons[0] == []
    assert reasons[1] == ["malformed"]
    assert reasons[2] == ["invalid:timestamp"]
    assert reasons[3] == ["missing:event_id", "missing:event_type"]
