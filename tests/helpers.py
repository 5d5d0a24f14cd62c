"""Building small envelope tables for tests."""

from __future__ import annotations

import datetime as dt

from event_tiers.schemas import ENVELOPE

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def minute(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def payload(event_id: str | None, event_time_min: float | None, event_type: str = "click", user_id=7) -> bytes:
    parts = []
    if user_id is not None:
        parts.append(f'"user_id": {user_id}')
    if event_type is not None:
        parts.append(f'"event_type": "{event_type}"')
    if event_time_min is not None:
        parts.append(f'"timestamp": {int(minute(event_time_min).timestamp())}')
    if event_id is not None:
        parts.append(f'"event_id": "{event_id}"')
    return ("{" + ", ".join(parts) + "}").encode()


def messages(spark, rows):
    """rows: (value bytes, partition, offset, broker minute)."""
    data = [
        (None, v, "user_events", p, o, minute(b), 0) for (v, p, o, b) in rows
    ]
    return spark.createDataFrame(data, ENVELOPE)
