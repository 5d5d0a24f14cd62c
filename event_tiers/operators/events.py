"""From log rows to typed events: parse, require fields, keep the first delivery.

These are the Silver transforms.  Parsing happens once per row, before any
shuffle; de-duplication is a partial (map-side) then final aggregate on the id,
so a hot id is reduced inside each task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from event_tiers.functions.payload import REQUIRED_FIELDS, event_date, parse_payload
from event_tiers.schemas import PAYLOAD, SILVER_COLUMNS, USER_EVENTS_TOPIC

PARSED_COLUMNS = [
    "partition",
    "offset",
    "broker_time",
    "user_id",
    "event_type",
    "timestamp",
    "event_id",
    "event_date",
]


def topic_rows(messages: DataFrame, topic: str = USER_EVENTS_TOPIC) -> DataFrame:
    """The log rows of one topic."""
    return messages.where(F.col("topic") == F.lit(topic))


def parse_messages(
    messages: DataFrame,
    schema: T.StructType = PAYLOAD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One typed row per log row: position, broker time, payload fields and event date.

    ``keep`` names envelope columns to carry along (such as ``value``).  The
    payload is parsed once: the parsed struct is expanded through a generator,
    which later filters on its fields cannot be pushed beneath, so they never
    repeat the parse.
    """
    carried = [F.col(c) for c in ("partition", "offset")]
    carried.append(F.col("timestamp").alias("broker_time"))
    carried.extend(F.col(c) for c in keep)
    parsed = messages.select(*carried, F.inline(F.array(parse_payload("value", schema))))
    fields = [f.name for f in schema.fields]
    ts = "timestamp" if "timestamp" in fields else None
    date = event_date(ts) if ts else F.lit(None).cast("date")
    return parsed.select(
        "partition", "offset", "broker_time", *keep, *fields, date.alias("event_date")
    )


def require_fields(parsed: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """Rows carrying every required field.  Empty strings and a null user pass."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return parsed.where(cond)


def valid_events(messages: DataFrame, schema: T.StructType = PAYLOAD, keep=()) -> DataFrame:
    """Parsed user event messages with the required fields present, copies kept."""
    return require_fields(parse_messages(topic_rows(messages), schema, keep))


def first_delivery(
    events: DataFrame,
    key: str = "event_id",
    order: tuple[str, ...] = ("broker_time", "partition", "offset"),
    **aggregates: Column,
) -> DataFrame:
    """One row per ``key``: the copy earliest by ``order`` wins.

    The minimum of a struct led by the ordering columns picks the winner
    deterministically; it aggregates partially before the shuffle, so repeated
    ids shrink to one row per task.  All null keys form one group.
    ``aggregates`` over all copies of a key replace the columns of these names.
    """
    others = [c for c in events.columns if c != key and c not in order and c not in aggregates]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others]))
    more = [value.alias(name) for name, value in aggregates.items()]
    return events.groupBy(key).agg(best.alias("_w"), *more).select(key, "_w.*", *aggregates)


def first_delivered_events(messages: DataFrame) -> DataFrame:
    """The batch de-duplication of valid user events, with log positions."""
    winners = first_delivery(valid_events(messages))
    return winners.select(
        "event_id", "user_id", "event_type", "timestamp", "event_date", "partition", "offset"
    )


def to_silver(events: DataFrame) -> DataFrame:
    """Silver's columns in Silver's order."""
    return events.select(*SILVER_COLUMNS)
