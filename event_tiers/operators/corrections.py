"""Corrections of stored events: misread times, repeated ids, late-known fields and second chances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from event_tiers.functions.payload import as_text, event_date, raw_fields
from event_tiers.operators.events import first_delivery, parse_messages, require_fields, valid_events
from event_tiers.schemas import PAYLOAD, SILVER_COLUMNS

#: The payload with the fields that newer producers add.
WIDE_PAYLOAD = T.StructType(
    [
        *PAYLOAD.fields,
        T.StructField("session_id", T.StringType()),
        T.StructField("props", T.StructType([T.StructField("page", T.StringType()), T.StructField("ref", T.StringType())])),
    ]
)


def true_time(timestamp: Column) -> Column:
    """Times in January 1970, from the 2nd on, are epoch seconds that were read as milliseconds."""
    misread = (timestamp >= F.lit("1970-01-02").cast("timestamp")) & (timestamp < F.lit("1970-02-01").cast("timestamp"))
    return F.when(misread, F.timestamp_micros(F.unix_micros(timestamp) * 1000)).otherwise(timestamp)


def with_true_times(stored: DataFrame) -> DataFrame:
    """Silver rows with corrected times and dates; ``old_date`` is the date they are stored under."""
    fixed = stored.withColumn("old_date", F.col("event_date")).withColumn("timestamp", true_time(F.col("timestamp")))
    return fixed.withColumn("event_date", event_date("timestamp"))


def earliest_event(rows: DataFrame) -> DataFrame:
    """One Silver row per id: the earliest, then the lowest type, then the lowest user with null last."""
    first = F.min(F.struct("timestamp", "event_type", F.col("user_id").isNull().alias("no_user"), "user_id", "event_date"))
    return rows.groupBy("event_id").agg(first.alias("e")).select("event_id", "e.*").select(*SILVER_COLUMNS)


def latest_event(messages: DataFrame) -> DataFrame:
    """One Silver row per id with a plausible time: what its latest delivery says."""
    rows = valid_events(messages).where("timestamp >= '2000-01-01' and timestamp < '2100-01-01'")
    last = F.max(F.struct("broker_time", "partition", "offset", "user_id", "event_type", "timestamp", "event_date"))
    return rows.groupBy("event_id").agg(last.alias("e")).select("event_id", "e.*").select(*SILVER_COLUMNS)


def of_user(messages: DataFrame, user_id: int) -> DataFrame:
    """The log rows with ``named``: true if their key or payload names the user, false if they name nobody, else null."""
    user = raw_fields("value", ["user_id"])
    key = as_text("key")
    named = F.when((key == str(user_id)) | (user["user_id"] == str(user_id)), True)
    return messages.withColumn("named", named.when(key.isNull() & user.isNotNull() & user["user_id"].isNull(), False))


def late_known_fields(messages: DataFrame) -> DataFrame:
    """event_id, event_date and the fields of newer producers, from the first delivery of each valid event."""
    rows = valid_events(messages, WIDE_PAYLOAD)
    rows = rows.select("event_id", "broker_time", "partition", "offset", "event_date", "session_id", "props.page", "props.ref")
    return first_delivery(rows).select("event_id", "event_date", "session_id", "page", "ref")


def loose_time(value: str | Column) -> Column:
    """Epoch seconds given as a number with a fraction, or as text of up to ten digits and perhaps a fraction."""
    text = as_text(value)
    number = F.from_json(text, "timestamp double")["timestamp"]
    digits = F.regexp_extract(F.get_json_object(text, "$.timestamp"), r"^([0-9]{1,10})(\.[0-9]+)?$", 1)
    seconds = F.when(number.isNull() & (digits != ""), digits.cast("long")).when((number >= 0) & (number < 1e10), F.floor(number))
    return F.timestamp_seconds(seconds)


def recoverable(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages that are events once their time is read by :func:`loose_time`, copies kept."""
    rows = parse_messages(quarantined, keep=("value",))
    rows = rows.withColumn("timestamp", F.coalesce("timestamp", loose_time("value"))).drop("value")
    return require_fields(rows.withColumn("event_date", event_date("timestamp")))
