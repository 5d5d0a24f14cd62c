"""Decode and type message payloads with built-in JSON expressions.

A value becomes an event only when its bytes are valid UTF-8 holding one JSON
object.  Fields are typed by ``from_json`` against a fixed schema: field names
match case-sensitively, unknown fields are ignored, and a field of the wrong
type becomes null without touching the others.  Everything here is a Column
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from event_tiers.schemas import PAYLOAD

REQUIRED_FIELDS = ("event_id", "event_type", "timestamp")


def as_text(col: str | Column) -> Column:
    """Binary to text.  A plain cast never fails on bytes that are not UTF-8."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


#: Whole seconds beyond this do not fit a timestamp.
LAST_SECOND = 9_223_372_036_854
#: A field with a number of that length.  Led by the colon, it is not tried at every digit of an id.
LONG_NUMBER = r":\s*-?[0-9]{13}"
STRICT = {"allowSingleQuotes": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
#: Further ISO-8601 times with an offset: without seconds, with finer fractions, with offsets like +0100 and +01.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]"
ANY_OBJECT = T.StructType([T.StructField("event_id", T.StringType())])


def read_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``schema`` if ``text`` is valid UTF-8 holding exactly one JSON object, else null.

    ``from_json`` stops after the first value, so the text is read as the only
    element of an array: anything before or after the object then shows, unless
    the text closes the array itself.  So a text with a ``]`` must also be
    readable as the only field of an object.
    """
    wrapped = F.when(F.coalesce(F.is_valid_utf8(text), F.lit(False)), F.concat(F.lit("["), text, F.lit("]")))
    read = F.from_json(wrapped, T.ArrayType(schema), STRICT)
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), T.StructType([T.StructField("v", ANY_OBJECT)]), STRICT)
    alone = ~F.contains(text, F.lit("]")) | inside["v"].isNotNull()
    return F.transform(F.array(read), lambda found: F.when((F.size(found) == 1) & alone, found[0]))[0]


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 holding one JSON object, false otherwise (never null)."""
    return read_object(text, ANY_OBJECT).isNotNull()


def parse_payload(value: str | Column, schema: T.StructType = PAYLOAD) -> Column:
    """Type a binary payload against ``schema``; null when it is not one JSON object.

    A time is whole epoch seconds or ISO-8601 text with an offset.  Numbers of
    seconds that no timestamp can hold give null.
    """
    text = as_text(value)
    parsed = read_object(text, schema)
    if "timestamp" not in schema.names or schema["timestamp"].dataType != T.TimestampType():
        return parsed
    seconds = F.get_json_object(text, "$.timestamp").try_cast("decimal(38,0)")
    too_far = F.coalesce(text.rlike(LONG_NUMBER) & (F.abs(seconds) > LAST_SECOND), F.lit(False))
    raw = F.get_json_object(text, "$.timestamp")
    other_form = F.when(raw.rlike(ISO_TIME), F.try_to_timestamp(raw, F.lit(ISO_FORMAT)))
    fit = lambda p: (
        F.when(too_far & p.isNotNull(), p.withField("timestamp", F.lit(None).cast("timestamp")))
        .when(p.isNotNull() & p["timestamp"].isNull(), p.withField("timestamp", other_form))
        .otherwise(p)
    )
    return F.transform(F.array(parsed), fit)[0]


def raw_fields(value: str | Column, names) -> Column:
    """Each named top-level field as its JSON text, null when absent or JSON null; null when not one JSON object.

    Telling an absent field from a field of the wrong type needs the field read
    without a type, next to the typed read of :func:`parse_payload`.
    """
    return read_object(as_text(value), T.StructType([T.StructField(n, T.StringType()) for n in names]))


def event_date(ts: str | Column) -> Column:
    """UTC date of an event time (the session time zone must be UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def epoch_seconds(ts: str | Column) -> Column:
    """Event time as whole epoch seconds, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


# Canonical UUID text: 8-4-4-4-12 lower-case hexadecimal digits.
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def is_canonical_uuid(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(CANONICAL_UUID)


def encode_payload(user_id: Column, event_type: Column, ts: Column, event_id: Column) -> Column:
    """One JSON object per row as UTF-8 bytes; time in epoch seconds, null fields left out."""
    return F.to_json(
        F.struct(
            user_id.alias("user_id"),
            event_type.alias("event_type"),
            epoch_seconds(ts).alias("timestamp"),
            event_id.alias("event_id"),
        )
    ).cast("binary")
