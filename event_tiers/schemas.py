"""Schemas of the message log and of the three tiers."""

from pyspark.sql import types as T

# The columns a message-log source (Kafka and its file stand-in) delivers.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The four fields a user event payload carries; timestamps are epoch seconds.
PAYLOAD = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
    ]
)

# Silver: the payload plus its UTC event date, the partition column.
SILVER = T.StructType(list(PAYLOAD.fields) + [T.StructField("event_date", T.DateType())])
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Gold as stored: counts per window and type, tagged with the micro-batch that wrote them.
GOLD = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]
)
GOLD_HISTORY = T.StructType(list(GOLD.fields) + [T.StructField("batch_id", T.LongType())])

# Gold kept up to date by changes: each row also tells the count that it replaces.
GOLD_CHANGES = T.StructType([*GOLD.fields, T.StructField("previous_count", T.LongType()), T.StructField("batch_id", T.LongType())])

# Gold history written by several counting queries.
WINDOW_SNAPSHOTS = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]
)

# Saved positions of ingest queries, one row per query, batch and partition.
CHECKPOINT_OFFSETS = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed", T.BooleanType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

# The event-type catalog.
EVENT_TYPES = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("introduced_on", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

# Bronze with audit columns.
BRONZE_AUDITED = T.StructType(
    list(ENVELOPE.fields)
    + [T.StructField("ingested_at", T.TimestampType()), T.StructField("source", T.StringType())]
)

# Quarantined messages: position, broker time, raw value and the reasons for rejection.
QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

USER_EVENTS_TOPIC = "user_events"
