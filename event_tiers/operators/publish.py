"""Publishing events as log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from event_tiers.functions.payload import encode_payload
from event_tiers.schemas import USER_EVENTS_TOPIC


def to_messages(events: DataFrame, topic: str = USER_EVENTS_TOPIC) -> DataFrame:
    """One message per event: null key, UTF-8 JSON value with epoch-second time, and the topic.

    A null user id is left out of the JSON.  Write the result with the Kafka
    sink (``key``, ``value``, ``topic``) or to a message folder as Parquet.
    """
    value = encode_payload(F.col("user_id"), F.col("event_type"), F.col("timestamp"), F.col("event_id"))
    return events.select(
        F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit(topic).alias("topic")
    )
