"""Reports over the raw message log and the saved ingest positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from event_tiers.operators import audit, delays, events, log, payload_types, quality
from event_tiers.plans.tables import load
from event_tiers.schemas import USER_EVENTS_TOPIC


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "messages")


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value as text next to the log position, for every stored row."""
    return log.decode_envelope(messages(spark, tables_dir))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user event payload typed against the four-field schema, one row per log row."""
    return events.parse_messages(events.topic_rows(messages(spark, tables_dir)))


def required_fields_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages carrying an event id, type and time; repeats kept."""
    return events.valid_events(messages(spark, tables_dir))


def dedup_events_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id among valid messages; the first delivery wins."""
    return events.first_delivered_events(messages(spark, tables_dir))


def batch_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct events per 10-minute window and type."""
    from event_tiers.operators.windows import window_counts

    # Only the ordering columns and what is counted travel through the de-duplication shuffle.
    valid = events.valid_events(messages(spark, tables_dir)).select(
        "event_id", "broker_time", "partition", "offset", "event_type", "timestamp"
    )
    return window_counts(events.first_delivery(valid))


def payload_validation_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ok, malformed, missing or mistyped per distinct message, and the user id's state."""
    checked = quality.checked_messages(messages(spark, tables_dir), keep=())
    return quality.distinct_positions(quality.validation_status(checked), ("partition", "offset"))


def next_offsets_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First offset held and next offset to read, per topic partition."""
    return log.next_offsets(messages(spark, tables_dir))


def consumer_lag(
    spark: SparkSession, tables_dir: str, query_name: str = "bronze_ingest", topic: str = USER_EVENTS_TOPIC
) -> DataFrame:
    """How far the stopped ingest is behind, per partition."""
    return log.consumer_lag(
        messages(spark, tables_dir), load(spark, tables_dir, "checkpoint_offsets"), query_name, topic
    )


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, messages, gaps, copies, time range and share per topic partition."""
    return log.partition_offset_summary(messages(spark, tables_dir))


def bronze_replay_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log positions stored more than once."""
    return log.replay_copies(messages(spark, tables_dir))


def topic_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and payload bytes per topic and broker minute."""
    return log.topic_throughput(messages(spark, tables_dir), "minute")


def payload_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payload size profile of user event messages."""
    return log.payload_size_profile(messages(spark, tables_dir))


def ingest_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel from stored rows to distinct, valid messages and distinct ids."""
    return log.ingest_funnel(messages(spark, tables_dir))


def malformed_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, rejected and malformed payloads per broker hour."""
    return log.malformed_rate(messages(spark, tables_dir), "hour")


def payload_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per broker day and set of top-level JSON field names."""
    return log.payload_field_drift(messages(spark, tables_dir))


def arrival_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker time minus event time, per event type."""
    return delays.arrival_delay_stats(messages(spark, tables_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay quantiles per event type."""
    return delays.arrival_delay_quantiles(messages(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and share of messages arriving over 10 minutes late."""
    return delays.late_arrival_report(messages(spark, tables_dir))


def late_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages a 10-minute watermark drops under hourly delivery."""
    return delays.late_rows_hourly(messages(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once."""
    return audit.redelivery_report(messages(spark, tables_dir))


def conflicting_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids carried with different contents."""
    return audit.conflicting_event_ids(messages(spark, tables_dir))


def unknown_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types of valid messages that are not active in the catalog."""
    return audit.unknown_event_types(messages(spark, tables_dir), load(spark, tables_dir, "event_types"))


def malformed_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose event id is not canonical UUID text."""
    return audit.malformed_event_ids(messages(spark, tables_dir))


def new_events_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated valid events whose (event_id, event_date) Silver does not hold."""
    candidates = events.to_silver(events.first_delivered_events(messages(spark, tables_dir)))
    return audit.new_events(candidates, load(spark, tables_dir, "stored_events"))


def silver_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: (id, date) pairs only in the log, only in Silver, or in both."""
    return audit.silver_log_reconciliation(messages(spark, tables_dir), load(spark, tables_dir, "stored_events"))


def event_time_skew_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker time less event time per log partition and broker hour, to spot bad clocks."""
    return delays.event_time_skew(messages(spark, tables_dir))


def payload_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day, the JSON types of every payload field, nested ones included."""
    return payload_types.payload_field_types(load(spark, tables_dir, "messages"))
