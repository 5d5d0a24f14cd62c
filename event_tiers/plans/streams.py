"""Streaming jobs over a tables folder, each run as a bounded ``availableNow`` stream.

Every run writes its tables and checkpoints to a fresh folder under the
session's shared checkpoint folder and returns what it wrote, read back.
The log is streamed from the ``messages`` table file through its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tiers.operators import activity, events, log
from event_tiers.operators.publish import to_messages
from event_tiers.operators.windows import roll_up_history
from event_tiers.plans.tables import load, table_path
from event_tiers.schemas import (
    QUARANTINE,
    BRONZE_AUDITED,
    ENVELOPE,
    GOLD_HISTORY,
    PAYLOAD,
    SILVER,
    SILVER_COLUMNS,
    USER_EVENTS_TOPIC,
)
from event_tiers.session import new_run_dir, use_utc
from event_tiers.sources.log import stream_log
from event_tiers.sources.tables import (
    append,
    compact,
    read_table,
    replace_partitions,
    stream_table,
    table_exists,
)
from event_tiers.streaming.bronze import ENVELOPE_COLUMNS, bronze_writer, resume_from_saved
from event_tiers.streaming.feed import feed_writer
from event_tiers.streaming.gold import closed_windows_writer, gold_writer, serve_gold
from event_tiers.streaming.quarantine import quarantine_writer
from event_tiers.streaming.runner import run_available_now
from event_tiers.streaming.silver import dedup_writer, silver_writer


def streamed(tables_dir: str, name: str) -> str:
    """A table's path as a stream source takes it: a pattern finds one file as well as a folder of files."""
    return f"{tables_dir}/{name}.parque[t]"


def _log_stream(spark: SparkSession, tables_dir: str, topic: str | None = USER_EVENTS_TOPIC) -> DataFrame:
    return stream_log(spark, streamed(tables_dir, "messages"), topic=topic)


def _stored_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, streamed(tables_dir, "stored_events"), SILVER)


def _empty_or_read(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land topic user_events in a new Bronze table, once per log position."""
    use_utc(spark)
    run = new_run_dir(spark, "bronze_ingest")
    run_available_now(bronze_writer(spark, _log_stream(spark, tables_dir), f"{run}/bronze", f"{run}/_checkpoint"))
    return _empty_or_read(spark, f"{run}/bronze", ENVELOPE).select(*ENVELOPE_COLUMNS)


def bronze_audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with the time each micro-batch was written and the topic it came from."""
    use_utc(spark)
    run = new_run_dir(spark, "bronze_audit_columns")
    writer = bronze_writer(
        spark, _log_stream(spark, tables_dir), f"{run}/bronze", f"{run}/_checkpoint", audit_source=USER_EVENTS_TOPIC
    )
    run_available_now(writer)
    return _empty_or_read(spark, f"{run}/bronze", BRONZE_AUDITED)


def bronze_resume_from_checkpoint(
    spark: SparkSession, tables_dir: str, query_name: str = "bronze_ingest", topic: str = USER_EVENTS_TOPIC
) -> DataFrame:
    """Resume the stopped Bronze ingest from its saved positions, saving new ones per batch."""
    use_utc(spark)
    run = new_run_dir(spark, "bronze_resume")
    saved = log.saved_positions(load(spark, tables_dir, "checkpoint_offsets"), query_name, topic)
    stream = resume_from_saved(_log_stream(spark, tables_dir, topic), saved)
    writer = bronze_writer(
        spark, stream, f"{run}/bronze", f"{run}/_checkpoint", offsets_path=f"{run}/offsets", query_name=query_name
    )
    run_available_now(writer)
    return _empty_or_read(spark, f"{run}/bronze", ENVELOPE).select(*ENVELOPE_COLUMNS)


def single_hop_ingest(spark: SparkSession, tables_dir: str, schema=None) -> DataFrame:
    """Messages straight to de-duplicated typed events, with no required-field filter."""
    use_utc(spark)
    run = new_run_dir(spark, "single_hop_ingest")
    writer = dedup_writer(
        spark, _log_stream(spark, tables_dir), f"{run}/events", f"{run}/_checkpoint", schema=schema or PAYLOAD,
        required=False, columns=tuple(SILVER_COLUMNS),
    )
    run_available_now(writer)
    return _empty_or_read(spark, f"{run}/events", SILVER).select(*SILVER_COLUMNS)


def stream_bronze_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, Silver and Gold as three chained streams from empty tables; the served counts."""
    use_utc(spark)
    run = new_run_dir(spark, "bronze_to_gold")
    bronze, silver, gold = f"{run}/bronze", f"{run}/silver", f"{run}/gold"
    run_available_now(bronze_writer(spark, _log_stream(spark, tables_dir), bronze, f"{run}/_checkpoints/bronze"))
    if not table_exists(spark, bronze):
        return spark.createDataFrame([], GOLD_HISTORY).drop("batch_id")
    bronze_stream = stream_table(spark, bronze, ENVELOPE)
    run_available_now(silver_writer(spark, bronze_stream, silver, f"{run}/_checkpoints/silver"), source=bronze)
    if not table_exists(spark, silver):
        return spark.createDataFrame([], GOLD_HISTORY).drop("batch_id")
    run_available_now(gold_writer(stream_table(spark, silver, SILVER), gold, f"{run}/_checkpoints/gold"), source=silver)
    return serve_gold(spark, gold)


def gold_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver events counted per 10-minute window and type as a stream; the served counts."""
    use_utc(spark)
    run = new_run_dir(spark, "gold_window_counts")
    run_available_now(gold_writer(_stored_stream(spark, tables_dir), f"{run}/gold", f"{run}/_checkpoint"))
    return serve_gold(spark, f"{run}/gold")


def gold_complete_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as full snapshots: every micro-batch appends all window counts seen so far."""
    use_utc(spark)
    run = new_run_dir(spark, "gold_complete_snapshots")
    writer = gold_writer(_stored_stream(spark, tables_dir), f"{run}/gold", f"{run}/_checkpoint", mode="complete")
    run_available_now(writer)
    return read_table(spark, f"{run}/gold", GOLD_HISTORY)


def closed_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows closed by a 10-minute watermark, each emitted once (append mode)."""
    use_utc(spark)
    run = new_run_dir(spark, "closed_window_counts")
    run_available_now(closed_windows_writer(_stored_stream(spark, tables_dir), f"{run}/gold", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/gold").select("window_start", "window_end", "event_type", "event_count")


def incremental_silver_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored Silver row delivered once by a checkpointed stream."""
    use_utc(spark)
    run = new_run_dir(spark, "incremental_silver_feed")
    run_available_now(feed_writer(_stored_stream(spark, tables_dir), f"{run}/feed", f"{run}/_checkpoint"))
    return spark.read.schema(SILVER).parquet(f"{run}/feed").select(*SILVER_COLUMNS)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily metric (events per date and type) written as a table and read back."""
    use_utc(spark)
    run = new_run_dir(spark, "daily_metrics")
    append(activity.daily_metrics(load(spark, tables_dir, "stored_events")), f"{run}/daily_metrics")
    return spark.read.parquet(f"{run}/daily_metrics")


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users per date, merged from one stored sketch a date."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'user_sketches')}/sketches"
    append(activity.daily_user_sketches(load(spark, tables_dir, "stored_events")), path)
    return activity.rolling_active_users(spark.read.schema("event_date date, users binary").parquet(path))


def gold_history_rollup(spark: SparkSession, tables_dir: str, keep: int = 10) -> DataFrame:
    """The Gold history written anew with one base per counting query below its latest batches."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'gold_rollup')}/gold"
    rolled = roll_up_history(load(spark, tables_dir, "window_snapshots"), keep)
    append(rolled, path)
    return spark.read.schema(rolled.schema).parquet(path)


def publish_events_as_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events written as messages to a message folder (key, value, topic), read back."""
    use_utc(spark)
    from event_tiers.sources.log import publish_folder

    run = new_run_dir(spark, "publish_events")
    publish_folder(to_messages(load(spark, tables_dir, "stored_events")), f"{run}/messages")
    return spark.read.parquet(f"{run}/messages").select("key", "value", "topic")


def silver_backfill_dates(
    spark: SparkSession, tables_dir: str, first: str = "2026-03-10", last: str = "2026-03-12"
) -> DataFrame:
    """Silver with chosen dates rebuilt from the log in batch; other dates untouched."""
    use_utc(spark)
    run = new_run_dir(spark, "silver_backfill")
    rebuilt = events.to_silver(events.first_delivered_events(load(spark, tables_dir, "messages")))
    chosen = F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    replace_partitions(
        spark, rebuilt, table_path(tables_dir, "stored_events"), f"{run}/silver", "event_date", chosen, SILVER
    )
    return read_table(spark, f"{run}/silver", SILVER).select(*SILVER_COLUMNS)


def compact_silver_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rewritten into few large files per date partition, rows unchanged."""
    use_utc(spark)
    run = new_run_dir(spark, "compact_silver")
    return compact(spark, table_path(tables_dir, "stored_events"), f"{run}/silver", "event_date", SILVER)


def refine_with_quarantine(spark: SparkSession, tables_dir: str, run: str, silver: str) -> tuple[DataFrame, DataFrame]:
    """Bronze and quarantine after one run: the log lands in Bronze, which feeds both Silver and quarantine.

    Each of the three streams has a checkpoint of its own below ``run``; valid
    events are merged into the table at ``silver``.
    """
    bronze, quarantine = f"{run}/bronze", f"{run}/quarantine"
    run_available_now(bronze_writer(spark, _log_stream(spark, tables_dir), bronze, f"{run}/_checkpoints/bronze"))
    if table_exists(spark, bronze):
        landed = stream_table(spark, bronze, ENVELOPE)
        run_available_now(silver_writer(spark, landed, silver, f"{run}/_checkpoints/silver"), source=bronze)
        run_available_now(quarantine_writer(spark, landed, quarantine, f"{run}/_checkpoints/quarantine"))
    return _empty_or_read(spark, bronze, ENVELOPE), _empty_or_read(spark, quarantine, QUARANTINE)


def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become events, with their reasons; the valid ones go on to Silver."""
    use_utc(spark)
    run = new_run_dir(spark, "quarantine")
    return refine_with_quarantine(spark, tables_dir, run, f"{run}/silver")[1]
