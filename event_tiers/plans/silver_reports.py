"""Reports over the stored Silver table and the event-type catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from event_tiers.operators import activity, quality, windows
from event_tiers.plans.tables import load

MARCH_2026 = (dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with a stored event, per date."""
    return activity.daily_active_users(load(spark, tables_dir, "stored_events"))


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: stored events, and the clicks, views and purchases among them."""
    return activity.user_daily_activity(load(spark, tables_dir, "stored_events"))


def top_users_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most active users of each day."""
    return activity.top_users_per_day(load(spark, tables_dir, "stored_events"), k)


def event_type_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each stored event type within its day."""
    return activity.event_type_share_daily(load(spark, tables_dir, "stored_events"))


def purchase_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who viewed on a date, how many also purchased that date."""
    return activity.purchase_conversion_daily(load(spark, tables_dir, "stored_events"))


def new_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users (first stored date) and active users per date."""
    return activity.new_users_daily(load(spark, tables_dir, "stored_events"))


def user_event_history(spark: SparkSession, tables_dir: str, user_id: int = 4242) -> DataFrame:
    """One user's stored events in time order (by default the busiest user)."""
    return activity.user_event_history(load(spark, tables_dir, "stored_events"), user_id)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per day from a fixed-size sketch per day."""
    return activity.approx_daily_active_users(load(spark, tables_dir, "stored_events"))


def category_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per day and catalog category."""
    return activity.category_daily_counts(
        load(spark, tables_dir, "stored_events"), load(spark, tables_dir, "event_types")
    )


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per one-hour window and type."""
    return windows.window_counts(load(spark, tables_dir, "stored_events"), duration="1 hour")


def batch_gold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per 10-minute window and type, in batch."""
    return windows.window_counts(load(spark, tables_dir, "stored_events"))


def zero_filled_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 10-minute window of March 2026 for every stored type, zero where empty."""
    start, end = MARCH_2026
    return windows.zero_filled_window_counts(load(spark, tables_dir, "stored_events"), start, end)


def business_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored Silver table failing each named rule."""
    rows = quality.stored_event_rules(
        load(spark, tables_dir, "stored_events"), load(spark, tables_dir, "event_types")
    )
    return quality.evaluate_rules(rows, quality.default_rules())


def table_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n stored rows ordered by event id, date and time."""
    from event_tiers.operators.preview import preview

    return preview(load(spark, tables_dir, "stored_events"), ("event_id", "event_date", "timestamp"), n)


def silver_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, null users and time range of each date partition."""
    return activity.silver_partition_profile(load(spark, tables_dir, "stored_events"))


def stored_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored under more than one date."""
    return activity.stored_duplicate_ids(load(spark, tables_dir, "stored_events"))


def gold_serve_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current count per counting query, window and type from the Gold history."""
    history = load(spark, tables_dir, "window_snapshots").drop("written_at")
    served = windows.latest_per_key(history)
    return served.select(
        "query_id", "window_start", "window_end", "event_type", "event_count", "batch_id"
    )


def gold_duplicate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold micro-batches written more than once."""
    return windows.duplicate_batches(load(spark, tables_dir, "window_snapshots"))


def session_windows_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of stored events per user, separated by more than 30 minutes without any."""
    return activity.user_sessions(load(spark, tables_dir, "stored_events"))


def user_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users come back, by the date they were first seen and the days since."""
    return activity.user_retention(load(spark, tables_dir, "stored_events"))
