"""Arrival delay: how long after its event time a message reached the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from event_tiers.operators.events import valid_events
from event_tiers.operators.quality import distinct_positions


def delays(messages: DataFrame) -> DataFrame:
    """Valid user event messages, one per position, with ``delay_s``: broker time minus event time."""
    rows = valid_events(messages).select(
        "partition", "offset", "broker_time", "event_type", "event_id", "timestamp"
    )
    delay = (F.unix_micros("broker_time") - F.unix_micros("timestamp")) / F.lit(1e6)
    return distinct_positions(rows, ("partition", "offset")).withColumn("delay_s", delay)


def arrival_delay_stats(messages: DataFrame, late_after_s: float = 600.0) -> DataFrame:
    return (
        delays(messages)
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("delay_s").alias("min_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
            F.avg("delay_s").alias("avg_delay_s"),
            F.count_if(F.col("delay_s") > late_after_s).alias("late_10m"),
        )
    )


def arrival_delay_quantiles(
    messages: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate delay quantiles per type; rank error at most 1/``accuracy`` of the rows."""
    q = F.percentile_approx("delay_s", list(quantiles), accuracy)
    names = [f"p{round(x * 100)}_s" for x in quantiles]
    out = delays(messages).groupBy("event_type").agg(q.alias("q"))
    return out.select("event_type", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def late_arrival_report(messages: DataFrame, late_after_s: float = 600.0) -> DataFrame:
    """Per broker day: messages, late messages, their share and the largest delay."""
    daily = (
        delays(messages)
        .groupBy(F.to_date("broker_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("delay_s") > late_after_s).alias("late"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )
    return daily.select(
        "day", "messages", "late", (F.col("late") / F.col("messages")).alias("late_share"), "max_delay_s"
    )


def hourly_cutoffs(rows: DataFrame, delay_minutes: int = 10, lag_batches: int = 2) -> DataFrame:
    """The late-row cutoff of each micro-batch when the log is delivered one broker hour per batch.

    Batch k (hours with messages, in order) drops rows at or before the latest
    event time of batches 0 to k-``lag_batches``, minus the delay.  The window
    runs over one row per hour, a set bounded by the time span, not by volume.
    """
    per_hour = rows.groupBy(F.date_trunc("hour", "broker_time").alias("hour")).agg(
        F.max("timestamp").alias("max_time")
    )
    seen = F.max("max_time").over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -lag_batches)
    )
    return per_hour.select(
        "hour", (seen - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("cutoff")
    )


def late_rows_hourly(messages: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Valid messages that a watermark of ``delay_minutes`` drops under hourly delivery."""
    rows = distinct_positions(
        valid_events(messages).select("partition", "offset", "event_id", "timestamp", "broker_time"),
        ("partition", "offset"),
    )
    cutoffs = hourly_cutoffs(rows, delay_minutes)
    with_hour = rows.withColumn("hour", F.date_trunc("hour", "broker_time"))
    joined = with_hour.join(cutoffs, on="hour")
    return joined.where(F.col("timestamp") <= F.col("cutoff")).select(
        "partition", "offset", "event_id", "timestamp", "broker_time", "cutoff"
    )


def event_time_skew(messages: DataFrame) -> DataFrame:
    """Per log partition and broker hour, how far event times lie before the broker's (negative: ahead of it)."""
    rows = delays(messages).groupBy("partition", F.date_trunc("hour", "broker_time").alias("hour"))
    return rows.agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("delay_s").alias("min_skew_s"),
        F.median("delay_s").alias("median_skew_s"),
        F.max("delay_s").alias("max_skew_s"),
        F.count_if(F.col("delay_s") < 0).alias("ahead"),
    )
