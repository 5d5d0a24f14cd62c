"""Event tiers: land, refine and count user events on Spark.

Raw messages are kept byte for byte (Bronze), refined into typed, validated and
de-duplicated events partitioned by day (Silver), and counted in event-time
windows (Gold).  Every step is a DataFrame function that works on batch and
streaming input alike; jobs under :mod:`event_tiers.streaming` chain the tiers
as Structured Streaming queries, and :mod:`event_tiers.plans` holds the
ready-made reports that read whole tables.
"""

__all__ = ["schemas", "session"]
