"""Loading the named tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from event_tiers.schemas import CHECKPOINT_OFFSETS, ENVELOPE, EVENT_TYPES, SILVER, WINDOW_SNAPSHOTS
from event_tiers.session import use_utc

SCHEMAS = {
    "messages": ENVELOPE,
    "stored_events": SILVER,
    "window_snapshots": WINDOW_SNAPSHOTS,
    "checkpoint_offsets": CHECKPOINT_OFFSETS,
    "event_types": EVENT_TYPES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table with its known schema, in a UTC session."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
