"""Quarantine: a stream of its own over Bronze that keeps the messages Silver rejects.

Rejected messages leave before Silver's de-duplication, so they are written by
a second query over the same Bronze stream with its own checkpoint.  Each
micro-batch inserts only positions the quarantine table does not hold yet, so
a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from event_tiers.operators.quality import split_quarantine
from event_tiers.schemas import QUARANTINE
from event_tiers.sources.tables import insert_only_merge
from event_tiers.streaming.runner import for_each_batch


def quarantine_writer(spark: SparkSession, bronze_stream: DataFrame, quarantine_path: str, checkpoint: str):
    """A stream writer appending rejected messages, with their raw value and reasons."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, rejected = split_quarantine(batch)
        fresh = rejected.dropDuplicates(["partition", "offset"])
        insert_only_merge(
            spark, fresh, quarantine_path, keys=("partition", "offset"), partition_by=(), schema=QUARANTINE
        )

    return for_each_batch(bronze_stream, handle, checkpoint)
