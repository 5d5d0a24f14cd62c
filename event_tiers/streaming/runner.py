"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from event_tiers.sources.tables import stored_bytes

#: Stored bytes of a stream's input for each partition of its state.
STATE_BYTES = 16 << 20


class StreamFailed(RuntimeError):
    """A streaming query stopped with an error; the message carries Spark's."""


def state_partitions(spark: SparkSession, source: str) -> int:
    """Partitions for the state of a stream over the table at ``source``: one a core, more for a large table.

    Every micro-batch opens and saves each partition, which takes about half a
    second however few rows it has; too few would hold too many rows each.
    """
    return max(spark.sparkContext.defaultParallelism, -(-stored_bytes(spark, source) // STATE_BYTES))


def run_available_now(
    writer: DataStreamWriter,
    timeout_s: float | None = None,
    source: str | None = None,
) -> StreamingQuery:
    """Run a stream over everything available at start, then stop; raise on failure.

    With ``source``, the table that the stream reads, its state is split by
    the table's size and not by the session's number of shuffle partitions.  A
    stream that has a checkpoint keeps the number it started with.
    """
    writer = writer.trigger(availableNow=True)
    if source is None:
        query = writer.start()
    else:
        conf, name = SparkSession.active().conf, "spark.sql.shuffle.partitions"
        before = conf.get(name)
        conf.set(name, str(state_partitions(SparkSession.active(), source)))
        try:
            query = writer.start()  # takes a copy of the settings
        finally:
            conf.set(name, before)
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    except Exception as failed:
        raise StreamFailed(str(failed)) from failed
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise StreamFailed(str(query.exception()))
    return query


def for_each_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """A writer that hands each micro-batch and its id to ``fn``."""
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    return writer
