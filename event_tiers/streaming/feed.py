"""Incremental feed: tail a table, delivering existing rows and then each append, once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def feed_writer(table_stream: DataFrame, out_path: str, checkpoint: str):
    """Copy a table stream to ``out_path`` with the native file sink (exactly once)."""
    return (
        table_stream.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
