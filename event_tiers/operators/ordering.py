"""Consecutive sequence numbers in a global order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_numbers(df: DataFrame, order: tuple[str, ...], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row when ordered by ``order``.

    The rows are range-partitioned and sorted by ``order``, then checkpointed to
    the session's checkpoint folder so that their placement is fixed.  Each row's
    number is the count of rows in earlier partitions plus its index inside its
    own partition.  Only one row per partition reaches the small prefix sum.
    Rows equal in every ordering column take consecutive numbers in an open order.
    """
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    indexed = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    per_part = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.select("_pid", F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        indexed.join(offsets, on="_pid")
        .withColumn(name, (F.col("_before") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_before")
    )
