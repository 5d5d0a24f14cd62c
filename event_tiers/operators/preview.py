"""A quick, repeatable look at any tier."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(table: DataFrame, order: tuple[str, ...], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n that each task pre-selects before merging)."""
    return table.orderBy(*order).limit(n)
