"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from event_tiers.session import new_run_dir, send_few_texts_at_once


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so a lost executor never costs more than the step that
    reads the table, and gives the planner the table's true size.
    """
    spark = df.sparkSession
    send_few_texts_at_once(spark)
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
