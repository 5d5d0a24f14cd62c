"""Late events kept: what is too late for Silver goes to a table of its own and gets a second chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from event_tiers.operators.events import first_delivery, to_silver
from event_tiers.schemas import SILVER
from event_tiers.session import new_run_dir
from event_tiers.sources.tables import insert_only_merge, read_table, table_exists, write_once
from event_tiers.streaming.runner import for_each_batch

LATE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("cutoff", T.TimestampType()),
    ]
)


def late_aware_writer(spark: SparkSession, events: DataFrame, silver_path: str, late_path: str, checkpoint: str):
    """A stream writer merging on-time ``events`` into Silver and keeping the late ones at ``late_path``.

    ``events`` are complete events with their log position and a ``cutoff``, the
    latest event time that is late for the row (null: none).  A batch writes its
    late messages, one row per log position, to a folder of its own, so a replay
    after a crash writes the same again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LATE.names).dropDuplicates(["partition", "offset"]).persist()
        late = F.coalesce(F.col("timestamp") <= F.col("cutoff"), F.lit(False))
        write_once(batch.where(late), f"{late_path}/batch-{batch_id}")
        insert_only_merge(spark, to_silver(first_delivery(batch.where(~late))), silver_path, schema=SILVER)
        batch.unpersist()

    return for_each_batch(events, handle, checkpoint)


def recover_late(spark: SparkSession, silver_path: str, late_path: str) -> DataFrame:
    """Insert the late events whose id Silver lacks; returns every late message with its ``outcome``.

    The first delivered message of such an id is 'recovered', all others are
    'duplicate'.  Called again, it inserts nothing and calls all duplicates.
    """
    late = spark.read.schema(LATE).parquet(f"{late_path}/*").dropDuplicates(["partition", "offset"])
    first = first_delivery(late)
    if table_exists(spark, silver_path):
        first = first.join(read_table(spark, silver_path, SILVER).select("event_id"), "event_id", "left_anti")
    path = f"{new_run_dir(spark, 'recovered-late')}/rows"
    first.select(*LATE.names).write.parquet(path)
    recovered = spark.read.schema(LATE).parquet(path)
    insert_only_merge(spark, to_silver(recovered), silver_path, schema=SILVER)
    found = recovered.select("partition", "offset", F.lit("recovered").alias("outcome"))
    return late.join(found, ["partition", "offset"], "left").withColumn("outcome", F.coalesce("outcome", F.lit("duplicate")))
