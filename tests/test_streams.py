"""Watermark, de-duplication and replay scenarios, one file per micro-batch."""

import os
import time

import pandas as pd
from event_tiers.streaming import runner
from event_tiers.streaming.runner import run_available_now
from tests.helpers import messages, payload

# The watermark scenario: key@minute, delivered as five micro-batches.
BATCHES = [
    [("a", 0), ("a", 0), ("b", 60)],
    [("c", 5), ("d", 61)],
    [("e", 6), ("f", 50), ("g", 51), ("h", 120)],
    [("i", 121)],
    [("a", 122)],
]


def write_batches(spark, folder):
    offset = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for key, m in batch:
            rows.append((payload(key, m), 0, offset, m))
            offset += 1
        messages(spark, rows).coalesce(1).write.parquet(f"{folder}/b{i}")
        for name in os.listdir(f"{folder}/b{i}"):
            if name.endswith(".parquet"):
                stamp = 1_700_000_000 + i * 10
                os.utime(f"{folder}/b{i}/{name}", (stamp, stamp))


def test_state_is_split_by_the_size_of_the_input(spark, scratch, monkeypatch):
    name = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(name), spark.sparkContext.defaultParallelism
    spark.range(100).selectExpr("id % 10 as id").write.parquet(f"{scratch}/log")
    found = spark.readStream.schema("id long").parquet(f"{scratch}/log").dropDuplicates(["id"])
    writer = found.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
    spark.conf.set(name, "37")
    try:
        query = run_available_now(writer, source=f"{scratch}/log")
        assert spark.conf.get(name) == "37"
    finally:
        spark.conf.set(name, before)
    assert {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]} == {cores}
    assert spark.read.parquet(f"{scratch}/out").count() == 10
    monkeypatch.setattr(runner, "stored_bytes", lambda spark, path: 1000 * runner.STATE_BYTES + 1)
    assert runner.state_partitions(spark, f"{scratch}/log") == 1001
