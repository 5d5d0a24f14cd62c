"""Insert-only merge, appends, schema checks and compaction on small tables."""

import datetime as dt

import pytest

from event_tiers.schemas import SILVER
from event_tiers.sources.tables import (
    SchemaMismatch,
    append,
    check_schema,
    compact,
    insert_only_merge,
    read_table,
)

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
TS = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def silver(spark, rows):
    return spark.createDataFrame(
        [(7, t, TS if d == D1 else TS + dt.timedelta(days=1), i, d) for (i, d, t) in rows], SILVER
    )


def rows_of(spark, path):
    return sorted((r["event_id"], str(r["event_date"]), r["event_type"]) for r in read_table(spark, path, SILVER).collect())


def test_merge_inserts_only_new_keys(spark, scratch):
    path = f"{scratch}/silver"
    insert_only_merge(spark, silver(spark, [("a", D1, "click")]), path, schema=SILVER)
    insert_only_merge(spark, silver(spark, [("a", D1, "view"), ("a", D2, "view"), ("b", D1, "view")]), path, schema=SILVER)
    insert_only_merge(spark, silver(spark, [("b", D1, "view")]), path, schema=SILVER)
    insert_only_merge(spark, silver(spark, [("c", D1, "view"), ("c", D1, "view")]), path, schema=SILVER)
    assert rows_of(spark, path) == [
        ("a", "2024-01-01", "click"),
        ("a", "2024-01-02", "view"),
        ("b", "2024-01-01", "view"),
        ("c", "2024-01-01", "view"),
        ("c", "2024-01-01", "view"),
    ]


def test_null_ids_are_inserted_every_time(spark, scratch):
    path = f"{scratch}/silver"
    insert_only_merge(spark, silver(spark, [(None, D1, "click")]), path, schema=SILVER)
    insert_only_merge(spark, silver(spark, [(None, D1, "click")]), path, schema=SILVER)
    assert len(rows_of(spark, path)) == 2


def test_new_table_is_partitioned_by_date(spark, scratch):
    import os

    path = f"{scratch}/silver"
    insert_only_merge(spark, silver(spark, [("a", D1, "click"), ("b", D2, "view")]), path, schema=SILVER)
    assert sorted(d for d in os.listdir(path) if d.startswith("event_date=")) == [
        "event_date=2024-01-01",
        "event_date=2024-01-02",
    ]


def test_schema_check_refuses_mistyped_batch(spark, scratch):
    good = silver(spark, [("a", D1, "click")])
    check_schema(good, SILVER)
    bad = good.withColumn("user_id", good["user_id"].cast("string"))
    with pytest.raises(SchemaMismatch):
        append(bad, f"{scratch}/silver", schema=SILVER)


def test_compaction_keeps_every_row(spark, scratch):
    src = f"{scratch}/src"
    for i in range(5):
        append(silver(spark, [(f"id{i}", D1, "click"), (f"id{i}", D2, "view")]), src, partition_by=("event_date",))
    out = compact(spark, src, f"{scratch}/out", "event_date", SILVER)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, read_table(spark, src, SILVER).collect()))


def test_a_table_of_many_folders_is_listed_by_few_tasks(spark, scratch):
    spark.range(100).selectExpr("id", "id as part").coalesce(1).write.partitionBy("part").parquet(f"{scratch}/table")
    spark.sparkContext.setJobGroup("many-folders", "listing")
    try:
        rows = read_table(spark, f"{scratch}/table")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("many-folders") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64
    assert rows.count() == 100
