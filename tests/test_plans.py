"""Properties of the physical plans: one parse per row, pruned scans, pruned merge targets, no Python."""

import datetime as dt

from pyspark.sql import functions as F

from event_tiers.plans import log_reports, silver_reports
from event_tiers.schemas import SILVER
from event_tiers.sources.tables import append, target_keys


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_is_parsed_once_per_row(spark, sf_dir):
    for job in (log_reports.required_fields_filter, log_reports.dedup_events_batch, log_reports.batch_window_counts):
        plan = plan_text(job(spark, sf_dir))
        # One typed read, and one for texts with a closing bracket that checks for text after the object.
        assert plan.count("from_json(ArrayType") == 1
        assert plan.count("from_json(") == 2


def test_scan_reads_only_needed_columns_and_pushes_the_topic(spark, sf_dir):
    plan = plan_text(log_reports.batch_window_counts(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user_events)]" in plan
    assert "key" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_in_batch_reports(spark, sf_dir):
    for job in (
        log_reports.payload_validation_status,
        log_reports.redelivery_report,
        silver_reports.user_event_history,
        silver_reports.top_users_per_day,
    ):
        plan = plan_text(job(spark, sf_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, sf_dir):
    plan = plan_text(silver_reports.top_users_per_day(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_reads_only_touched_date_partitions(spark, scratch):
    ts = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [(1, "click", ts + dt.timedelta(days=i), f"id{i}", (ts + dt.timedelta(days=i)).date()) for i in range(5)], SILVER
    )
    append(stored, f"{scratch}/silver", partition_by=("event_date",))
    batch = stored.where(F.col("event_id") == "id2")
    keys = target_keys(spark, batch, f"{scratch}/silver", ("event_id", "event_date"), SILVER, ("event_date",))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-01-03" in plan
    assert keys.count() == 1
