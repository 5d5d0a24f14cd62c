"""Laws that tie the queries together, on the whole tables."""

from pyspark.sql import functions as F
from event_tiers.operators.events import first_delivered_events, to_silver
from event_tiers.operators.quality import split_quarantine
from event_tiers.plans import log_reports, silver_reports
from event_tiers.plans.tables import load
from event_tiers.sources.tables import append
from tests.helpers import messages, payload


def test_valid_plus_rejected_is_every_message(spark, sf_dir):
    messages = load(spark, sf_dir, "messages")
    valid, rejected = split_quarantine(messages)
    topic = messages.where(F.col("topic") == "user_events")
    assert valid.count() + rejected.count() == topic.count()
    assert valid.select("partition", "offset").intersect(rejected.select("partition", "offset")).count() == 0


def test_ok_status_is_exactly_what_passes_the_filter(spark, sf_dir):
    ok = log_reports.payload_validation_status(spark, sf_dir).where("status = 'ok'").select("partition", "offset")
    kept = log_reports.required_fields_filter(spark, sf_dir).select("partition", "offset").distinct()
    assert ok.exceptAll(kept).count() == 0 and kept.exceptAll(ok).count() == 0


def test_gold_sums_to_silver_and_hours_sum_their_windows(spark, sf_dir):
    stored = load(spark, sf_dir, "stored_events").count()
    tens = silver_reports.batch_gold_counts(spark, sf_dir)
    assert tens.agg(F.sum("event_count")).first()[0] == stored
    hours = silver_reports.hourly_event_counts(spark, sf_dir)
    rolled = tens.groupBy(F.date_trunc("hour", "window_start").alias("window_start"), "event_type").agg(
        F.sum("event_count").alias("event_count")
    )
    assert rolled.exceptAll(hours.select("window_start", "event_type", "event_count")).count() == 0


def test_flagship_total_is_distinct_valid_ids(spark, sf_dir):
    counts = log_reports.batch_window_counts(spark, sf_dir).agg(F.sum("event_count")).first()[0]
    ids = log_reports.required_fields_filter(spark, sf_dir).select("event_id").distinct().count()
    assert counts == ids
