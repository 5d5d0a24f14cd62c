"""Queries whose values are partly open, checked by bounds, round trips and laws."""

from pyspark.sql import functions as F

from event_tiers.functions.payload import parse_payload
from event_tiers.plans import log_reports, silver_reports, streams
from event_tiers.plans.tables import load


def test_approx_daily_users_within_five_percent(spark, sf_dir):
    approx = {r["event_date"]: r["approx_users"] for r in silver_reports.approx_daily_active_users(spark, sf_dir).collect()}
    exact = {
        r["event_date"]: r["n"]
        for r in load(spark, sf_dir, "stored_events")
        .where("user_id is not null")
        .groupBy("event_date")
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_delay_quantiles_meet_rank_bound(spark, sf_dir):
    from event_tiers.operators.delays import delays

    q = {r["event_type"]: r for r in log_reports.approx_arrival_delay_quantiles(spark, sf_dir).collect()}
    d = delays(load(spark, sf_dir, "messages")).select("event_type", "delay_s").collect()
    by_type: dict[str, list[float]] = {}
    for r in d:
        by_type.setdefault(r["event_type"], []).append(r["delay_s"])
    for t, values in by_type.items():
        n = len(values)
        for col, p in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            v = q[t][col]
            share = sum(1 for x in values if x <= v) / n
            # An exact quantile of n values may sit up to one row away from p.
            assert abs(share - p) <= 0.01 + 1.0 / n, (t, col, share)


def test_decode_envelope_round_trips_valid_text(spark, sf_dir):
    rows = log_reports.decode_envelope(spark, sf_dir).join(
        load(spark, sf_dir, "messages").select("topic", "partition", "offset", "value"), ["topic", "partition", "offset"]
    )
    bad = rows.where(F.is_valid_utf8("value_text") & (F.col("value_text").cast("binary") != F.col("value")))
    assert bad.count() == 0


def test_published_messages_parse_back(spark, sf_dir):
    published = streams.publish_events_as_messages(spark, sf_dir)
    assert published.where(F.col("key").isNotNull() | (F.col("topic") != "user_events")).count() == 0
    back = published.select(parse_payload("value").alias("p")).select("p.*")
    stored = load(spark, sf_dir, "stored_events").select(
        "user_id", "event_type", F.date_trunc("second", "timestamp").alias("timestamp"), "event_id"
    )
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_audit_columns_add_to_bronze(spark, sf_dir):
    audited = streams.bronze_audit_columns(spark, sf_dir)
    plain = streams.bronze_ingest(spark, sf_dir)
    envelope = plain.columns
    assert audited.select(*envelope).exceptAll(plain).count() == 0
    assert audited.count() == plain.count()
    assert audited.where(F.col("source") != "user_events").count() == 0
    assert audited.where(F.col("ingested_at").isNull()).count() == 0


def test_single_hop_keeps_one_row_per_id(spark, sf_dir):
    out = streams.single_hop_ingest(spark, sf_dir)
    assert out.groupBy("event_id").count().where("count > 1").count() == 0
    ids = (
        log_reports.parse_payloads(spark, sf_dir).select("event_id").distinct().count()
    )
    assert out.count() == ids


def test_last_complete_snapshot_equals_served_counts(spark, sf_dir):
    snaps = streams.gold_complete_snapshots(spark, sf_dir)
    last = snaps.where(F.col("batch_id") == snaps.agg(F.max("batch_id")).first()[0]).drop("batch_id")
    served = streams.gold_window_counts(spark, sf_dir)
    assert last.exceptAll(served).count() == 0 and served.exceptAll(last).count() == 0
