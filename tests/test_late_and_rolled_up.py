"""Late events, rolled-up Gold history and merged user sketches."""

from pyspark.sql import functions as F

from event_tiers.operators import activity
from event_tiers.plans import streams
from event_tiers.plans.tables import load
from event_tiers.schemas import SILVER
from event_tiers.session import new_run_dir
from event_tiers.sources.tables import read_table
from event_tiers.streaming.late import LATE, late_aware_writer, recover_late
from event_tiers.streaming.runner import run_available_now
from tests.helpers import minute

# (id, offset, event minute, cutoff minute) in two deliveries; offset 3 is stored twice.
DELIVERIES = [
    [("a", 0, 10, None), ("b", 1, 20, None), ("a", 2, 10, None)],
    [("a", 3, 5, 10), ("a", 3, 5, 10), ("c", 4, 9, 10), ("c", 5, 8, 10), ("d", 6, 10, 10), ("d", 7, 11, 10), ("", 8, 1, 10)],
]


def deliver(spark, folder, number):
    at = lambda m: None if m is None else minute(m)
    rows = [(0, o, k, 7, "click", at(t), at(t).date(), at(100 + o), at(c)) for k, o, t, c in DELIVERIES[number]]
    spark.createDataFrame(rows, LATE).coalesce(1).write.mode("append").parquet(folder)


def test_late_events_are_kept_and_missing_ones_recovered(spark, scratch):
    run = new_run_dir(spark, "test")
    for number in range(2):  # the second run starts again from the checkpoint
        deliver(spark, f"{scratch}/log", number)
        stream = spark.readStream.schema(LATE).parquet(f"{scratch}/log")
        run_available_now(late_aware_writer(spark, stream, f"{run}/silver", f"{run}/late", f"{run}/ck"))
    assert sorted(r["event_id"] for r in read_table(spark, f"{run}/silver", SILVER).collect()) == ["a", "b", "d"]
    outcomes = {r["offset"]: r["outcome"] for r in recover_late(spark, f"{run}/silver", f"{run}/late").collect()}
    assert outcomes == {3: "duplicate", 4: "recovered", 5: "duplicate", 6: "duplicate", 8: "recovered"}
    assert sorted(r["event_id"] for r in read_table(spark, f"{run}/silver", SILVER).collect()) == ["", "a", "b", "c", "d"]
    again = recover_late(spark, f"{run}/silver", f"{run}/late")
    assert {r["outcome"] for r in again.collect()} == {"duplicate"}


def test_rolling_users_are_close_to_exact(spark, sf_dir):
    stored = load(spark, sf_dir, "stored_events")
    got = {r["event_date"]: r for r in streams.rolling_active_users(spark, sf_dir).collect()}
    days = stored.where("user_id is not null").select("user_id", "event_date").distinct()
    for days_back, name in ((1, "users_1d"), (7, "users_7d"), (30, "users_30d")):
        spread = days.select("user_id", F.explode(F.sequence("event_date", F.date_add("event_date", days_back - 1))).alias("event_date"))
        exact = {r["event_date"]: r["n"] for r in spread.groupBy("event_date").agg(F.countDistinct("user_id").alias("n")).collect()}
        assert all(abs(row[name] - exact[date]) <= 0.05 * exact[date] for date, row in got.items())
    assert set(got) == {r[0] for r in days.select("event_date").distinct().collect()}


def test_sketches_stay_small(spark, sf_dir):
    size = activity.daily_user_sketches(load(spark, sf_dir, "stored_events")).agg(F.max(F.octet_length("users"))).first()[0]
    assert size < 1 << 14
