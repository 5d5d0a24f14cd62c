"""User and event-type analytics over Silver.

Distinct counts are written as a group-by on the finer key followed by a
group-by on the coarser one, so each stage aggregates partially before its
shuffle and a heavy user costs one row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from event_tiers.operators.ordering import sequence_numbers


def with_user(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("user_id").isNotNull())


def daily_active_users(stored: DataFrame) -> DataFrame:
    """Distinct non-null users per stored date; 0 for a date whose rows all lack a user."""
    per_user = stored.select("event_date", "user_id").distinct()
    return per_user.groupBy("event_date").agg(F.count("user_id").alias("active_users"))


def user_daily_activity(stored: DataFrame, types=("click", "view", "purchase")) -> DataFrame:
    """Rows per user and day, and how many of them are exactly each of ``types``."""
    counts = [F.count(F.lit(1)).alias("events")]
    counts += [F.count_if(F.col("event_type") == F.lit(t)).alias(f"{t}s") for t in types]
    return with_user(stored).groupBy("event_date", "user_id").agg(*counts)


def top_users_per_day(stored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rows per day, ties broken by lower user id.

    The rank filter becomes a group limit that also runs before the shuffle, so
    each task sends at most ``k`` rows per day.
    """
    per_user = with_user(stored).groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("user_id").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "event_date", F.col("rank").cast("int").alias("rank"), "user_id", "events"
    )


def event_type_share_daily(stored: DataFrame) -> DataFrame:
    """Rows per day and exact type, and their share of the day's rows."""
    per_type = stored.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
    day_total = F.sum("events").over(Window.partitionBy("event_date"))
    return per_type.withColumn("share", F.col("events") / day_total)


def purchase_conversion_daily(stored: DataFrame, view: str = "view", purchase: str = "purchase") -> DataFrame:
    """Per day: users who viewed, users who viewed and purchased, and their ratio."""
    flags = (
        with_user(stored)
        .where(F.col("event_type").isin(view, purchase))
        .groupBy("event_date", "user_id")
        .agg(
            F.max(F.col("event_type") == F.lit(view)).alias("viewed"),
            F.max(F.col("event_type") == F.lit(purchase)).alias("bought"),
        )
    )
    daily = flags.groupBy("event_date").agg(
        F.count_if("viewed").alias("viewers"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("buyers"),
    )
    return daily.where(F.col("viewers") > 0).withColumn(
        "conversion", F.col("buyers") / F.col("viewers")
    )


def new_users_daily(stored: DataFrame) -> DataFrame:
    """Users first seen on each date, next to the date's active users."""
    per_day = with_user(stored).select("event_date", "user_id").distinct()
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    marked = per_day.withColumn("is_new", F.col("event_date") == first_day)
    return marked.groupBy("event_date").agg(
        F.count_if("is_new").alias("new_users"), F.count(F.lit(1)).alias("active_users")
    )


def user_event_history(stored: DataFrame, user_id: int) -> DataFrame:
    """All rows of one user in time order, numbered from 1 (copies take consecutive numbers).

    A single user can hold a large share of all rows, so the numbering runs
    over range partitions instead of one ordered window.
    """
    rows = stored.where(F.col("user_id") == F.lit(user_id)).select(
        "event_id", "event_type", "timestamp", "event_date"
    )
    numbered = sequence_numbers(rows, ("timestamp", "event_id", "event_date"))
    return numbered.select("seq", "event_id", "event_type", "timestamp", "event_date")


def approx_daily_active_users(stored: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per day from a fixed-size HyperLogLog sketch per day.

    With ``lg_config_k`` 14 each day keeps a sketch of about 16 KB whose
    relative standard error is under 1%.
    """
    sketch = F.hll_sketch_agg(F.col("user_id"), lg_config_k)
    return (
        with_user(stored)
        .groupBy("event_date")
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_users"))
    )


def category_daily_counts(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows per day and catalog category; a null category for types outside the catalog."""
    per_type = stored.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
    categories = catalog.select("event_type", "category")
    joined = per_type.join(categories, on="event_type", how="left")
    return joined.groupBy("event_date", "category").agg(F.sum("events").cast("long").alias("events"))


def daily_metrics(stored: DataFrame) -> DataFrame:
    """Rows per stored date and exact event type."""
    return stored.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def silver_partition_profile(stored: DataFrame) -> DataFrame:
    """Per date partition: rows, distinct ids, null users and the event time range."""
    per_id = stored.groupBy("event_date", "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("user_id").isNull()).alias("nu"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
    )
    return per_id.groupBy("event_date").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("nu").cast("long").alias("null_users"),
        F.min("lo").alias("min_time"),
        F.max("hi").alias("max_time"),
    )


def stored_duplicate_ids(stored: DataFrame) -> DataFrame:
    """Ids stored under two or more dates, with those dates and their row count."""
    per_date = stored.groupBy("event_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_date.groupBy("event_id").agg(
        F.sort_array(F.collect_list("event_date")).alias("dates"),
        F.sum("n").cast("long").alias("n_rows"),
    )
    return per_id.where(F.size("dates") >= 2).select(
        "event_id", "dates", F.size("dates").cast("int").alias("n_dates"), "n_rows"
    )


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per user, runs of events without a pause longer than ``gap``.

    Session windows merge inside each task first, so a busy user's events
    reach the shuffle as sessions.
    """
    sessions = events.where("user_id is not null").groupBy("user_id", F.session_window("timestamp", gap))
    return sessions.agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("events")
    ).select(
        "user_id", "session_start", "session_end",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6).alias("length_s"), "events",
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on a date, how many have events some days later."""
    days = events.where("user_id is not null").select("user_id", "event_date").distinct()
    first = days.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    active = days.join(first, "user_id").groupBy("cohort_date", F.date_diff("event_date", "cohort_date").alias("day_number"))
    size = F.sum(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    counts = active.agg(F.count(F.lit(1)).alias("active_users")).withColumn("cohort_size", size)
    return counts.select(
        "cohort_date", "day_number", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )


def daily_user_sketches(stored: DataFrame, log_size: int = 14) -> DataFrame:
    """One small sketch of the users of each date; its estimates are off by about 1% at most."""
    users = stored.where("user_id is not null").groupBy("event_date")
    return users.agg(F.hll_sketch_agg("user_id", F.lit(log_size)).alias("users"))


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Users active on each date and in the 7 and 30 days that end on it, from daily sketches alone."""
    dates = sketches.select("event_date")
    spread = sketches.select("users", F.posexplode(F.sequence("event_date", F.date_add("event_date", 29))).alias("age", "event_date"))
    within = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))).cast("double")
    return spread.join(dates, "event_date", "left_semi").groupBy("event_date").agg(
        within(1).alias("users_1d"), within(7).alias("users_7d"), within(30).alias("users_30d")
    )
