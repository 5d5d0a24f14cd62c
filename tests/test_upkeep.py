"""Laws of the upkeep jobs: only what needs it changes, and a second run changes nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from event_tiers.schemas import  SILVER
from event_tiers.session import new_run_dir
from event_tiers.sources.rewrite import NotOurTable, overwrite_partitions, remove_rows
from event_tiers.sources.tables import append, read_table
from tests.helpers import minute, payload

DAY = 24 * 60


def event(key, m, user=7, kind="click", at=None):
    at = at or minute(m)
    return (user, kind, at, key, at.date())


def silver_table(spark, rows):
    path = f"{new_run_dir(spark, 'test')}/silver"
    append(spark.createDataFrame(rows, SILVER), path, ("event_date",))
    return path


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def rows_of(spark, path, schema=SILVER):
    return sorted(map(str, read_table(spark, path, schema).select(*schema.names).collect()))


def test_tables_from_elsewhere_are_refused(spark, scratch):
    rows = spark.createDataFrame([event("a", 1)], SILVER)
    append(rows, f"{scratch}/silver", ("event_date",))
    before = files(scratch)
    with pytest.raises(NotOurTable):
        overwrite_partitions(spark, rows, f"{scratch}/silver", "event_date", F.lit(True), SILVER)
    with pytest.raises(NotOurTable):
        remove_rows(spark, rows, f"{scratch}/silver", ("event_id",), SILVER)
    assert files(scratch) == before
