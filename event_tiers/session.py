"""Session settings and the shared folder that jobs write their state to.

The caller owns the session.  Jobs only set what their results depend on (the
session time zone, since event dates are UTC dates) and read the shared
checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event dates, hours and minutes are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_on_disk(spark: SparkSession) -> None:
    """State of streams started from now on lives in RocksDB and only its changes go to the checkpoint.

    Memory then stays flat however many ids a stream has seen.  A stream that
    has a checkpoint already keeps the kind of store it started with.
    """
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")


def send_few_texts_at_once(spark: SparkSession, rows: int = 1000) -> None:
    """Python workers get at most ``rows`` rows at a time, since a batch of whole texts is held several times over."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def list_many_folders_at_once(spark: SparkSession) -> None:
    """A table's folders are listed by few tasks, not one for each.

    Faulty clocks scatter events over thousands of dates, each a folder of its
    own, and a task takes far longer to start than to list one.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")


@contextmanager
def adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution is on inside the block.

    Spark turns it off for the micro-batches of streams with state, and then
    ignores the rebalance hint without a word.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a folder of its own, which is then set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="event-tiers-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_run_dirs: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/event-tiers/{job}/{uuid.uuid4().hex}"
    _run_dirs.add(path)
    return path


def made_here(path: str) -> bool:
    """True for paths inside a folder that :func:`new_run_dir` made in this process."""
    return any(path.startswith(f"{folder}/") for folder in _run_dirs) and "/../" not in path
