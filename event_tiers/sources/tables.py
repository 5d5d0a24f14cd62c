"""Tables addressed by path: snapshot reads, incremental reads and writes.

Parquet is the default format.  Plain Parquet has no transactions, so merges
here are anti-join-then-append: idempotent (merging a batch again inserts
nothing) but not atomic for concurrent readers, and they need a single writer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from event_tiers.session import adaptive_plans, list_many_folders_at_once

FAR = dt.date(2100, 1, 1)


class SchemaMismatch(ValueError):
    """A batch does not fit the table it is written to."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file (checked through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if fs.isFile(hpath):
        return True
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """All current rows of a table.  Our own tables are read with their known schema,
    because an empty partitioned table leaves nothing to infer it from."""
    list_many_folders_at_once(spark)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table as a stream: the rows present at start, then each later file, once.

    ``glob`` picks files inside a folder (a single-file table is streamed
    through its folder with a file-name filter).
    """
    list_many_folders_at_once(spark)
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _plain(dtype: T.DataType) -> T.DataType:
    """A type with every nullability flag set, nested types included."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_plain(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_plain(dtype.keyType), _plain(dtype.valueType), True)
    return dtype


def check_schema(batch: DataFrame, expected: T.StructType) -> None:
    """Refuse a batch whose columns or types do not fit ``expected``.

    Names, order and types must agree; nullability is not compared, since
    Parquet files written by Spark are all nullable.
    """
    got = [(f.name, _plain(f.dataType)) for f in batch.schema.fields]
    want = [(f.name, _plain(f.dataType)) for f in expected.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        wrong = [
            f"{n}: {t.simpleString()} instead of {dict(want)[n].simpleString()}"
            for n, t in got
            if n in dict(want) and dict(want)[n] != t
        ]
        raise SchemaMismatch(
            f"batch does not fit the table: missing={missing} extra={extra} mistyped={wrong}"
        )


def table_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    return spark.read.format(fmt).load(path).schema


def _ordered_like(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    """The schema Spark reads back from a table partitioned by ``partition_by``."""
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    return T.StructType(data + parts)


def append(
    batch: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Append a batch, creating the table when absent.

    With ``schema`` the batch is checked first.  Partitioned writes are first
    rebalanced on the partition columns, so each partition gets few files
    instead of one per task; adaptive execution splits a partition value that
    holds a large share of the rows over several tasks.
    """
    if schema is not None:
        check_schema(batch, schema)
    if not partition_by:
        batch.write.format(fmt).mode("append").save(path)
        return
    with adaptive_plans(batch.sparkSession):
        out = batch.hint("rebalance", *partition_by) if rebalance else batch
        out.write.format(fmt).mode("append").partitionBy(*partition_by).save(path)


def write_once(rows: DataFrame, path: str) -> None:
    """Write a micro-batch to a folder of its own, unless an earlier attempt finished it.  Nothing is removed.

    The folder belongs to one checkpoint, whose replays bring the same rows.  An
    attempt that broke off while it was committed can leave rows there twice.
    """
    if not table_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("append").parquet(path)


def touched(batch: DataFrame, col: str) -> Column | None:
    """A condition on partition column ``col`` that holds for all its values in ``batch``; None for an empty batch.

    Dates before ``FAR`` are listed, as there can be no more than a table has
    ordinary partitions; later ones, which faulty clocks scatter widely, and
    columns of other types are covered by their range.
    """
    value = F.col(col)
    if batch.schema[col].dataType != T.DateType():
        low, high = batch.agg(F.min(col), F.max(col)).first()
        return None if low is None else value.between(F.lit(low), F.lit(high))
    near = value < F.lit(FAR)
    days, far = batch.agg(F.collect_set(F.when(near, F.unix_date(value))), F.coalesce(F.bool_or(~near), F.lit(False))).first()
    listed = value.isin([dt.date(1970, 1, 1) + dt.timedelta(n) for n in days]) if days else F.lit(False)
    if far:
        return listed | ~near
    return listed if days else None


def target_keys(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: T.StructType | None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Key columns of the stored rows that could match ``batch``.

    When the table is partitioned on a key column, only the partitions the batch
    touches are read: their values are few (one per date in a batch), so they
    become a literal filter that prunes partitions at planning time.
    """
    stored = read_table(spark, path, schema, fmt).select(*keys)
    for col in partition_by:
        if col not in keys:
            continue
        reached = touched(batch, col)
        stored = stored.where(F.lit(False) if reached is None else reached)
    return stored


def insert_only_merge(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str] = ("event_id", "event_date"),
    partition_by: Sequence[str] = ("event_date",),
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> None:
    """Insert the batch rows whose key no stored row has; never update or delete.

    With no table at ``path`` the batch becomes a new table partitioned by
    ``partition_by``.  Equality on keys is exact and null keys never match.
    Copies inside the batch are all inserted: de-duplication is the caller's job.
    The batch is kept while it is merged, as finding its partitions and its new
    rows both read it.  A failing merge raises; it is never taken for a missing table.
    """
    if schema is not None:
        check_schema(batch, schema)
    if not table_exists(spark, path):
        append(batch, path, partition_by, None, fmt)
        return
    batch = batch.persist()
    try:
        stored = target_keys(spark, batch, path, keys, schema, partition_by, fmt)
        append(batch.join(stored, on=list(keys), how="left_anti"), path, partition_by, None, fmt)
    finally:
        batch.unpersist()


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    source_path: str,
    target_path: str,
    partition_col: str,
    values: Column,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> None:
    """Write a new version of a table in which chosen partitions are rebuilt.

    ``values`` is a predicate on ``partition_col`` choosing the partitions.
    The new version at ``target_path`` holds the source rows outside them,
    unchanged, plus ``rows`` (filtered to the chosen partitions).  The source
    is only read, so a rerun from the same source gives the same table.
    """
    kept = read_table(spark, source_path, schema, fmt).where(~values)
    rebuilt = rows.where(values)
    cols = kept.columns
    append(kept.unionByName(rebuilt.select(*cols)), target_path, (partition_col,), None, fmt)


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    partition_col: str,
    schema: T.StructType,
    target_file_bytes: int = 128 * 1024 * 1024,
    fmt: str = "parquet",
) -> DataFrame:
    """Rewrite a table partitioned by ``partition_col`` into files near ``target_file_bytes``.

    The number of files of a partition follows from its row count and the
    table's bytes per row; its rows are spread over that many files of their
    own partition, so a partition holding a third of the table is written by
    many tasks.  Rows are not changed, added or removed.  The compacted
    version is written to ``target_path``; the source is only read.
    """
    rows = read_table(spark, source_path, schema, fmt)
    total_bytes = stored_bytes(spark, source_path)
    per_part = rows.groupBy(partition_col).agg(F.count(F.lit(1)).alias("_n"))
    total_rows = per_part.agg(F.sum("_n")).first()[0] or 0
    bytes_per_row = total_bytes / total_rows if total_rows else 0.0
    plan = per_part.select(
        partition_col,
        F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(bytes_per_row) / F.lit(target_file_bytes)))
        .cast("int")
        .alias("_files"),
    )
    salted = rows.join(plan, on=partition_col, how="left").withColumn(
        "_slot", F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
    )
    out = salted.repartition(F.col(partition_col), F.col("_slot")).drop("_files", "_slot")
    out.select(*rows.columns).write.format(fmt).mode("errorifexists").partitionBy(partition_col).save(target_path)
    return read_table(spark, target_path, _ordered_like(schema, (partition_col,)), fmt).select(*rows.columns)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a table's files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())
