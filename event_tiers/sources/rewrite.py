"""Changes in place to tables that this run made: whole partitions, or the files that hold certain rows.

Both replace stored files, so a table from elsewhere is refused: copy it first,
or write a new version with :func:`event_tiers.sources.tables.replace_partitions`.
Files that need no change stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from event_tiers.session import made_here, new_run_dir
from event_tiers.sources.tables import append, check_schema, read_table


class NotOurTable(ValueError):
    """The table was not made in this run, so its files are not replaced."""


def require_own(path: str) -> None:
    if not made_here(path):
        raise NotOurTable(f"{path} was not made in this run; copy it or write a new version")


def _located(spark: SparkSession, path: str, schema: T.StructType, *columns: str) -> DataFrame:
    """``columns`` of a table's rows and the ``file`` that each row is in."""
    return read_table(spark, path, schema).select(*columns, F.col("_metadata.file_path").alias("file"))


def _files(located: DataFrame) -> list[str]:
    return [r["file"] for r in located.select("file").distinct().collect()]


def _delete(spark: SparkSession, files: Sequence[str], path: str) -> None:
    require_own(path)
    jvm = spark.sparkContext._jvm
    for file in files:
        target = jvm.org.apache.hadoop.fs.Path(file)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, False)


def overwrite_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition_col: str, chosen: Column, schema: T.StructType
) -> None:
    """Make ``rows`` the whole content of the ``chosen`` partitions of the table at ``path``.

    ``chosen`` is a condition on ``partition_col`` that holds for all rows.  They
    may be made from the table itself, so they are written elsewhere first.
    Chosen partitions that get no row lose their files.
    """
    require_own(path)
    check_schema(rows, schema)
    staged_path = f"{new_run_dir(spark, 'partitions')}/rows"
    append(rows, staged_path, (partition_col,))
    staged = read_table(spark, staged_path, schema)
    filled = staged.select(partition_col).distinct()
    emptied = _files(_located(spark, path, schema, partition_col).where(chosen).join(filled, partition_col, "left_anti"))
    writer = staged.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    _delete(spark, emptied, path)


def remove_rows(spark: SparkSession, gone: DataFrame, path: str, keys: Sequence[str], schema: T.StructType) -> None:
    """Take the rows with the ``keys`` of ``gone`` out of the table at ``path``, which has no partitions.

    Only the files that hold such rows are written again, without them.  Should
    the run stop in between, rows of these files can be there twice, never lost.
    ``gone`` must not read the table itself.
    """
    require_own(path)
    gone = gone.select(*keys).distinct()
    hit = _files(_located(spark, path, schema, *keys).join(gone, list(keys), "left_semi"))
    if hit:
        rest = spark.read.schema(schema).parquet(*hit).join(gone, list(keys), "left_anti")
        append(rest.select(*schema.names), path)
        _delete(spark, hit, path)
