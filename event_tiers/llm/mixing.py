"""Mixing sources to target weights by weighted random order (Efraimidis and Spirakis).

Every document gets the key ``-ln(u) / weight``, where u is a uniform number
drawn from its id, so heavier documents tend to come first in their source.  A
source's target is filled with whole passes over the source; what is left goes
to the first documents in the order of their keys, up to the exact word.

Only DataFrame functions are used.  Documents are dealt over tasks by ranges of
(source, key), so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, source_weight) with ``target``, the words that a mix takes of each.

    The mix has ``share`` times the words of all sources, dealt by weight.  No
    source gives more than ``most`` times its words; what it cannot give is
    dealt again by weight among the others.  A round brings back two sums only.
    Whole weights give the same targets in every run.
    """
    limit = F.lit(most) * F.col("source_size")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = limit < F.lit(level) * F.col("source_weight")
        given, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("source_weight")))).first()
        before, level = level, (total - (given or 0.0)) / weight if weight else level
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("source_weight")).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of every row of ``docs`` (doc_id, source, size, weight) a mix takes.

    ``weights`` (source, source_weight) has a row for each source, null included.
    Returns doc_id, source, size, source_size, target and ``taken``: a row is
    taken ``taken div size`` times as a whole and then its first ``taken % size``
    words; at most one row of a source is taken in part.  A null weight counts as
    1; rows of weight 0 or less come last.  The same ids give the same mix.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(2**53))
    weight = F.coalesce(F.col("weight"), F.lit(1)).cast("double")
    key = F.when(weight > 0, -F.ln(drawn) / weight).otherwise(F.lit(float("inf")))
    docs = docs.select("doc_id", "source", F.col("size").cast("long").alias("size"), key.alias("key"))
    order = ["source", "key", "doc_id"]
    docs = docs.repartitionByRange(*order).withColumn("piece", F.spark_partition_id())
    docs = stored(docs, "mix-order")

    pieces = docs.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    sizes = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    targets = source_targets(stored(sizes, "mix-sources"), share, most)
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("source", "piece", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("start"))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    plan = pieces.alias("p").join(targets.alias("t"), same("p", "t")).select("p.*", "source_size", "target")

    here = Window.partitionBy("source", "piece").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("within", F.coalesce(F.sum("size").over(here), F.lit(0)))
    joined = docs.alias("d").join(plan.alias("p"), (F.col("d.piece") == F.col("p.piece")) & same("d", "p"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("within")))
    return joined.select(
        "doc_id", "d.source", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken")
    )
