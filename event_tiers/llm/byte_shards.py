"""Shards of equal byte size, cut by a histogram sort.

Documents are ordered by the key (CRC-32 of the text, id), so equal texts lie
next to each other.  Each round counts the exact bytes in up to ``probes``
equal key ranges around every shard boundary that is still open, keeps the
range that holds the wanted byte position and narrows it to the keys present.
A boundary closes when it lies within the tolerance or when a range holds one
key.  The rows are exchanged once, after all boundaries are known.

Only DataFrame functions are used; what comes back from a round is at most
``probes`` sums per boundary, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored

KEY = "decimal(38,0)"
ROWS_PER_TASK = 100_000


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.encode(text, "UTF-8"), F.lit(b""))


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = 0.0005, probes: int = 512) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 8 (null text: no bytes); shard
    totals differ from the mean by ``tolerance`` of it or by part of one
    document's size.  ``slot`` numbers a shard's rows from 0 without gaps.
    Rows with equal id and text share a key and so a shard.
    """
    data = text_bytes(F.col("text"))
    docs = docs.select("doc_id", (F.octet_length(data) + F.lit(8)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    docs = stored(docs, "shard-sizes")
    place = F.coalesce(F.col("doc_id"), F.lit(0)).cast(KEY) + F.lit(Decimal(2**63))
    keyed = docs.withColumn("key", (F.col("text_crc32").cast("decimal(10,0)") * F.lit(Decimal(2**64)) + place).cast(KEY))
    cuts = boundaries(keyed, shards, tolerance, probes)

    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("key") >= _number(cut)).cast("int")
    keyed = keyed.withColumn("shard", shard)
    pieces = max(1, math.ceil(docs.count() / shards / ROWS_PER_TASK))
    keyed = keyed.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key"))
    return (
        keyed.withColumn("within", within)
        .join(starts, ["shard", "piece"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).cast("long").alias("slot"))
    )


def boundaries(keyed: DataFrame, shards: int, tolerance: float, probes: int) -> list[int]:
    """The ``shards - 1`` smallest keys of all shards but the first."""
    whole = keyed.agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).first()
    if whole["size"] is None:
        return []
    total, slack = whole["size"], tolerance * whole["size"] / shards
    start = (int(whole["low"]), int(whole["high"]) + 1, 0)
    open_, done = {n: start for n in range(1, shards)}, {}
    while open_:
        spans = sorted(set(open_.values()))
        sums = _histogram(keyed, spans, probes)
        for n, span in list(open_.items()):
            goal, below = total * n / shards, span[2]
            for low, high, size in sums[span[0]]:
                if goal < below + size:
                    break
                below += size
            else:  # the wanted byte is the last of this range
                done[n] = span[1]
                del open_[n]
                continue
            near, far = goal - below, below + size - goal
            if low == high or min(near, far) <= slack:
                done[n] = low if near <= far else high + 1
                del open_[n]
            else:
                open_[n] = (low, high + 1, below)
    return [done[n] for n in sorted(done)]


def _number(x: int) -> Column:
    return F.lit(Decimal(x)).cast(KEY)


def _histogram(keyed: DataFrame, spans: list[tuple[int, int, int]], probes: int) -> dict[int, list[tuple[int, int, int]]]:
    """Per span, its ranges that hold rows: (lowest key, highest key, bytes), in order."""
    span, bin_ = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (low, high, _) in enumerate(spans):
        inside = (F.col("key") >= _number(low)) & (F.col("key") < _number(high))
        width = max(1, -(-(high - low) // probes))
        span = F.when(inside, F.lit(i)).otherwise(span)
        bin_ = F.when(inside, F.call_function("div", F.col("key") - _number(low), _number(width))).otherwise(bin_)
    rows = (
        keyed.select("key", "size", span.alias("span"), bin_.alias("bin"))
        .where("span is not null")
        .groupBy("span", "bin")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size"))
        .collect()
    )
    out: dict[int, list[tuple[int, int, int]]] = {low: [] for low, _, _ in spans}
    for r in sorted(rows, key=lambda r: (r["span"], r["bin"])):
        out[spans[r["span"]][0]].append((int(r["low"]), int(r["high"]), r["size"]))
    return out
