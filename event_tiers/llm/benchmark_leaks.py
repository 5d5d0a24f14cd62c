"""Benchmark items that documents contain, found by SimHash and verified exactly.

Windows as long as an item are taken wherever a document shares a five-word
shingle with one, aligned so that the shingle stands at the item's place.  Their
64-bit SimHash fingerprints are looked up in a multi-index: eight blocks of
eight bits, each item also under every block value with one bit changed.  Two
fingerprints that differ in at most 15 bits agree in some block up to one bit,
so every item within that radius is found.  The weighted similarity of the
shingles of window and item decides.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored

SHINGLE = 5
BLOCKS, BITS = 8, 8
RADIUS = 2 * BLOCKS - 1
#: Item shingles that may be sent to every task; with more, the join is left to the planner.
SMALL = 500_000


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, though the expression uses it for every element of an array."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(own: Column) -> Column:
    """Hashes of all runs of five words, in order; none if there are fewer words."""
    runs = lambda x: F.transform(
        F.slice(x, 1, F.greatest(F.size(x) - (SHINGLE - 1), F.lit(0))), lambda _, i: F.xxhash64(F.slice(x, i + 1, SHINGLE))
    )
    return let(own, runs)


def fingerprint(own: Column) -> Column:
    """SimHash: each bit is what most word hashes have there."""
    bit = lambda h, b: F.call_function("shiftright", h, b).bitwiseAND(F.lit(1))
    ones = lambda hashes, b: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + bit(h, b))
    value = lambda hashes: F.aggregate(
        F.sequence(F.lit(0), F.lit(BLOCKS * BITS - 1)),
        F.lit(0).cast("long"),
        lambda out, b: out.bitwiseOR(
            F.when(ones(hashes, b) * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
        ),
    )
    return let(F.transform(own, lambda w: F.xxhash64(w)), value)


def block_values(value: Column) -> Column:
    """(number, bits) of the blocks of a fingerprint."""
    return F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, i * BITS).bitwiseAND(F.lit(2**BITS - 1)).alias("bits")) for i in range(BLOCKS)
    ])


def counted(hashes: Column) -> Column:
    """The hashes with the number of equal ones before each, so that repeats count in a set."""
    return F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), F.size(F.filter(F.slice(hashes, 1, i), lambda x: x == h)).alias("nth")))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, item_id, similarity and first_word for every item that a document contains.

    ``docs`` holds doc_id and text, ``items`` item_id and text.  The similarity
    is that of the best window: common shingles by all shingles, each counted as
    often as it occurs.  Null texts and items of fewer than five words contain
    and leak nothing; repeated rows change nothing.
    """
    items = items.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") >= SHINGLE).distinct()
    items = stored(items.select("item_id", F.size("item").alias("size"), shingle_hashes(F.col("item")).alias("own"), fingerprint(F.col("item")).alias("print")), "leak-items")
    places = stored(items.select("size", F.posexplode("own").alias("place", "hash")).distinct(), "leak-shingles")
    known = places.select("hash").distinct()
    if places.count() <= SMALL:
        known, places = F.broadcast(known), F.broadcast(places)

    docs = docs.select("doc_id", "text").where("text is not null")
    hits = docs.select("doc_id", F.posexplode(shingle_hashes(words(F.col("text")))).alias("at", "hash")).join(known, "hash", "left_semi")
    windows = hits.join(places, "hash").select("doc_id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "size").distinct()
    windows = stored(windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("windows")), "leak-windows")

    cut = lambda own: F.transform("windows", lambda w: F.struct(
        w["start"].alias("start"), w["size"].alias("size"), F.slice(own, w["start"] + 1, w["size"]).alias("window")
    ))
    cut = docs.join(windows, "doc_id").select("doc_id", F.explode(let(words(F.col("text")), cut)).alias("w")).select("doc_id", "w.*")
    prints = stored(cut.select("doc_id", "start", "size", shingle_hashes(F.col("window")).alias("seen"), fingerprint(F.col("window")).alias("seen_print")), "leak-prints")

    flips = F.array(F.lit(0), *[F.lit(1 << i) for i in range(BITS)])
    index = items.select("*", F.explode(block_values(F.col("print"))).alias("b")).select(
        "item_id", "size", "own", "print", "b.block", F.explode(F.transform(flips, lambda x: F.col("b.bits").bitwiseXOR(x))).alias("bits")
    )
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("seen_print"))) <= RADIUS
    pairs = prints.select("*", F.explode(block_values(F.col("seen_print"))).alias("b")).select("*", "b.*").drop("b")
    pairs = pairs.join(index, ["size", "block", "bits"]).where(near).dropDuplicates(["doc_id", "start", "item_id", "own"])
    common = F.size(F.array_intersect(counted(F.col("seen")), counted(F.col("own"))))
    alike = common / (F.size("seen") + F.size("own") - common)
    return (
        pairs.select("doc_id", "item_id", alike.alias("similarity"), "start")
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.max_by("start", F.struct("similarity", -F.col("start"))).alias("first_word"))
    )
