"""Exact similarity join of texts on their sets of word shingles.

The universe of 64-bit shingle hashes is cut into ranges, the segments.  Two
sets that are similar enough differ in at most ``H`` shingles, a number that
follows from their sizes; spread over enough segments, these differences leave
some segment equal, or one shingle apart.  So a set is looked up by the hash of
each exact segment and, for the segments that tolerate one difference, also by
the hashes with one shingle deleted (pigeonhole: ``exact + 2 * tolerant > H``).

Short segments are equal in many unrelated texts.  With ``spare`` more exact
segments than the pigeonhole needs, at least ``spare + 1`` of them are equal in
similar sets.  Each set leaves out its ``spare`` shortest ones, in an order that
equal segments have in common, so the longest equal segment stays in both.
How many segments of each kind a size band gets is a matter of expected cost.

Copies count as one set from the start.  In the bucket of a key every set is
compared with its leader, the smallest one so far.  Where that leaves a bucket unconnected, its sets
are compared with one of them drawn by lot: a set with many similar ones shares many buckets with them,
so it meets one of these in some bucket.  Only what is still apart is compared pair by pair.  Pairs whose sizes or parity bits rule out a link are dropped
inside the joins, so large groups of loosely related texts cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tiers.llm.components import components
from event_tiers.llm.storage import stored
from event_tiers.llm.words import chunks, mix, shingles, word_hashes

#: Chance that a text's shingle also occurs in an unrelated one, and the cost of a comparison in keys
#: (a tenth, and one text in ten has a similar size); they steer the choice of segments and no result.
SHARED, COMPARISON = 0.02, 0.01
#: Exact segments beyond those that are looked up, as shares of these, from which the plan chooses.
SPARE = (0.0, 0.1, 0.25, 0.5, 1.0, 2.0)
SEEN = 1_000_000
#: Rows of look-up keys that a task holds before it hands on what it can.
BUFFER = 1_000_000
#: Look-up keys that a task sends at once.
KEYS_SENT = 100_000


class Segments:
    """Size bands and their segments for a similarity of ``percent`` in 100 among ``texts`` texts."""

    def __init__(self, percent: int, texts: int):
        self.percent, self.texts = percent, texts
        self.bands, self.plans = [1], {}

    def band(self, size: int) -> int:
        """Sets of one band match only those of the same, the next and the previous band."""
        while self.bands[-1] <= size:
            self.bands.append(self.bands[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.bands, size, side="right")) - 1

    def apart(self, size: int, other: int) -> int:
        """How many shingles at most only one of two similar sets has."""
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def plan(self, band: int) -> tuple[int, int]:
        """Exact and tolerant segments for pairs whose smaller set is in ``band``, by the least expected cost."""
        if band in self.plans:
            return self.plans[band]
        size = self.bands[band + 1] - 1
        apart = self.apart(size, size * 100 // self.percent)
        tolerant, spare = np.meshgrid(np.unique(np.linspace(0, (apart + 1) // 2, 9).astype(int)), SPARE)
        looked_up = apart + 1 - 2 * tolerant
        exact = looked_up + np.ceil(looked_up * spare).astype(int)
        length = self.bands[band] / (exact + tolerant)
        # Lengths of segments follow a Poisson distribution; the longest exact ones are looked up.
        n = np.arange(64)
        chance = np.exp(n * np.log(length)[..., None] - length[..., None] - np.cumsum(np.log(np.maximum(n, 1))))
        longer = np.maximum(0, 1 - np.cumsum(chance, axis=-1))
        longest = np.clip((looked_up / np.maximum(exact, 1))[..., None] - longer, 0, chance)
        # An unrelated text meets a segment if it shares its shingles, all or all but one, and has no others there.
        met = exact * (longest * SHARED**n).sum(axis=-1) * np.exp(-length)
        met += tolerant * (chance * np.maximum(n, 1) * SHARED ** np.maximum(n - 1, 0)).sum(axis=-1) * np.exp(-length) * (1 + length)
        cost = looked_up + tolerant * (1 + length) + COMPARISON * self.texts * met
        best = np.unravel_index(np.argmin(cost), cost.shape)
        self.plans[band] = int(exact[best]), int(tolerant[best])
        return self.plans[band]

    def keys(self, own: np.ndarray) -> np.ndarray:
        """Look-up keys of a set of sorted distinct hashes."""
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(own), dtype=np.uint64)))
        out = []
        band = self.band(len(own))
        for low in {band, max(0, band - 1)}:
            exact, tolerant = self.plan(low)
            n = exact + tolerant
            edges = (np.arange(1, n) * (2**64 / n)).astype(np.uint64)
            at = np.concatenate(([0], np.searchsorted(own, edges), [len(own)]))
            salts = mix(np.arange(n, dtype=np.uint64) + np.uint64(low << 32))
            whole = sums[at[1:]] - sums[at[:-1]]
            other = len(own) * 100 // self.percent if low == band else self.bands[band] - 1
            looked_up = max(0, self.apart(len(own), other) + 1 - 2 * tolerant)
            longest = np.argsort(-np.diff(at[: exact + 1]), kind="stable")[:looked_up]
            out.append(mix(whole[longest] + salts[longest]))
            if tolerant:
                out.append(mix(whole[exact:] + salts[exact:]))
                segment = np.repeat(np.arange(exact, n), np.diff(at[exact:]))
                out.append(mix(whole[segment] - mix(own[at[exact] :]) + salts[segment]))
        return np.concatenate(out)


def parity(own: np.ndarray) -> np.ndarray:
    """At least two bits a hash, 256 or more, each telling whether an odd number of the hashes falls on it.

    A shingle that only one of two sets has changes one bit, so sets differ in
    at least as many shingles as their parities differ in bits.  The two halves
    of a parity make one of half the length when their differences are taken.
    """
    n = max(256, 1 << (2 * len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(n - 1)).astype(np.int64), minlength=n) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def bits_apart(one: Column, other: Column) -> Column:
    """In how many bits two parities differ, the longer one halved to the length of the other."""
    xor = lambda x, y: x.bitwiseXOR(y)
    halved = lambda x, n: F.when(F.size(x) > n, F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), xor)).otherwise(x)
    both = F.zip_with(halved(one, F.size(other)), halved(other, F.size(one)), xor)
    return F.aggregate(both, F.lit(0), lambda total, x: total + F.coalesce(F.bit_count(x), F.lit(0)))


def set_name(own: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(mix(np.array([mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64)]))[0].view(np.int64))


def shingle_sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    for own in chunks(texts):
        words, at = word_hashes(own)
        for i in range(len(own)):
            yield np.unique(shingles(words[at[i] : at[i + 1]], size))


def similar_texts(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Words are runs of other bytes than ASCII white space, A-Z lower-cased.  A
    text's set holds its distinct shingles of ``size`` words, or its whole
    sequence of words if that is shorter; null and blank texts have none and
    link with nothing.  Two texts link if ``100 * common >= percent * all``
    shingles; ``component_id`` is the smallest doc_id reachable by links.
    """
    segments = Segments(percent, max(1, docs.count()))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch["text"], size):
                bits = parity(own) if len(own) else None
                short = np.bitwise_xor.reduce(bits.reshape(-1, 4)) if len(own) else None
                rows.append((len(own), set_name(own) if len(own) else None, short, bits))
            n, set_ids, short, bits = zip(*rows) if rows else ((), (), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": n, "set_id": pd.array(set_ids, "Int64"), "short": short, "bits": bits})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        waiting, count = [], 0

        def ready() -> pd.DataFrame:
            names, keys = zip(*waiting)
            return pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "set_id": np.repeat(names, [len(k) for k in keys])})

        for batch in batches:
            for own in shingle_sets(batch["text"], size):
                if not len(own) or (name := set_name(own)) in seen:
                    continue  # copies in the same task send their keys once
                if len(seen) < SEEN:
                    seen.add(name)
                waiting.append((name, segments.keys(own)))
                count += len(waiting[-1][1])
                if count >= KEYS_SENT:
                    yield ready()
                    waiting, count = [], 0
        if waiting:
            yield ready()

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, set_id long, short array<long>, bits array<long>"
    described = stored(docs.mapInPandas(describe, schema), "shingle-counts")
    about = F.struct(F.col("n_shingles").alias("n"), *[F.col("short")[i].alias(f"b{i}") for i in range(4)], "bits")
    sets = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first(about).alias("set"))
    sets = stored(sets, "shingle-sets")

    # Keys go straight to their buckets: there are many more of them than of anything else here.
    buckets = docs.select("text").mapInPandas(look_up, "key long, set_id long").repartition("key")
    buckets = stored(buckets.mapInPandas(_shared_buckets, "key long, leader long, set_id long"), "shingle-buckets")
    texts = docs.join(sets.join(buckets.select("set_id").distinct(), "set_id").select(F.col("node").alias("doc_id")), "doc_id")

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "own": [x.view(np.int64) for x in shingle_sets(batch["text"], size)]})

    spelt = stored(texts.mapInPandas(spell, "node long, own array<long>"), "shingle-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """The ``pairs`` (a, b) of nodes that are similar."""
        left, right = spelt.toDF("a", "own_a"), spelt.toDF("b", "own_b")
        common = F.size(F.array_intersect("own_a", "own_b"))
        either = F.size("own_a") + F.size("own_b") - common
        return pairs.join(left, "a").join(right, "b").where(common * 100 >= either * percent).select("a", "b")

    left, right = sets.toDF("leader", "a", "set_a"), sets.toDF("set_id", "b", "set_b")
    differ = sum(F.bit_count(F.col(f"set_a.b{i}").bitwiseXOR(F.col(f"set_b.b{i}"))) for i in range(4))
    sizes = F.col("set_a.n"), F.col("set_b.n")
    most = (sizes[0] + sizes[1]) * (100 - percent)
    near = (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (differ * (100 + percent) <= most)
    near &= bits_apart(F.col("set_a.bits"), F.col("set_b.bits")) * (100 + percent) <= most

    def starred(pairs: DataFrame) -> DataFrame:
        """The links among ``pairs`` (leader, set_id)."""
        return stored(linked(pairs.distinct().join(left, "leader").join(right, "set_id").where(near).select("a", "b")), "shingle-links")

    def mixed_buckets(found: DataFrame) -> DataFrame:
        """key, set_id and part (its component) of the buckets that hold sets of different components."""
        parts = sets.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("part"))
        members = buckets.select("key", "set_id").distinct().join(parts, "set_id")
        mixed = members.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("key")
        return members.join(mixed, "key")

    links = starred(buckets.where("leader != set_id").select("leader", "set_id"))
    found = stored(components(links), "shingle-components")

    members = stored(mixed_buckets(found), "shingle-mixed")
    lot = F.min_by(F.struct(F.col("set_id").alias("leader"), F.col("part").alias("part_a")), F.xxhash64("key", "set_id"))
    drawn = members.groupBy("key").agg(lot.alias("drawn")).select("key", "drawn.*")
    links = links.union(starred(members.join(drawn, "key").where("part != part_a").select("leader", "set_id")))
    found = stored(components(links), "shingle-components")

    members = stored(mixed_buckets(found).join(right, "set_id").select("key", "b", "set_b", "part"), "shingle-rest")
    others = members.toDF("key", "a", "set_a", "part_a")
    rest = members.join(others, "key").where((F.col("part_a") < F.col("part")) & near).select("a", "b").distinct()
    rest = stored(linked(rest), "shingle-links")
    if not rest.isEmpty():
        found = stored(components(links.union(rest)), "shingle-components")

    nodes = sets.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set_id").join(nodes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared_buckets(batches: Iterator[pd.DataFrame], most: int = BUFFER) -> Iterator[pd.DataFrame]:
    """The rows of keys that several sets have, with a smaller set as leader; a key's rows are in one task.

    After every ``most`` rows each key keeps its smallest set only and hands on
    the others, so a key of any number of sets takes no more memory than that.
    If a still smaller set follows, the earlier leader is handed on under it.
    """
    key, own, open_ = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    waiting, size = [], 0

    def settle() -> pd.DataFrame:
        """Sort what has come in, keep the leaders and return the others."""
        nonlocal key, own, open_
        key, own = (np.concatenate((a, *b)) for a, b in zip((key, own), zip(*waiting)))
        open_ = np.concatenate((open_, np.zeros(len(key) - len(open_), bool)))
        order = np.lexsort((own, key))
        key, own, open_ = key[order], own[order], open_[order]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        start = np.flatnonzero(new)
        leader = np.repeat(own[start], np.diff(np.append(start, len(key))))
        fresh = np.concatenate(([True], own[1:] != own[:-1])) & (own != leader)
        others = pd.DataFrame({"key": key[fresh], "leader": leader[fresh], "set_id": own[fresh]})
        # Leaders of keys that have handed on other sets belong to the result too.
        open_ = np.logical_or.reduceat(open_ | fresh, start)
        key, own = key[start], own[start]
        return others

    for batch in batches:
        if len(batch):
            waiting.append((batch["key"].to_numpy(), batch["set_id"].to_numpy()))
            size += len(batch)
        if size >= max(most, len(key)):
            yield settle()
            waiting, size = [], 0
    if waiting:
        yield settle()
    yield pd.DataFrame({"key": key[open_], "leader": own[open_], "set_id": own[open_]})
