"""Links between near-equal vectors through an index of pivot permutations.

A vector is described by its nearest reference points (pivots), nearest first.
No two pivots link with each other, so a dense group has few of them, however
large it is, and its members name the same ones.
Every pivot has an inverted list of the vectors that name it.  Two vectors that
meet in a list and share enough pivots are candidates; their cosine in double
precision decides.  A pair is judged only in the list of its first shared pivot.
Long lists are cut into blocks and judged block by block, so no task holds more
than two blocks, and links are counted there instead of being written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from event_tiers.llm.components import components
from event_tiers.llm.storage import stored

MOST_PIVOTS = 4096
BLOCK = 1500


def unit(vectors: list[bytes]) -> np.ndarray:
    """The vectors, shorter ones filled up with zeros, scaled to length 1."""
    rows = [np.frombuffer(v, np.float64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row / np.abs(row).max()
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit(left: np.ndarray, width: int) -> np.ndarray:
    """``left`` with exactly ``width`` columns, cut or filled up with zeros."""
    return np.pad(left[:, :width], ((0, 0), (0, max(0, width - left.shape[1]))))


def apart(points: np.ndarray, cosine: float) -> np.ndarray:
    """The ``points`` without those that link with an earlier one that is kept."""
    free, kept = np.ones(len(points), bool), []
    for i in range(len(points)):
        if free[i]:
            kept.append(i)
            free &= points @ points[i] < cosine
    return points[kept]


def link_vectors(vectors: DataFrame, cosine: float = 0.9, named: int = 12, shared: int = 1) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors link if their cosine is at least ``cosine``; a shorter vector counts
    as if it ended in zeros.  Vectors that are null, empty or zero or hold a null
    or non-finite number link with nothing.  Equal vectors are one entry of the
    index.  ``named`` pivots describe a vector; they are what :func:`apart` leaves
    of about four times the square root of the number of different vectors,
    ``MOST_PIVOTS`` at most.  Pairs that share fewer than ``shared`` of them are
    not looked at.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    usable = F.coalesce(~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.withColumn("embedding", F.when(usable, F.col("embedding")))
    nodes = vectors.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"node": b["node"], "copies": b["copies"], "vector": [np.asarray(v, np.float64).tobytes() for v in b["embedding"]]})

    nodes = stored(nodes.mapInPandas(pack, "node long, copies long, vector binary"), "vector-nodes")
    n = nodes.count()
    pivots = min(MOST_PIVOTS, max(named, 4 * math.isqrt(n)))
    points = [bytes(r["vector"]) for r in nodes.orderBy(F.xxhash64("node"), "node").select("vector").limit(pivots).collect()]
    shared_points = nodes.sparkSession.sparkContext.broadcast(apart(unit(points), cosine))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        references = shared_points.value
        for batch in batches:
            near = fit(unit(list(batch["vector"])), references.shape[1]) @ references.T
            own = np.argsort(-near, axis=1, kind="stable")[:, :named]
            yield batch.assign(pivots=[np.sort(x).astype(np.int32) for x in own])

    described = stored(nodes.mapInPandas(describe, "node long, copies long, vector binary, pivots array<int>"), "vector-pivots")
    entries = described.withColumn("pivot", F.explode("pivots"))
    lengths = described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, own).alias("low"), F.greatest(other, own).alias("high")),
    )
    entries = entries.join(lengths, "pivot").withColumn("block", own).withColumn("pair", F.explode(pairs))

    def judge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = key
        rows = rows.sort_values("node", ignore_index=True)
        units, node = unit(list(rows["vector"])), rows["node"].to_numpy()
        names = np.zeros((len(rows), int(max(p[-1] for p in rows["pivots"])) + 1), np.float32)
        for i, own in enumerate(rows["pivots"]):
            names[i, own] = 1
        if names[:, :pivot].all(axis=0).any():  # an earlier list has all pairs
            return pd.DataFrame({"node": [], "peer": [], "links": []}, dtype=np.int64)
        linked = units @ units.T >= cosine
        linked &= names[:, :pivot] @ names[:, :pivot].T == 0  # else an earlier list has the pair
        if shared > 1:
            linked &= names @ names.T >= shared
        if low != high:
            linked &= rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()
        np.fill_diagonal(linked, False)
        links = linked @ rows["copies"].to_numpy()
        a, b = np.nonzero(linked)
        root = np.arange(len(rows))
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            root = root[root]
            if (root == before).all():
                break
        some = links > 0
        return pd.DataFrame({"node": node[some], "peer": node[root[some]], "links": links[some]})

    found = entries.groupBy("pivot", "pair.low", "pair.high").applyInPandas(judge, "node long, peer long, links long")
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")).distinct())
    nodes = nodes.join(links, "node", "left").join(parts, "node", "left").select(
        F.col("node"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    members = vectors.where("embedding is not null")
    first = members.groupBy("embedding").agg(F.min("vec_id").alias("node"))
    linked = members.join(first, "embedding").select("vec_id", "node").join(nodes, "node").drop("node")
    alone = vectors.where("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
