"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for every node of ``edges`` (a, b).

    Each round hangs every node's larger neighbours under its smallest one and
    then every node under its smallest parent, until all hang under their
    component's smallest node; the number of rounds grows with the logarithm of
    the size of a component.  Edges of a node to itself are ignored.
    """
    edges = edges.select("a", "b").where("a != b")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(low).where("a != b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
