"""Allow and block rules for URLs, matched by one sorted sweep over host names.

A host is turned round into a key, ``www.example.com`` -> ``com.example.www.``,
so that a host and all its subdomains form one interval of keys.  Intervals of
different rules nest or lie apart.  Where an interval begins or ends, the set
(stack) of rules in force changes; sorting these boundaries together with the
hosts gives each host the stack of the last boundary before it.  The longest
rule of the stack whose path begins the URL's path decides.

Only DataFrame functions are used.  Hosts are made distinct before the sweep,
so a host with a large share of all URLs is one row in it, and the sweep runs
in key ranges, each starting from the stack that the ranges before it leave.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path) as a DataFrame."""
    rows = [
        F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"))
        for v, h, p in [*rules, ("", "", "")]
    ]
    return spark.range(1).select(F.inline(F.array(*rows))).where("verdict != ''")


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    return F.translate(host, UPPER, UPPER.lower()), path


def host_key(host: Column) -> Column:
    """``www.example.com`` -> ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` holds verdict, rule_host and rule_path.  Of the rules that fit,
    the longest (host and path together, then host) wins; without one, ``rule``
    is null and ``default`` is the verdict.  URLs that are null or have no host
    fit no rule.  Repeated pages are judged each; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    stacks = rules_in_force(pages.select("host").where("host != ''").distinct(), rules)
    fits = F.filter("stack", lambda r: F.col("path").startswith(r["rule_path"]))
    best = F.array_max(fits)
    return (
        pages.join(stacks, "host", "left")
        .withColumn("best", best)
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def rules_in_force(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``host``, the ``stack`` of rules on it or on a parent domain."""
    bounds = _boundaries(rules)
    events = hosts.select(host_key(F.col("host")).alias("key"), "host", F.lit(None).cast(bounds.schema["stack"].dataType).alias("stack"))
    events = events.unionByName(bounds.withColumn("host", F.lit(None).cast("string")))
    # Equal keys must share a range: the boundary then stands before the host.
    events = stored(events.repartitionByRange("key").withColumn("range_id", F.spark_partition_id()), "url-sweep")

    sweep = Window.partitionBy("range_id").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    left_by = events.groupBy("range_id").agg(F.max_by("stack", F.when(F.col("host").isNull(), F.col("key"))).alias("left_stack"))
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = left_by.select("range_id", F.last("left_stack", ignorenulls=True).over(before).alias("carried"))
    return (
        events.withColumn("own", F.last("stack", ignorenulls=True).over(sweep))
        .where(F.col("host").isNotNull())
        .join(carried, "range_id")
        .select("host", F.coalesce("own", "carried").alias("stack"))
    )


def _boundaries(rules: DataFrame) -> DataFrame:
    """Where the stack changes: ``key`` and the ``stack`` in force from there on."""
    rule = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "verdict",
        "rule_path",
    )
    by_key = rules.groupBy(host_key(F.col("rule_host")).alias("key")).agg(F.collect_list(rule).alias("own"))
    parts = F.split(F.expr("left(key, length(key) - 1)"), r"\.", -1)
    domains = by_key.select(
        F.col("key").alias("inner"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "."), F.lit(".")))
        ).alias("key"),
    )
    nested = domains.join(by_key, "key").groupBy("inner").agg(
        F.flatten(F.collect_list("own")).alias("begin"),
        F.flatten(F.collect_list(F.when(F.col("key") != F.col("inner"), F.col("own")))).alias("end"),
    )
    # "/" follows "." in byte order, so it closes the interval of all keys that begin with the rule's.
    close = F.concat(F.expr("left(inner, length(inner) - 1)"), F.lit("/"))
    return nested.select(F.inline(F.array(
        F.struct(F.col("inner").alias("key"), F.col("begin").alias("stack")),
        F.struct(close.alias("key"), F.col("end").alias("stack")),
    )))
