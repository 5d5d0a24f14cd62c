"""Validation, quarantine and business rules.

A message is classified from two reads of its payload: a typed read
(:func:`parse_payload`) and an untyped one (:func:`raw_fields`).  A field
missing from the untyped read is absent or JSON null; present there but null
in the typed read, it has the wrong type.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tiers.functions.payload import (
    REQUIRED_FIELDS,
    parse_payload,
    raw_fields,
)
from event_tiers.operators.events import topic_rows
from event_tiers.schemas import PAYLOAD


def distinct_positions(rows: DataFrame, position=("topic", "partition", "offset")) -> DataFrame:
    """One row per log position.  Rows at one position are exact copies, so
    ``distinct`` over the projected columns keeps exactly one of them, hash-aggregated
    with a map-side combine."""
    missing = [c for c in position if c not in rows.columns]
    if missing:
        raise ValueError(f"position columns missing: {missing}")
    return rows.distinct()


def checked_messages(messages: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Messages of the user event topic with typed, untyped and structural reads.

    Adds ``p`` (typed fields) and ``r`` (untyped fields, null unless the value is
    one JSON object), both computed once per row.
    """
    names = [f.name for f in PAYLOAD.fields]
    reads = F.struct(
        parse_payload("value").alias("p"),
        raw_fields("value", names).alias("r"),
    )
    # Expanded through a generator so that filters above never repeat the parses.
    return topic_rows(messages).select("partition", "offset", *keep, F.inline(F.array(reads)))


def field_state(field: str) -> Column:
    """'missing', 'mistyped' or 'ok' for one payload field of :func:`checked_messages`."""
    return (
        F.when(F.col(f"r.{field}").isNull(), F.lit("missing"))
        .when(F.col(f"p.{field}").isNull(), F.lit("mistyped"))
        .otherwise(F.lit("ok"))
    )


def validation_status(checked: DataFrame) -> DataFrame:
    """Status of each message: malformed, missing, mistyped or ok, plus its user id's state."""
    states = [field_state(f) for f in REQUIRED_FIELDS]
    any_missing = F.lit(False)
    any_mistyped = F.lit(False)
    for s in states:
        any_missing = any_missing | (s == "missing")
        any_mistyped = any_mistyped | (s == "mistyped")
    status = (
        F.when(F.col("r").isNull(), F.lit("malformed"))
        .when(any_missing, F.lit("missing"))
        .when(any_mistyped, F.lit("mistyped"))
        .otherwise(F.lit("ok"))
    )
    user_status = F.when(F.col("r").isNotNull(), field_state("user_id"))
    return checked.select(
        "partition", "offset", status.alias("status"), user_status.alias("user_status")
    )


def rejection_reasons(checked: DataFrame) -> Column:
    """Why a message cannot become an event; an empty array when it can.

    'malformed' stands alone.  Otherwise each required field may add
    'missing:<field>' or 'invalid:<field>', in the order event_id, event_type,
    timestamp.  Problems with user_id never reject a message.
    """
    per_field = [
        F.when(field_state(f) == "missing", F.lit(f"missing:{f}")).when(
            field_state(f) == "mistyped", F.lit(f"invalid:{f}")
        )
        for f in REQUIRED_FIELDS
    ]
    return F.when(F.col("r").isNull(), F.array(F.lit("malformed"))).otherwise(
        F.array_compact(F.array(*per_field))
    )


def split_quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) messages of the user event topic.

    ``rejected`` has the position, broker time, raw value and reasons; ``valid``
    has the envelope columns of the messages that can become events.  Together
    they hold every message of the topic exactly once per input row.
    """
    typed = topic_rows(messages).select("*", F.inline(F.array(F.struct(parse_payload("value").alias("p")))))
    complete = reduce(operator.and_, [F.col(f"p.{f}").isNotNull() for f in REQUIRED_FIELDS])
    valid = typed.where(complete).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    # Only the few incomplete messages are read again, to tell why.
    untyped = F.inline(F.array(F.struct(raw_fields("value", PAYLOAD.names).alias("r"))))
    checked = typed.where(~complete).select("partition", "offset", "timestamp", "value", "p", untyped)
    rejected = checked.select("partition", "offset", "timestamp", "value", rejection_reasons(checked).alias("reasons"))
    return valid, rejected


def active_types(catalog: DataFrame) -> DataFrame:
    """Catalog types whose ``is_active`` is true (null counts as not active)."""
    return catalog.where(F.col("is_active") == F.lit(True)).select("event_type").distinct()


def evaluate_rules(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per named rule: rows checked and rows where the rule does not hold.

    A rule is a boolean Column over one row; a null result counts as a failure.
    All rules are counted in one pass.
    """
    if not rules:
        raise ValueError("no rules given")
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("checked")]
    aggs += [
        F.count_if(~F.coalesce(rules[n], F.lit(False))).alias(f"f{i}") for i, n in enumerate(names)
    ]
    counts = rows.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(n).alias("rule"), F.col("checked"), F.col(f"f{i}").alias("failed"))
                for i, n in enumerate(names)
            ]
        )
    )
    return counts.select(stacked)


def stored_event_rules(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver rows with the columns the default rules need (``_active_type``)."""
    active = active_types(catalog).withColumn("_active_type", F.lit(True))
    return stored.join(active, on="event_type", how="left")


def default_rules() -> dict[str, Column]:
    """The rules a Silver row should meet."""
    return {
        "known_active_type": F.col("_active_type").isNotNull(),
        "plausible_time": (F.col("timestamp") >= F.lit("2000-01-01 00:00:00").cast("timestamp"))
        & (F.col("timestamp") < F.lit("2100-01-01 00:00:00").cast("timestamp")),
        "user_present": F.col("user_id").isNotNull(),
    }
