"""The schema that producers really send: every field's JSON types, nested fields included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from event_tiers.functions.payload import as_text, is_json_object
from event_tiers.operators.events import topic_rows

COUNT = ["day", "field", "type"]


def json_type(value: Column) -> Column:
    """string, integer (also 1.0), fraction, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(number % 1 == 0, "integer")
        .otherwise("fraction")
    )


def payload_field_types(messages: DataFrame, deepest: int = 32) -> DataFrame:
    """Messages per broker day, field and JSON type, and whether a field has more than one type that day.

    Fields of nested objects are named ``outer.inner``; arrays are not entered.
    Null counts as a type, but not as a conflict.  Only messages that hold one
    JSON object take part, each log position once; of repeated names in an
    object the last counts.  Each depth is one pass over the log; an error is
    raised when objects are nested more than ``deepest`` deep.
    """
    spark = messages.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = topic_rows(messages).select("partition", "offset", F.to_date("timestamp").alias("day"), as_text("value").alias("text"))
    rows = rows.dropDuplicates(["partition", "offset"]).where(is_json_object(F.col("text")))
    level = rows.select("day", F.lit("").alias("above"), F.try_parse_json("text").alias("object"))
    counts = None
    for _ in range(deepest):
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
        inside = inside.select("day", F.concat("above", "key").alias("field"), "value", json_type(F.col("value")).alias("type"))
        found = inside.groupBy(*COUNT).agg(F.count("*").alias("messages")).checkpoint()
        counts = found if counts is None else counts.union(found)
        if found.where("type = 'object'").isEmpty():
            break
        level = inside.where("type = 'object'").select("day", F.concat("field", F.lit(".")).alias("above"), F.col("value").alias("object"))
    else:
        raise ValueError(f"objects are nested more than {deepest} deep")
    counts = counts.groupBy(*COUNT).agg(F.sum("messages").alias("messages"))
    kinds = F.count_if(F.col("type") != "null").over(Window.partitionBy("day", "field"))
    return counts.withColumn("conflict", kinds > 1)
