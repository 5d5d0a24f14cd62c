"""From raw documents to token ids: five stages, each over all that the one before kept.

Every stage takes (spark, docs, tables_dir) with the columns of ``documents``
and returns a DataFrame; all but the last return the same columns.  Further
columns of ``docs`` are passed on.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tiers.llm import benchmark_leaks, byte_pairs, jobs, language, repeats, shingle_join
from event_tiers.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents near to a language of the labelled ones; a missing ``lang`` is filled in."""
    found = language.identify(docs.select("text", F.struct("*").alias("doc")), language.fit(docs)).where("not rejected")
    return found.select(*[
        F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col("doc").getField(c).alias(c) for c in docs.columns
    ])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of texts that share four fifths of their five-word shingles."""
    first = shingle_join.similar_texts(docs, size=5, percent=80).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their texts without passages of 50 words or 400 bytes that occur elsewhere; halves of cut characters go too."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "kept": [x.decode("utf-8", "ignore") for x in batch["kept"]]})

    cut = repeats.remove_passages(docs).select("doc_id", "kept").distinct().mapInPandas(read, "doc_id long, kept string")
    cut = cut.select(F.col("doc_id"), F.struct("kept").alias("cut"))
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(cut, "doc_id", "left")
    changed = {"text": F.col("cut.kept"), "n_chars": F.length("cut.kept")}
    return joined.select(*[
        F.when(F.col("cut").isNotNull(), changed[c].cast(t)).otherwise(F.col("doc").getField(c)).alias(c) if c in changed
        else F.col("doc").getField(c).alias(c)
        for c, t in docs.dtypes
    ])


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, jobs.read(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token ids, their number, and the text that they decode to."""
    ranks = byte_pairs.read_ranks(jobs.default_ranks())
    decoded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("data").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of what is left of ``documents`` after all stages."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
