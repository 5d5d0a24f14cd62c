"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from event_tiers.llm import (
    benchmark_leaks,
    byte_pairs,
    byte_shards,
    language,
    lexical_search,
    main_text,
    mixing,
    near_vectors,
    quality,
    repeats,
    shingle_join,
    url_rules,
)
from event_tiers.operators.ordering import sequence_numbers

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SHARDS = 24


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under ``URL_RULES``."""
    return url_rules.judge_urls(read(spark, tables_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal byte size."""
    out = byte_shards.shard_by_bytes(read(spark, tables_dir, "documents"), SHARDS)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    return main_text.extract_main_text(read(spark, tables_dir, "pages"))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_ranks(ranks_path or default_ranks())
    decoded = byte_pairs.decode(byte_pairs.encode(read(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def id_fold(folds: int) -> Column:
    """A fixed fold of each document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit(docs.where(id_fold(3) != 1))
    out = language.identify(docs.select("doc_id", "text"), model)
    return out.select("doc_id", (id_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labelled ones."""
    out = quality.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), learn=id_fold(5) != 0)
    return out.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score", "predicted")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles."""
    return shingle_join.similar_texts(read(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses of strings of 400 bytes that the corpus holds elsewhere too."""
    docs = read(spark, tables_dir, "documents")
    cut = repeats.remove_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")).distinct()
    data = byte_shards.text_bytes(F.col("text"))
    whole = docs.select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("whole_sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
    )


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links to others of cosine 0.9 or more, and its component."""
    return near_vectors.link_vectors(read(spark, tables_dir, "embeddings"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items."""
    return benchmark_leaks.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes of every document.

    Sources in the order of their names weigh 3, 1 and 2 in turn.  Documents
    labelled good are twice as likely as unlabelled ones to fill the last pass
    over a source, poor ones half as likely.
    """
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sized = sized.join(labels, "doc_id", "left").withColumn("weight", weight)
    sources = sequence_numbers(docs.select("source", F.col("source").isNull().alias("unnamed")).distinct(), ("unnamed", "source"))
    turn = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.pmod(F.col("seq") - 1, F.lit(3)) + 1).cast("int"))
    mixed = mixing.mix_sources(sized, sources.select("source", turn.alias("source_weight")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each item of the benchmark."""
    return lexical_search.rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
