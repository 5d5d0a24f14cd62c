"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed three-byte sequences of its lower-cased letters,
weighted by TF-IDF and scaled to length 1.  Training counts document frequencies
over every labelled text, then clusters the vectors of a bounded sample of each
language into a few centroids.  The nearest centroid by cosine gives the
language; a text farther from it than nearly all training texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from event_tiers.llm.words import chunks
from event_tiers.session import send_few_texts_at_once

FEATURES = 4096
#: Texts with fewer different features lie farther from any centroid; their limit shrinks in proportion.
FULL = 100
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: Bytes as they count in sequences: all ASCII but a-z is a space.
FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


@dataclass
class Model:
    weights: np.ndarray  # inverse document frequency by feature
    centroids: np.ndarray  # one row of length 1 each
    languages: list[str]  # of the centroids
    limits: np.ndarray  # smallest cosine that a centroid accepts


def counts(texts: pd.Series) -> Iterator[np.ndarray]:
    """For each text, how often each feature occurs in it."""
    for own in chunks(t.lower() if t else t for t in texts):
        data = FOLD[np.frombuffer(b" " + b" ".join(own) + b" \x00", np.uint8)]
        code = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        space = data == 32
        code[space[1:-1] & (space[:-2] | space[2:])] = FEATURES  # between words
        at = 0
        for text in own:
            yield np.bincount(code[at : at + len(text)], minlength=FEATURES + 1)[:FEATURES]
            at += len(text) + 1


def vectors(texts: pd.Series, weights: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, n in zip(out, counts(texts)):
        row[:] = np.log1p(n) * weights
        row /= np.linalg.norm(row) or 1
    return out


def cluster(points: np.ndarray, k: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means from far-apart starts, and each point's cosine to its own."""
    centers = points.mean(axis=0, keepdims=True)
    while len(centers) < min(k, len(points)):
        centers = np.vstack((centers, points[np.argmin((points @ centers.T).max(axis=1))]))
    for _ in range(rounds):
        own = np.argmax(points @ centers.T, axis=1)
        centers = np.array([points[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centers)])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    return centers.astype(np.float32), (points @ centers.T).max(axis=1)


def fit(labelled: DataFrame, per_language: int = 400, centroids: int = 3, slack: float = 0.5) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang); rows without a language or a letter in the text are left out.

    Document frequencies come from all others, centroids from about ``per_language``
    rows of each language, picked by a hash of their id.  A centroid rejects what
    lies below ``slack`` times the cosine that 99 in 100 sampled texts reach.
    """
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where(F.col("text").rlike(LETTER.pattern) & F.col("lang").isNotNull())

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df, totals = np.zeros(FEATURES, np.int64), {}
        for batch in batches:
            for n in counts(batch["text"]):
                df += n > 0
            for lang, n in batch["lang"].value_counts().items():
                totals[lang] = totals.get(lang, 0) + n
        yield pd.DataFrame({"name": [*map(str, range(FEATURES)), *totals], "lang": [False] * FEATURES + [True] * len(totals), "n": [*df, *totals.values()]})

    sums = labelled.select("text", "lang").mapInPandas(frequencies, "name string, lang boolean, n long").groupBy("name", "lang").agg(F.sum("n").alias("n"))
    df, totals = np.zeros(FEATURES), {}
    for r in sums.collect():  # one row per feature and language
        if r["lang"]:
            totals[r["name"]] = r["n"]
        else:
            df[int(r["name"])] = r["n"]
    weights = np.log((1 + sum(totals.values())) / (1 + df)) + 1
    if not totals:
        return Model(weights, np.zeros((0, FEATURES), np.float32), [], np.zeros(0))

    def centers(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        found, near = cluster(vectors(rows["text"], weights), centroids)
        limit = slack * float(np.quantile(near, 0.01))
        return pd.DataFrame({"lang": key[0], "centroid": [c.tobytes() for c in found], "low": limit})

    share = F.create_map(*[x for lang, n in totals.items() for x in (F.lit(lang), F.lit(per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.where(draw < share[F.col("lang")]).groupBy("lang").applyInPandas(centers, "lang string, centroid binary, low double").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    return Model(
        weights,
        np.array([np.frombuffer(r["centroid"], np.float32) for r in rows]).reshape(-1, FEATURES),
        [r["lang"] for r in rows],
        np.array([r["low"] for r in rows]),
    )


def judge(texts: pd.Series, model: Model) -> pd.DataFrame:
    """lang_pred, score and rejected for each text."""
    known = np.array([bool(t and model.languages and LETTER.search(t)) for t in texts], bool)
    out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}, index=texts.index)
    if known.any():
        points = vectors(texts[known], model.weights)
        near = points @ model.centroids.T
        best = near.argmax(axis=1)
        score = near[np.arange(len(best)), best].clip(0, 1).astype(float)
        out.loc[known, "lang_pred"] = [model.languages[i] for i in best]
        out.loc[known, "score"] = score
        out.loc[known, "rejected"] = score < model.limits[best] * np.minimum(1, np.count_nonzero(points, axis=1) / FULL)
    return out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` (with a column text) and lang_pred, score and rejected.

    ``score`` is the cosine to the nearest centroid.  Null texts, texts without
    a letter and all texts under a model that saw none are ``und`` with score 0
    and rejected.  Equal texts get equal results.
    """
    send_few_texts_at_once(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # a few centroids per language

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def result(texts: pd.Series) -> pd.DataFrame:
        model = Model(**shared.value)
        return pd.concat([judge(texts.iloc[i : i + 1000], model) for i in range(0, max(1, len(texts)), 1000)])

    # Not deterministic in name only: it keeps the planner from running the function again for a filter on its result.
    return docs.withColumn("found", result.asNondeterministic()("text")).select("*", "found.*").drop("found")
