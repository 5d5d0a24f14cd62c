"""Text quality by a sparse ensemble of rules.

Statistics of a text (letter case, symbols, repetition, word and line lengths)
feed small decision trees.  Every path from a tree's root to a node is a rule,
a conjunction of bounds on statistics.  A logistic regression with lasso
penalty gives most rules weight 0; the others become one Spark column
expression that scores any number of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored
from event_tiers.llm.words import chunks, shingles, word_hashes

STATISTICS = [
    "words", "word_length", "upper", "digits", "marks", "symbols", "other", "line_length",
    "distinct_words", "distinct_triples", "repeated_next", "top_word",
]
#: Byte classes in the order of STATISTICS: upper case, digits, sentence marks, other ASCII symbols, beyond ASCII.
CLASSES = np.zeros(256, np.uint8)
CLASSES[65:91], CLASSES[48:58] = 1, 2
CLASSES[list(b".,;:!?'\"-()")] = 3
CLASSES[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 4
CLASSES[128:] = 5
TEST = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)")
Rule = tuple[tuple[int, str, float], ...]


@dataclass
class Model:
    intercept: float
    rules: list[tuple[float, Rule]]


def describe(text: bytes, words: np.ndarray) -> list[float]:
    """The STATISTICS of one text; shares are of its bytes or words, and all are 0 for an empty text."""
    size, n = max(1, len(text)), len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    kinds = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=6) / size
    triples = shingles(words, 3)
    _, often = np.unique(words, return_counts=True)
    return [
        float(n), size / n, *kinds[1:], size / (1 + text.count(b"\n")),
        len(often) / n, len(np.unique(triples)) / len(triples), float(np.mean(words[1:] == words[:-1])) if n > 1 else 0.0, often.max() / n,
    ]


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array ``stats`` for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in chunks(batch["text"]):
                words, at = word_hashes(own)
                rows += [describe(text, words[at[i] : at[i + 1]]) for i, text in enumerate(own)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": rows})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, stats array<double>")


def tree_rules(printed: str) -> list[Rule]:
    """All paths of a forest in the text form of Spark's tree models."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, str, float]]] = []
    for line in printed.splitlines():
        if m := TEST.search(line):
            depth = len(line) - len(line.lstrip())
            path = [x for x in path if x[0] < depth] + [(depth, (int(m[2]), m[3], float(m[4])))]
            found[tuple(sorted({x[1] for x in path}))] = None
        elif "Tree" in line:
            path = []
    return list(found)


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for feature, sign, bound in rule:
        value = F.col("stats")[feature]
        out = out & (value <= bound if sign == "<=" else value > bound)
    return out


def fit(labelled: DataFrame, trees: int = 16, depth: int = 3, penalty: float = 0.002) -> Model:
    """Learn from ``labelled`` (stats, label 0 or 1).  Without both labels the model scores the labels' mean."""
    rows = labelled.where("label in (0, 1)").select("stats", F.col("label").cast("double").alias("label"))
    n, mean = rows.agg(F.count("*"), F.mean("label")).first()
    if not n or mean in (0.0, 1.0):
        rate = min(max(mean if n else 0.5, 0.001), 0.999)
        return Model(float(np.log(rate / (1 - rate))), [])
    vector = rows.select("label", array_to_vector("stats").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(vector)
    rules = tree_rules(forest.toDebugString)
    flags = F.array(*[holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(rows.select("label", array_to_vector(flags).alias("features")))
    kept = [(float(w), r) for w, r in zip(lasso.coefficients.toArray(), rules) if w]
    return Model(float(lasso.intercept), kept)


def score(model: Model) -> Column:
    """The probability of label 1 as an expression over ``stats``."""
    total = F.lit(model.intercept)
    for weight, rule in model.rules:
        total = total + F.when(holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.3) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) for every row of ``docs`` (doc_id, text).

    ``labels`` holds doc_id and quality; only rows whose doc_id meets ``learn``
    are learnt from.  Empty and null texts have statistics of 0 and a score too.
    """
    stats = stored(statistics(docs), "text-statistics")
    labels = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null").where(learn)
    model = fit(stored(stats.join(labels, "doc_id").select("stats", "label"), "labelled-statistics"))
    out = stats.select("doc_id", score(model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
