"""Ranked search against scoring every document, over small segments and blocks."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from event_tiers.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, queries, top=10):
    counts = {i: Counter(terms(t)) for i, t in docs if i is not None}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, words = sum(x > 0 for x in lengths.values()), max(1, sum(lengths.values()))
    holding = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in queries:
        scores = {}
        for i, c in counts.items():
            damp = 8 * (25 + 75 * lengths[i] * n // words)
            scores[i] = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + damp)) for t in terms(text) if c[t]
            )
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


def search(spark, docs, queries):
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, item_id string, score int")
    asked = spark.createDataFrame([(i, t, 5) for i, t in queries], "item_id string, text string, doc_id int")
    return {tuple(r) for r in lexical_search.rank_documents(table.repartition(3), asked).collect()}


ODD = [None, "", " .,; ", "ÉCOLE école", "Été-2024 w1 W1", "w1"]


@pytest.mark.parametrize("seed", range(3))
def test_equals_scoring_every_document(spark, seed):
    draw = random.Random(seed)
    word = lambda: f"w{int(draw.paretovariate(0.6)) % 500}"
    docs = [(i, " ".join(word() for _ in range(draw.choice([1, 5, 40, 300])))) for i in range(1200)]
    docs += [(i, docs[0][1]) for i in range(2000, 2030)] + [(3000 + i, t) for i, t in enumerate(ODD)] + [(None, "w1 w2")]
    draw.shuffle(docs)
    queries = [(f"q{i}", " ".join(word() for _ in range(draw.choice([1, 3, 12])))) for i in range(25)]
    queries += [(f"odd{i}", t) for i, t in enumerate(ODD)] + [("copy", docs[0][1]), ("copy 2", docs[0][1]), ("unknown", "zz yy")]
    assert search(spark, docs, queries) == ranked(docs, queries)


def test_small_segments_and_blocks(spark):
    """Bounds reject blocks and documents only where many blocks and segments exist."""
    draw = random.Random(9)
    docs = [(i, " ".join(f"w{int(draw.paretovariate(0.5)) % 60}" for _ in range(draw.choice([3, 30])))) for i in range(3000)]
    texts = [t.encode() for _, t in docs]
    queries = ["w1 w2 w40", "w7", "w1 w1 w3 w50 w51"]
    hashes, starts = lexical_search.term_hashes(texts)
    asked = lexical_search.query_terms(pd.DataFrame({"item": range(3), "text": queries}))
    vocabulary = np.unique(asked["term"].to_numpy(np.uint64))
    n, words = len(docs), len(hashes)
    holding, parts = Counter(), []
    for low in range(0, n, 1000):
        own = range(low, low + 1000)
        doc = np.repeat(np.arange(1000), np.diff(starts[low : low + 1001]))
        part = hashes[starts[low] : starts[low + 1000]]
        hit = np.isin(part, vocabulary)
        keys, times = np.unique(doc[hit] * 100 + np.searchsorted(vocabulary, part[hit]), return_counts=True)
        parts.append(lexical_search.segment(list(own), np.diff(starts[low : low + 1001]).tolist(), keys // 100, keys % 100, times))
        holding.update(dict(zip(parts[-1]["terms"].tolist(), parts[-1]["counts"].tolist())))
    want = ranked(docs, list(enumerate(queries)))
    opened = 0
    for item, own in asked.groupby("item"):
        weighed = []
        for term, repeats in zip(own["term"], own["repeats"]):
            t = int(np.searchsorted(vocabulary, np.uint64(term)))
            weighed.append((t, repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))))
        best = []
        for row in parts:
            lists = lexical_search.Lists(row, n, words)
            best = lexical_search.search(lists, weighed, best, 10)
            opened += len(lists.open)
        assert {(item, r, i, -s) for r, (s, i) in enumerate(best, 1)} == {w for w in want if w[0] == item}
    assert opened < 3 * sum(len(row["lasts"]) // 8 for row in parts)


def test_empty_tables(spark):
    assert search(spark, [], [("q", "w1")]) == set() == search(spark, [(1, "w1")], [])
