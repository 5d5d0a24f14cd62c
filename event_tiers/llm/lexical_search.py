"""Ranked lexical search with Block-Max MaxScore over an index in segments.

A term is a run of letters and digits; characters beyond ASCII belong to terms
and only A-Z are lower-cased.  The index holds, for every term that a query
uses, the documents with it in compressed blocks.  Each block also tells its
last document, its highest count and the shortest text in it, which bound the
scores inside without unpacking it.

A segment is searched once per query.  Terms whose highest scores cannot reach
the tenth best result so far even together are not essential: only the other
terms propose documents, and a proposed one is looked up in a further block
only while its score and the bounds of the blocks to come can still reach that
result.  Every task keeps the best results over all its segments, and these
short lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored
from event_tiers.llm.words import chunks, word_hashes

#: Separates terms: all ASCII characters but letters and digits.
SEPARATE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: A segment is closed at this many documents or entries, which bounds the memory of a task.
SEGMENT_DOCS = 1 << 16
SEGMENT_ENTRIES = 1 << 22
BLOCK = 256
#: Queries are taken in blocks of about this many bytes of text.
QUERY_BYTES = 1 << 23

SEGMENT = (
    "ids binary, lengths binary, terms array<int>, counts array<long>, docs long, words long,"
    " lasts binary, most binary, shortest binary, starts binary, payload binary"
)


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms, and the number of terms before each text and in all."""
    return word_hashes([text.translate(SEPARATE) for text in texts])


def packed(values: np.ndarray) -> bytes:
    """The bytes per number, then the numbers in their narrowest form."""
    kind = np.min_scalar_type(int(values.max()))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def unpacked(data: bytes, at: int, n: int) -> tuple[np.ndarray, int]:
    size = data[at]
    return np.frombuffer(data, f"u{size}", n, at + 1).astype(np.int64), at + 1 + size * n


def segment(ids: list, lengths: list, docs: np.ndarray, terms: np.ndarray, times: np.ndarray) -> dict:
    """One row of the index from entries (document, term, times), where documents are numbered from 0."""
    order = np.lexsort((docs, terms))
    docs, terms, times = docs[order], terms[order], times[order]
    lengths = np.array(lengths, np.int64)
    known, first, counts = np.unique(terms, return_index=True, return_counts=True)
    begins = np.concatenate([np.arange(f, f + n, BLOCK) for f, n in zip(first, counts)]) if len(known) else np.zeros(0, np.int64)
    ends = np.append(begins[1:], len(docs))[: len(begins)]
    parts, starts = [], [0]
    for begin, end in zip(begins, ends):
        parts.append(packed(np.diff(docs[begin:end], prepend=0)) + packed(times[begin:end]))
        starts.append(starts[-1] + len(parts[-1]))
    reduce = lambda how, values: how.reduceat(values, begins) if len(begins) else values
    return {
        "ids": np.array(ids, np.int64).tobytes(),
        "lengths": lengths.tobytes(),
        "terms": known.astype(np.int32),
        "counts": counts.astype(np.int64),
        "docs": int((lengths > 0).sum()),
        "words": int(lengths.sum()),
        "lasts": docs[ends - 1].astype(np.int64).tobytes() if len(begins) else b"",
        "most": reduce(np.maximum, times).astype(np.int64).tobytes(),
        "shortest": reduce(np.minimum, lengths[docs]).astype(np.int64).tobytes(),
        "starts": np.array(starts, np.int64).tobytes(),
        "payload": b"".join(parts),
    }


def index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Segments over all rows of ``docs`` (doc_id, text) for the terms with the sorted hashes ``vocabulary``."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, entries, size = [], [], [], 0
        for batch in batches:
            own = batch["doc_id"].tolist()
            for texts in chunks(batch["text"]):
                hashes, starts = term_hashes(texts)
                doc = np.repeat(np.arange(len(texts)), np.diff(starts))
                at = np.searchsorted(vocabulary, hashes)
                hit = at < len(vocabulary)
                hit[hit] = vocabulary[at[hit]] == hashes[hit]
                keys, times = np.unique(doc[hit] * len(vocabulary) + at[hit], return_counts=True)
                entries.append((keys // max(1, len(vocabulary)) + len(ids), keys % max(1, len(vocabulary)), times))
                ids += own[: len(texts)]
                own = own[len(texts) :]
                lengths += np.diff(starts).tolist()
                size += len(keys)
                if len(ids) >= SEGMENT_DOCS or size >= SEGMENT_ENTRIES:
                    yield pd.DataFrame([segment(ids, lengths, *map(np.concatenate, zip(*entries)))])
                    ids, lengths, entries, size = [], [], [], 0
        if ids:
            yield pd.DataFrame([segment(ids, lengths, *map(np.concatenate, zip(*entries)))])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInPandas(build, SEGMENT)


def norms(lengths: np.ndarray, docs: int, words: int, flat: int = 75) -> np.ndarray:
    """How much texts of these lengths dampen counts; 100 for the average length, of which ``flat`` percent count."""
    known, place = np.unique(lengths, return_inverse=True)
    # Python's whole numbers, as the product can pass 64 bits in a large corpus.
    return np.array([100 - flat + flat * n * docs // max(1, words) for n in known.tolist()], np.int64)[place]


def gain(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What one term adds to a score before its weight; it rises with ``times`` and falls with ``norm``."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


class Lists:
    """The lists of one segment; ``unpack`` opens single blocks."""

    def __init__(self, row: dict, docs: int, words: int) -> None:
        read = lambda name: np.frombuffer(row[name], np.int64)
        self.ids, self.lasts, self.starts, self.payload = read("ids"), read("lasts"), read("starts"), row["payload"]
        self.norms = norms(read("lengths"), docs, words)
        self.bounds = gain(read("most"), norms(read("shortest"), docs, words))
        terms, self.sizes = np.asarray(row["terms"]).tolist(), np.asarray(row["counts"], np.int64)
        ends = np.cumsum(-(-self.sizes // BLOCK)).tolist()
        self.span = dict(zip(terms, zip([0, *ends], ends)))
        self.sizes = dict(zip(terms, self.sizes.tolist()))
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def unpack(self, term: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to their scores."""
        if block not in self.open:
            n = min(BLOCK, self.sizes[term] - BLOCK * (block - self.span[term][0]))
            gaps, at = unpacked(self.payload, int(self.starts[block]), n)
            docs = np.cumsum(gaps)
            self.open[block] = docs, gain(unpacked(self.payload, at, n)[0], self.norms[docs])
        return self.open[block]


def search(lists: Lists, terms: list[tuple[int, int]], best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
    """``best`` (minus score, id) brought up to date with a segment, for the query ``terms`` (term, weight)."""
    found = [(w * int(lists.bounds[slice(*lists.span[t])].max()), t, w) for t, w in terms if t in lists.span and w > 0]
    found.sort()
    reach = np.cumsum([0] + [bound for bound, _, _ in found])
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def floor() -> int:
        """The score to reach: the ``top``-th best known, as scores found so far can only rise."""
        known = np.concatenate([scores, [-score for score, _ in best]])
        return max(1, int(np.partition(known, -top)[-top])) if len(known) >= top else 1

    rest = len(found)
    while rest and reach[rest] >= floor():  # the terms left could still lift a new document into the results
        rest -= 1
        _, term, weight = found[rest]
        blocks = [lists.unpack(term, block) for block in range(*lists.span[term])]
        gains = np.concatenate([scores, *[weight * gained for _, gained in blocks]])
        docs, place = np.unique(np.concatenate([docs, *[there for there, _ in blocks]]), return_inverse=True)
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, place, gains)
    while rest and len(docs):
        rest -= 1
        _, term, weight = found[rest]
        first, last = lists.span[term]
        block = first + np.searchsorted(lists.lasts[first:last], docs)
        bound = np.where(block < last, weight * lists.bounds[np.minimum(block, last - 1)], 0)
        keep = scores + bound + reach[rest] >= floor()
        docs, scores, block = docs[keep], scores[keep], block[keep]
        for b in np.unique(block[block < last]).tolist():
            there, gained = lists.unpack(term, b)
            own = np.flatnonzero(block == b)
            at = np.searchsorted(there, docs[own])
            hit = there[at] == docs[own]
            scores[own[hit]] += weight * gained[at[hit]]
    keep = scores >= floor()
    return sorted([*best, *zip((-scores[keep]).tolist(), lists.ids[docs[keep]].tolist())])[:top]


def query_terms(queries: pd.DataFrame) -> pd.DataFrame:
    """item, term and repeats for every term of the texts."""
    hashes, starts = term_hashes([t.encode("utf-8", "surrogatepass") if t else b"" for t in queries["text"]])
    item = np.repeat(queries["item"].to_numpy(), np.diff(starts))
    return pd.DataFrame({"item": item, "term": hashes}).value_counts().reset_index(name="repeats")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0; equal
    scores are ranked by ascending doc_id.  A null text has no terms, rows
    without a doc_id are left out, and queries without a known term have no
    result.  Queries are searched in blocks, so their number is not limited.
    """
    queries = stored(queries.select("item_id", "text"), "queries")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    out = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        ranked = rank_block(docs, part, top)
        out = ranked if out is None else out.unionByName(ranked)
    return out


def rank_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """:func:`rank_documents` for queries that fit into memory."""
    spark = docs.sparkSession
    items = queries.toPandas()
    items["item"] = np.arange(len(items))
    terms = query_terms(items)
    vocabulary = np.unique(terms["term"].to_numpy(np.uint64))
    segments = stored(index(docs, vocabulary), "index")

    totals = segments.agg(F.sum("docs"), F.sum("words")).first()
    n_docs, n_words = totals[0] or 0, totals[1] or 0
    holding = segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts")).collect()
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding}
    terms["term"] = np.searchsorted(vocabulary, terms["term"].to_numpy(np.uint64))
    wanted = {
        item: [(t, weight[t] * r) for t, r in zip(own["term"].tolist(), own["repeats"].tolist()) if t in weight]
        for item, own in terms.groupby("item")
    }

    def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in wanted}
        for batch in batches:
            for row in batch.to_dict("records"):
                lists = Lists(row, n_docs, n_words)
                for item, own in wanted.items():
                    best[item] = search(lists, own, best[item], top)
        rows = [(item, doc, -score) for item, found in best.items() for score, doc in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype("int64")

    found = segments.mapInPandas(best_of_task, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(list(zip(items["item"].tolist(), items["item_id"].tolist())), f"item long, item_id {dict(queries.dtypes)['item_id']}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
