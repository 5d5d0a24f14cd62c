"""Byte-level byte-pair encoding of whole texts, and its inverse.

A text is cut by the tokenizer's split pattern; each distinct piece is folded
into tokens by merging, again and again, the neighbouring parts whose joined
bytes have the lowest rank.  Every Python worker keeps the pieces it has seen,
so a frequent word is merged once.  Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the tokenizer splits texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 400_000
SHORT = 48
#: Stands for the rank of a pair that is no token.
NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece; of equal ranks the leftmost pair merges first."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > SHORT:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    found = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while found and (low := min(found)) != NEVER:
        i = found.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del found[i]
        if i < len(found):
            found[i] = ranks.get(parts[i] + parts[i + 1], NEVER)
        if i:
            found[i - 1] = ranks.get(parts[i - 1] + parts[i], NEVER)
    return [ranks[x] for x in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of candidate pairs, for pieces of any length."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that starts here; 0: merged into an earlier one
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[before[i] : stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class Pieces(dict):
    """Piece -> its ids as little-endian unsigned 32-bit integers, merged on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge(piece.encode("utf-8"), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= SHORT:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ids (binary: little-endian unsigned 32-bit) for every row of ``docs`` (doc_id, text).

    No special tokens are added or recognised.  Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one entry per token of the vocabulary

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, pieces = regex.compile(pattern), Pieces(shared.value)
        for batch in batches:
            ids = [b"".join(map(pieces.__getitem__, split.findall(text))) if text else b"" for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with ``data``, the UTF-8 bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = np.empty(max(shared.value.values(), default=0) + 1, object)
        for token, rank in shared.value.items():
            tokens[rank] = token
        for batch in batches:
            data = [b"".join(tokens[np.frombuffer(ids, "<u4")].tolist()) for ids in batch["ids"]]
            yield batch.assign(data=data)

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, ids binary, data binary")
