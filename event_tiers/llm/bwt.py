"""Repeated strings from merged Burrows-Wheeler transforms.

A symbol is the hash of ``STRIDE`` bytes and a text is ``STRIDE`` interleaved
strings of such symbols, one for each first byte, so a few symbols span a long
repeat while every byte position keeps a suffix of its own.  Each shard of texts
gets its transform alone.  Merging starts from the shards one after another and
refines their interleaving: one round moves every suffix to its predecessor,
bucketed by the predecessor's symbol, and so orders all suffixes by one symbol
more.  Block borders carried along are the common prefixes: after ``n`` rounds,
suffixes of one block share their first ``n`` symbols.
"""

from __future__ import annotations

import numpy as np

from event_tiers.llm.words import mix, powers

STRIDE = 100
END = np.uint64(0)  # the symbol after a string's last
BYTES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
BASE = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Hashes:
    """Hashes of any stretch of ``data``."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.back = powers(INVERSE, n + 1)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTES[data] * powers(BASE, n), dtype=np.uint64)))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the joined ``texts`` in suffix order, each text followed by one more, and the symbol before each."""
    sizes = np.array([len(x) + 1 for x in texts])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    at = np.arange(len(first))
    ends = at - first > size - 1 - STRIDE
    symbols = np.full(len(at), END)
    full = at[~ends]
    symbols[full] = Hashes(np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)).of(full, full + STRIDE) | np.uint64(1)
    # Strings are circular: before a string's first symbol stands its end.
    before = at - STRIDE
    head = np.flatnonzero(at - first < STRIDE)
    cycle = size[head] - (at[head] - first[head])  # positions from here to the text's last, and one
    before[head] = at[head] + (cycle - 1) // STRIDE * STRIDE
    order = at
    for _ in range(-(-int(sizes.max()) // STRIDE) + 1):
        order = before[order]
        order = order[np.argsort(symbols[order], kind="stable")]
    return order, symbols[before[order]]


def merge(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and block of every suffix of all shards, in the order of their first ``rounds`` symbols."""
    shard = np.repeat(np.arange(len(transforms)), [len(x) for x in transforms])
    block = np.zeros(len(shard), np.int64)
    symbols = np.empty(len(shard), np.uint64)
    for _ in range(rounds):
        for i, own in enumerate(transforms):
            symbols[shard == i] = own
        order = np.argsort(symbols, kind="stable")
        ordered, block, shard = symbols[order], block[order], shard[order]
        border = (ordered[1:] != ordered[:-1]) | (block[1:] != block[:-1]) | (ordered[1:] == END)
        block = np.concatenate(([0], np.cumsum(border)))
    return shard, block


def repeated_starts(texts: list[bytes], length: int, shard_bytes: int = 1 << 19) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that also start elsewhere in ``texts``."""
    if length % STRIDE:
        raise ValueError(f"length must be a multiple of {STRIDE}")
    shards, size = [[]], 0
    for text in texts:
        if shards[-1] and size + len(text) > shard_bytes:
            shards.append([])
            size = 0
        shards[-1].append(text)
        size += len(text)
    built = [transform(x) for x in shards]
    shard, block = merge([symbols for _, symbols in built], length // STRIDE)
    again = np.bincount(block)[block] > 1
    out = []
    for i, (order, _) in enumerate(built):
        hits = np.zeros(len(order), bool)
        hits[order] = again[shard == i]
        at = 0
        for text in shards[i]:
            out.append(np.flatnonzero(hits[at : at + max(0, len(text) - length + 1)]))
            at += len(text) + 1
    return out
