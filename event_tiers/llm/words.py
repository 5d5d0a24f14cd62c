"""Hashes of words and word shingles for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes that separate words; all others, also of longer characters, belong to words.
SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _byte_codes() -> np.ndarray:
    """A fixed random number for each byte, the same for A-Z as for a-z, and 0 for white space."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(SPACE)] = 0
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


CODES = _byte_codes()
_tables = [powers(BASE, 0), powers(INVERSE, 0)]


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in lists of about ``CHUNK_BYTES``; null becomes empty."""
    own, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if own and size + len(data) > CHUNK_BYTES:
            yield own
            own, size = [], 0
        own.append(data)
        size += len(data)
    if own:
        yield own


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and the number of words before each text and in all."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if len(data) > len(_tables[0]):
        _tables[:] = powers(BASE, len(data) + CHUNK_BYTES), powers(INVERSE, len(data) + CHUNK_BYTES)
    codes = CODES[data]
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False))
    begin, end = edges[::2], edges[1::2]
    codes *= _tables[0][: len(codes)]
    sums = np.cumsum(codes, dtype=np.uint64)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    hashes = mix((sums[end - 1] - before) * _tables[1][begin] + (end - begin).astype(np.uint64))
    ends = np.cumsum([len(x) + 1 for x in texts])
    return hashes, np.concatenate(([0], np.searchsorted(begin, ends)))


def word_starts(text: bytes) -> np.ndarray:
    """Where the words of a text begin."""
    return np.flatnonzero(np.diff(CODES[np.frombuffer(text, np.uint8)] != 0, prepend=False))[::2]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; with fewer words, of the whole run; none without words."""
    n = min(size, len(words))
    if not n:
        return words
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * BASE + words[i : len(words) - n + 1 + i])
    return out
