"""Sets of hashed word shingles, computed for many texts at once with numpy.

Words are what lies between ASCII white space, with A-Z in lower case.  The
shingles of a text are its runs of ``width`` words; a shorter text is one
shingle as a whole.  Each shingle becomes a well-mixed 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
SPREAD = np.array([(BASE * (2 * k + 3)) % 2**64 | 1 for k in range(64)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    def upto(base: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors)
    return upto(BASE), upto(pow(BASE, -1, 2**64))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, and for each text the number of words before it."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inner = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens, shuts = inner.copy(), np.append(inner, False)
    opens[1:] &= ~inner[:-1]
    shuts[1:-1] = inner[:-1] & ~inner[1:]
    shuts[0], shuts[-1] = False, inner[-1]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inner[edges]
    shuts[edges] = inner[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(shuts)
    size = 1 << int(len(data)).bit_length()
    powers, inverse = _powers(max(size, 2 * CHUNK_BYTES))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def _sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    if not len(data):
        yield from (np.zeros(0, dtype=np.uint64) for _ in bounds[1:])
        return
    hashes, first = _word_hashes(data, bounds)
    padded = np.append(hashes, np.zeros(width, dtype=np.uint64))
    whole = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(width):
        whole += padded[k:k + len(hashes)] * SPREAD[k]
    whole = mix(whole)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= width:
            yield np.unique(whole[start:end - width + 1])
        elif end > start:
            few = (hashes[start:end] * SPREAD[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            yield mix(np.array([few], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of about a megabyte of texts at a time, and where each text starts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time the hashes of all their words, and the number of
    words before each text and after the last.  A null text has no words."""
    for data, bounds in _chunks(texts):
        yield _word_hashes(data, bounds) if len(data) else (np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64))


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, sorted; none for a null or
    blank text.  Works on about a megabyte of text at a time."""
    for data, bounds in _chunks(texts):
        yield from _sets(data, bounds, width)
