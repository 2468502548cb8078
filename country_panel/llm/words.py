"""Words and word n-grams of whole texts as 64-bit hashes, one Arrow batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z compare as a-z. Separators and A-Z are single
bytes in UTF-8, so the work is done on the bytes of many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 19

_random = np.random.default_rng(5)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_CODES[~_IS_WORD] = 0
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Chunk(NamedTuple):
    """Documents ``first`` to ``last`` (exclusive) of a batch: their bytes, and where each begins and ends."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array, size: int = CHUNK_BYTES, rows: int | None = None) -> Iterator[Chunk]:
    """Whole documents in groups of about ``size`` bytes and at most ``rows`` documents; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + rows) if rows else last
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))


def word_starts(chunk: Chunk) -> np.ndarray:
    """Byte positions at which words begin."""
    word = _IS_WORD[chunk.data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = chunk.bounds[:-1][np.diff(chunk.bounds) > 0]
    begins[heads] = word[heads]
    return np.flatnonzero(begins)


def hashed_words(chunk: Chunk, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the bounds of each document in them."""
    starts = word_starts(chunk) if starts is None else starts
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(chunk.bounds), np.int64)
    spans = np.diff(starts, append=len(chunk.data))
    place = np.arange(starts[0], len(chunk.data)) - np.repeat(starts, spans)
    powers = _powers(1 << int(spans.max()).bit_length())
    hashes = np.add.reduceat(_CODES[chunk.data[starts[0] :]] * powers[place], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, chunk.bounds)


def ngrams(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and each document's bounds in them.

    A document with fewer words, but at least one, has its whole sequence as its only run.
    """
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, n > 0)
    out = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    runs = np.zeros(out[-1], np.uint64)
    for k in range(size):
        runs += padded[at + k] * _PLACES[k]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        whole = n[short].astype(np.uint64) * _PLACES[-1]
        for k in range(size - 1):
            whole += np.where(k < n[short], padded[bounds[short] + k], np.uint64(0)) * _PLACES[k]
        runs[out[short]] = whole
    return mix(runs), out


def sort_each(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort every document's values in place."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()


def distinct_each(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every document's distinct values in ascending order, and their bounds."""
    sort_each(values, bounds)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    keep[heads] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def sums_each(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every document's sum of values; 0 without any."""
    out = np.zeros(len(bounds) - 1, values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full])
    return out
