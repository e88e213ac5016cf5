"""Whole-column text work in numpy: word bounds, hashes of spans, word n-grams.

An Arrow string column keeps all its texts in one buffer.  The functions here
work on that buffer at once, so no Python object is made per word.  Words are
maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each byte of text takes several 8-byte array entries while a slice is worked on.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every byte of a UTF-8 text but continuation bytes starts a code point.
STARTS_CODE_POINT = (np.arange(256) & 0xC0) != 0x80

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value per byte; FOLDED gives A-Z the values of a-z.
EXACT = mix(np.arange(256, dtype=np.uint64))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

# Multipliers that make a word's place in an n-gram count.
_PLACES = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null texts are empty."""
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return content, bounds.astype(np.int64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``most`` bytes of text, each with its bytes and offsets.

    A longer text comes whole, in a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


class Words(NamedTuple):
    """Byte bounds of each word, and the row it belongs to."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the rows, in order; no word crosses a row's end."""
    space = IS_SPACE[data]
    edge = np.ones(len(data) + 1, bool)  # a space or a row's end lies just before
    edge[1:] = space
    edge[offsets] = True
    start = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space  # a space or a row's end lies just here
    edge[offsets] = True
    end = np.flatnonzero(~space & edge[1:]) + 1
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1)


class SpanHasher:
    """64-bit hashes of any spans of one buffer, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray, letters: np.ndarray = EXACT):
        powers, self._inverse = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(value ^ (end - start).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for the ``n`` words from each position; the caller keeps to one row's words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _PLACES[k]
    return mix(total)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, in key order, and which distinct key each entry has."""
    order = np.argsort(keys)
    ranked = keys[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])[:len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(fresh) - 1
    return order[fresh], which


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
