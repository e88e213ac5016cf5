"""Token ids for whole columns of text, encoding each distinct chunk once.

A chunk is a run of white space with the run of other characters after it.  The
tokenizer never joins text across the start of a chunk, so the ids of a text are
the ids of its chunks in order.  Workers keep the ids of the chunks they have met.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import columns

# White space that is not a single ASCII byte; texts with it are encoded whole.
_WIDE_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
                         rb"|\xe2\x81\x9f|\xe3\x80\x80")
KNOWN_CHUNKS = 1_000_000
# Chunks encoded at a time; each takes far more memory than its ids while it is worked on.
ENCODED_CHUNKS = 10_000
# Spark's tasks use every core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def spans_to_index(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``start[i] .. start[i] + length[i] - 1`` of all spans, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


class ColumnTokenizer:
    """Encodes texts with a ``tokenizers`` file.

    With ``literal``, the string of a special token in a text is ordinary text;
    otherwise it becomes that token, as the tokenizer does by itself.
    """

    def __init__(self, path: str, literal: bool = True):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = literal
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._start = np.empty(0, np.int64)
        self._length = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for i in range(0, len(texts), ENCODED_CHUNKS) for e in
                self._tokenizer.encode_batch_fast(texts[i:i + ENCODED_CHUNKS], add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        if len(self._keys) + len(keys) > KNOWN_CHUNKS:
            self._forget()
        encoded = self._encode(texts)
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        start = len(self._ids) + np.cumsum(length) - length
        new = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(length.sum()))
        self._ids = np.concatenate([self._ids, new])
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._start = np.insert(self._start, at, start)
        self._length = np.insert(self._length, at, length)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the offsets of each text's ids."""
        space = columns.IS_SPACE[data]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins = np.append(begins, False)
        begins[offsets[:-1]] = True
        begins[-1] = False
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        row = np.searchsorted(offsets, start, "right") - 1
        keys = columns.SpanHasher(data)(start, end)
        first, which = columns.distinct(keys)
        distinct = keys[first]
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        content = data.tobytes()
        if not known.all():
            if len(self._keys) + len(distinct) > KNOWN_CHUNKS:
                self._forget()
                known[:] = False
            new = first[~known]
            self._learn(distinct[~known], [content[a:b].decode() for a, b in
                                           zip(start[new].tolist(), end[new].tolist(), strict=True)])
            at = np.searchsorted(self._keys, distinct)
        length = self._length[at][which]
        ids = self._ids[spans_to_index(self._start[at][which], length)]
        sums = np.concatenate([[0], np.cumsum(length)])
        bounds = sums[np.searchsorted(row, np.arange(len(offsets)))]
        if _WIDE_SPACE.search(content):
            return self._whole(content, offsets, ids, bounds)
        return ids, bounds

    def _whole(self, content: bytes, offsets: np.ndarray, ids: np.ndarray,
               bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As given, but texts with wide white space are encoded in one go."""
        parts = np.split(ids, bounds[1:-1])
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            if _WIDE_SPACE.search(content, a, b):
                parts[i] = np.array(self._encode([content[a:b].decode()])[0], np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_loaded: dict[tuple[str, bool], ColumnTokenizer] = {}


def tokenizer_at(path: str, literal: bool = True) -> ColumnTokenizer:
    """The tokenizer of a file, loaded once per worker."""
    if (path, literal) not in _loaded:
        _loaded[path, literal] = ColumnTokenizer(path, literal)
    return _loaded[path, literal]
