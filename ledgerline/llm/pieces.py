"""Sampled subword segmentations by forward filtering and backward sampling.

A text is a lattice: every vocabulary piece that fits at a place is an edge.  The
forward pass sums the weights of all paths to each place; the backward pass draws
the last edge of a path, then the one before it, and so on, so a whole
segmentation comes with exactly its probability.  Draws depend only on the row's
key and the place in the text, so any rerun gives the same pieces.

No piece joins text across a space that follows another character, so a text is
a row of short units, and equal units share one forward pass.  A character that
no piece covers is spelled with byte pieces.  Decoding joins the pieces' bytes
and gives back the exact text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.tokens import spans_to_index
from ledgerline.session import ship_package

# Sharpness of the draw: 0 makes all segmentations equally likely.
SHARPNESS = 1.0
_TEST_BITS = 20


class Vocabulary(NamedTuple):
    """Pieces by hash, quick tests for them and for their beginnings, ids and log weights; the ids of the byte pieces; all pieces' bytes."""

    keys: np.ndarray
    likely: np.ndarray
    begun: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    content: list[bytes]
    longest: int


_loaded: dict[str, Vocabulary] = {}


def vocabulary_at(path: str) -> Vocabulary:
    """The pieces of a ``sentencepiece`` model file, loaded once per worker.

    Its pieces are in order of frequency, so a piece's weight falls with its rank
    as word frequencies do.
    """
    if path not in _loaded:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        content, byte_ids, plain = [b""] * size, np.zeros(256, np.int32), []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                content[i] = bytes([int(piece[3:5], 16)])
                byte_ids[content[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                content[i] = piece.replace("▁", " ").encode()
                plain.append(i)
        data = np.frombuffer(b"".join(content[i] for i in plain), np.uint8)
        ends = np.cumsum([len(content[i]) for i in plain])
        starts = np.concatenate([[0], ends[:-1]])
        keys = columns.SpanHasher(data)(starts, ends)
        order = np.argsort(keys)
        ranks = np.array([-model.get_score(i) for i in plain])
        weights = -SHARPNESS * np.log(ranks - ranks.min() + 10)
        likely = np.zeros(1 << _TEST_BITS, bool)
        likely[keys >> np.uint64(64 - _TEST_BITS)] = True
        begun = np.zeros(1 << _TEST_BITS, bool)
        hasher = columns.SpanHasher(data)
        for n in range(1, int((ends - starts).max())):
            longer = starts[ends - starts > n]
            begun[hasher(longer, longer + n) >> np.uint64(64 - _TEST_BITS)] = True
        _loaded[path] = Vocabulary(keys[order], likely, begun, np.array(plain, np.int32)[order], weights[order], byte_ids,
                                   content, int((ends - starts).max()))
    return _loaded[path]


def _edges(vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray, length: np.ndarray):
    """All edges of all units: end place, piece length, id and weight, sorted by end place.

    Places count bytes over all units, one after another.
    """
    place = spans_to_index(start, length)
    left = np.repeat(np.cumsum(length), length) - np.arange(len(place))
    hasher, found, covered = columns.SpanHasher(data), [], np.zeros(len(place) + 1, np.int64)
    first = np.flatnonzero(columns.STARTS_CODE_POINT[data[place]])
    size = np.where(data[place[first]] < 0x80, 1, np.where(data[place[first]] < 0xE0, 2,
                                                           np.where(data[place[first]] < 0xF0, 3, 4)))
    for n in range(1, vocabulary.longest + 1):
        first, size = first[left[first] >= n], size[left[first] >= n]
        if not len(first):
            break
        keys = hasher(place[first], place[first] + n)
        short = (keys >> np.uint64(64 - _TEST_BITS)).astype(np.int64)
        hit = np.flatnonzero(vocabulary.likely[short])
        at = np.minimum(np.searchsorted(vocabulary.keys, keys[hit]), len(vocabulary.keys) - 1)
        true = vocabulary.keys[at] == keys[hit]
        hit, at = hit[true], at[true]
        begin = first[hit]
        found.append((begin + n, np.full(len(begin), n), vocabulary.ids[at], vocabulary.weights[at]))
        single = begin[size[hit] == n]
        covered[single] += 1
        covered[single + n] -= 1
        going = vocabulary.begun[short]
        first, size = first[going], size[going]
    spelled = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    found.append((spelled + 1, np.ones(len(spelled), np.int64), vocabulary.byte_ids[data[place[spelled]]],
                  np.full(len(spelled), vocabulary.weights.min())))
    end, n, ids, weights = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(end, kind="stable")
    return end[order], n[order], ids[order], weights[order]


def _forward(end: np.ndarray, n: np.ndarray, weights: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Log weight of all paths from a unit's start that end with each edge.

    Units are walked in step: one array operation per place within a unit.
    """
    stops = np.cumsum(length)
    starts = stops - length
    within = end - np.repeat(starts, length)[end - 1]
    # Short integers are sorted in linear time.
    order = np.argsort(within.astype(np.uint16) if length.max() < 1 << 16 else within, kind="stable")
    bounds = np.searchsorted(within[order], np.arange(1, length.max(initial=0) + 2))
    total = np.full(int(length.sum()) + 1, -np.inf)
    # The place before a unit's first byte is the last place of the unit before it, so units keep their own zero.
    origin = n == within
    value = np.empty(len(end))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        edges = order[a:b]
        if not len(edges):
            continue
        value[edges] = weights[edges] + np.where(origin[edges], 0.0, total[end[edges] - n[edges]])
        first = np.flatnonzero(np.append(True, end[edges][1:] != end[edges][:-1]))
        top = np.maximum.reduceat(value[edges], first)
        spread = np.repeat(top, np.diff(np.append(first, len(edges))))
        total[end[edges[first]]] = top + np.log(np.add.reduceat(np.exp(value[edges] - spread), first))
    return value


def sample(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray,
           seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one drawn segmentation per text, and the offsets of each text's ids."""
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    space = data == 0x20
    begins = np.append(space, False)
    begins[1:-1] &= ~space[:-1]
    begins[offsets[:-1]] = True
    start = np.flatnonzero(begins[:-1])
    length = np.diff(np.append(start, len(data)))
    keys = columns.SpanHasher(data)(start, start + length)
    first, which = columns.distinct(keys)
    size = length[first]
    end, n, ids, weights = _edges(vocabulary, data, start[first], size)
    value = _forward(end, n, weights, size)
    # Running chances over the edges into each place: one uniform number picks an edge.
    into = np.searchsorted(end, np.arange(int(size.sum()) + 2))
    group = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
    counts = np.diff(np.append(group, len(end)))
    chance = np.exp(value - np.repeat(np.maximum.reduceat(value, group), counts))
    chance /= np.repeat(np.add.reduceat(chance, group), counts)
    running = np.cumsum(chance)
    before = np.concatenate([[0.0], running])

    row = np.searchsorted(offsets, start, "right") - 1
    unit, begin = np.arange(len(start)), (np.cumsum(size) - size)[which]
    at = begin + length
    drawn_at, drawn_id = [], []
    while len(unit):
        # Places are counted from the text's start, so a text draws alike wherever it is stored.
        spot = start[unit] - offsets[row[unit]] + at - begin[unit]
        draws = columns.mix(seeds[row[unit]] ^ columns.mix(spot.astype(np.uint64)))
        low, high = into[at], into[at + 1]
        target = before[low] + (draws >> np.uint64(11)) * 2.0 ** -53 * (before[high] - before[low])
        edge, short = low.copy(), np.flatnonzero((running[low] <= target) & (low + 1 < high))
        while len(short):
            edge[short] += 1
            now = edge[short]
            short = short[(running[now] <= target[short]) & (now + 1 < high[short])]
        at = at - n[edge]
        drawn_at.append(start[unit] + at - begin[unit])
        drawn_id.append(ids[edge])
        going = at > begin[unit]
        unit, at = unit[going], at[going]
    places, chosen = np.concatenate(drawn_at), np.concatenate(drawn_id)
    by_place = np.full(len(data), -1, np.int32)
    by_place[places] = chosen
    used = by_place >= 0
    return by_place[used], np.concatenate([[0], np.cumsum(used)])[offsets]


def _encode(model: str, seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_at(model)
        for part, data, offsets in columns.text_slices(batches):
            keys = np.asarray(part.column("key")).astype(np.int64).view(np.uint64)
            ids, bounds = sample(vocabulary, data, offsets, columns.mix(keys ^ np.uint64(seed)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)], ["doc_id", "pieces"])

    return run


def sample_pieces(docs: DataFrame, model: str, seed: int = 0) -> DataFrame:
    """``doc_id`` and one drawn segmentation, ``pieces``, of every text.

    ``model`` is a ``sentencepiece`` model file.  Another ``seed`` draws other
    segmentations.  Null and empty texts have no pieces.  Rows that repeat an id
    and its text get the same pieces.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("key"), "text").mapInArrow(
        _encode(model, seed), "doc_id long, pieces array<int>")


def _decode(model: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = vocabulary_at(model).content
        for batch in batches:
            texts = [b"".join([content[i] for i in ids or ()]).decode() for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return run


def decode_pieces(pieces: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the exact ``text`` of ``pieces``; a null list gives an empty text."""
    ship_package(pieces.sparkSession)
    return pieces.select("doc_id", "pieces").mapInArrow(_decode(model), "doc_id long, text string")
