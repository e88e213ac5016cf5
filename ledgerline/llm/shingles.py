"""Sets of word shingles, and which of them two similar sets must share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns


def shingle_sets(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The sorted shingle hashes of each document; a text with fewer than ``n`` words is one shingle."""
    for part, data, offsets in columns.text_slices(batches):
        words = columns.find_words(data, offsets)
        hashes = columns.SpanHasher(data, columns.FOLDED)(words.start, words.end)
        grams = columns.ngram_hashes(hashes, n)
        bounds = np.searchsorted(words.row, np.arange(part.num_rows + 1))
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= n:
                sets.append(np.unique(grams[a:b - n + 1]))
            else:
                sets.append(columns.ngram_hashes(hashes[a:b], b - a) if b > a else grams[:0])
        yield part, sets


def fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit sums per set, equal for equal sets."""
    return np.array([(s.sum(), columns.mix(s).sum()) for s in sets], np.uint64).view(np.int64).reshape(-1, 2)


def as_lists(sets: list[np.ndarray]) -> pa.Array:
    """Sets as a column of 64-bit lists."""
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64))


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a set can meet another with ``percent`` of their union in common.

    ``sets`` has ``id``, ``n`` (the set's size) and ``members``.  Shingles are ordered by the number
    of sets that have them, rarest first.  Two similar sets differ in few shingles, so they share
    one of the first few of both.  Returns ``id``, ``n``, ``token`` and its ``place`` in that order.
    Shingles of a single set lead nowhere and are left out, but take up the first places: a set with
    enough text of its own meets nobody.
    """
    tokens = sets.select("id", "n", F.explode("members").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("held_by")).where("held_by > 1")
    shared = tokens.join(common, "token").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("held_by", "token"))).alias("shared"))
    first = f"slice(shared, 1, greatest(0, size(shared) - cast(ceil({percent} * n / 100) as int) + 1))"
    return (shared.select("id", "n", F.size("shared").alias("size"), F.posexplode(F.expr(first)).alias("at", "item"))
            .selectExpr("id", "n", "item.token as token", "cast(n - size + at as int) as place"))


def may_agree(a: str, b: str, percent: int) -> str:
    """Whether sets ``a`` and ``b`` can still be similar when their first common shingle is this one."""
    least = f"{percent} * ({a}.n + {b}.n) / {100 + percent}"
    return f"least({a}.n - {a}.place, {b}.n - {b}.place) >= {least}"
