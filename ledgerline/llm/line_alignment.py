"""Removal of line blocks that an earlier document already has.

Lines are too common to compare all documents that share one.  An anchor is a
line together with the lines after it, or before it, as many as it takes to hold
``BLOCK_WORDS`` words.  Every line of a copied block is in an anchor inside the
block, so a document is compared only with the first document that has each of its
anchors.  Patience diff aligns the pair, and aligned blocks of enough words go from
the later document.  So do shared anchors that stand in another order or repeat.
The first document with a passage therefore always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.scratch import Scratch

# Words that a block must have to be removed.
BLOCK_WORDS = 10


def _anchors(hashes: np.ndarray, count: np.ndarray, row: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the anchor from each line on, and whether the line has one."""
    totals = np.concatenate([[0], np.cumsum(count)])
    # The first line by which an anchor from each line has its words.
    stop = np.searchsorted(totals, totals[:-1] + BLOCK_WORDS)
    whole = (stop <= bounds[row + 1]) & (count > 0)
    places = columns.mix(np.arange(BLOCK_WORDS, dtype=np.uint64)) | np.uint64(1)
    anchors = np.zeros(len(row), np.uint64)
    worded = np.flatnonzero(count > 0)
    rank = np.searchsorted(worded, np.arange(len(row)))
    for k in range(BLOCK_WORDS):  # lines without a word don't count
        at = worded[np.minimum(rank + k, len(worded) - 1)] if len(worded) else rank
        inside = whole & (rank + k < len(worded)) & (at < stop)
        anchors[inside] += hashes[at[inside]] * places[k]
    return columns.mix(anchors), whole


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: hash and word count of each line, and the hashes of its anchors."""
    for part, data, offsets in columns.text_slices(batches):
        breaks = np.flatnonzero(data == 10)
        start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        # A row that ends in a line feed ends in an empty line, which starts where the next row does.
        row = np.repeat(np.arange(part.num_rows), columns.per_row(data == 10, offsets) + 1)
        last = np.append(row[1:] != row[:-1], True)[:len(row)]
        end = np.where(last, offsets[row + 1], np.append(start[1:], 0) - 1)
        hashes = columns.SpanHasher(data)(start, end)
        words = columns.find_words(data, offsets)
        count = np.searchsorted(words.start, end) - np.searchsorted(words.start, start)
        bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
        after = _anchors(hashes, count, row, bounds)
        # Other hashes than those of forward anchors: the first document with one needn't have the other.
        before = _anchors(~hashes[::-1], count[::-1], part.num_rows - 1 - row[::-1], len(row) - bounds[::-1])
        whole = np.column_stack([after[1], before[1][::-1]])
        anchors = np.column_stack([after[0], before[0][::-1]])[whole]
        ends = np.concatenate([[0], np.cumsum(whole.sum(axis=1))])[bounds]
        as_lists = lambda values, at: pa.ListArray.from_arrays(at.astype(np.int32), values)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), as_lists(hashes.view(np.int64), bounds), as_lists(count.astype(np.int32), bounds),
             as_lists(anchors.view(np.int64), ends)], ["id", "lines", "words", "anchors"])


def patience(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of places of ``a`` and ``b`` with equal lines, rising in both.

    Lines that are unique on both sides are matched first, as the longest rising
    run of them.  Matches then spread to equal neighbours, and the gaps between
    them are aligned likewise.
    """
    matched: list[tuple[int, int]] = []
    open_gaps = [(0, len(a), 0, len(b))]
    while open_gaps:
        a0, a1, b0, b1 = open_gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {a[i]: i for i in range(a0, a1) if in_a[a[i]] == 1}
        unique = [(place[b[j]], j) for j in range(b0, b1) if in_b[b[j]] == 1 and b[j] in place]
        rising = _longest_rising(unique)
        if rising:
            edges = [(a0 - 1, b0 - 1), *rising, (a1, b1)]
            matched += rising
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(matched)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, in their order, whose first parts rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        before.append(ends[at - 1] if at else -1)
        tops[at:at + 1] = [i]
        ends[at:at + 1] = [k]
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def _windows(lines: list, words: list[int]) -> Iterator[tuple[tuple, int, int]]:
    """The lines of each anchor, without those that have no word, and its first and last place."""
    worded = [i for i, n in enumerate(words) if n]
    stop = total = 0
    for k, first in enumerate(worded):
        while total < BLOCK_WORDS and stop < len(worded):
            total += words[worded[stop]]
            stop += 1
        if total < BLOCK_WORDS:
            return
        yield tuple(lines[i] for i in worded[k:stop]), first, worded[stop - 1]
        total -= words[first]


def common_blocks(earlier: list, earlier_words: list[int], later: list, words: list[int]) -> list[int]:
    """Lines of ``later`` in blocks with at least ``BLOCK_WORDS`` words that ``earlier`` has as well."""
    found = set(_aligned_blocks(earlier, later, words))
    known = {window for window, _, _ in _windows(earlier, earlier_words)}
    for window, first, last in _windows(later, words):
        if window in known:
            found.update(range(first, last + 1))
    # The same from the end, for lines with too few words after them in their block.
    known = {window for window, _, _ in _windows(earlier[::-1], earlier_words[::-1])}
    for window, first, last in _windows(later[::-1], words[::-1]):
        if window in known:
            found.update(range(len(later) - 1 - last, len(later) - first))
    return sorted(found)


def _aligned_blocks(earlier: list, later: list, words: list[int]) -> list[int]:
    """Lines of ``later`` in aligned blocks with at least ``BLOCK_WORDS`` words."""
    found: list[int] = []
    block: list[int] = []
    last = (-2, -2)
    for pair in [*patience(earlier, later), (-2, -2)]:
        if pair != (last[0] + 1, last[1] + 1):
            if sum(words[j] for j in block) >= BLOCK_WORDS:
                found += block
            block = []
        block.append(pair[1])
        last = pair
    return found


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = (batch.column(c).to_pylist() for c in ("earlier", "earlier_words", "later", "words"))
        found = [common_blocks(*row) for row in zip(*lists, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(found, pa.list_(pa.int32()))], ["id", "removed"])


def _mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, how many lines go, and a flag for each line up to the last of them."""
    for batch in batches:
        flags = []
        for found in batch.column("removed").to_pylist():
            places = np.concatenate([np.asarray(lines) for lines in found])
            flags.append(np.bincount(places) > 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([int(f.sum()) for f in flags], pa.int32()), pa.array(flags, pa.list_(pa.bool_()))],
            ["id", "count", "removed"])


def remove_repeated_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` without the line blocks that a document with a smaller ``doc_id`` has as well.

    All columns are kept; ``text`` has the remaining lines, and
    ``n_removed_lines`` and ``n_lines`` are added or replaced.  A document whose lines all
    went has an empty text.  Null texts stay null, and rows without an id stay as
    they are.  Rows that repeat an id count as one document and lose the same lines.
    Blocks of under ``BLOCK_WORDS`` words stay.  The order of blocks doesn't matter,
    nor do lines without a word between their lines.
    """
    scratch = Scratch(docs.sparkSession, "line-alignment")
    known = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("id"), "text")
    lines = scratch.store(known.mapInArrow(
        _lines, "id long, lines array<long>, words array<int>, anchors array<long>"), "lines")
    anchors = lines.select("id", F.explode(F.array_distinct("anchors")).alias("anchor"))
    first = (anchors.groupBy("anchor").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
             .where("first_id < last_id").select("anchor", "first_id"))
    pairs = anchors.join(first, "anchor").where("id <> first_id").select("id", "first_id").distinct()
    sides = lines.dropDuplicates(["id"])
    aligned = (pairs.join(sides.select(F.col("id").alias("first_id"), F.col("lines").alias("earlier"),
                                       F.col("words").alias("earlier_words")), "first_id")
               .join(sides.select("id", F.col("lines").alias("later"), "words"), "id")
               .select("id", "earlier", "earlier_words", "later", "words").mapInArrow(_align, "id long, removed array<int>"))
    removed = (aligned.where("size(removed) > 0").groupBy("id").agg(F.collect_list("removed").alias("removed"))
               .mapInArrow(_mark, "id long, count int, removed array<boolean>"))
    # With a merge join at every size, each text is shuffled once and none is gathered in one place.
    removed = scratch.store(removed, "removed").hint("merge")
    split = F.split("row.text", "\n", -1)
    kept = F.array_join(F.filter(split, lambda line, i: ~F.coalesce(F.get("removed", i), F.lit(False))), "\n")
    joined = docs.select(F.struct(*docs.columns).alias("row")).join(removed, F.col("row.doc_id") == F.col("id"), "left")
    changed = {
        "text": F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept),
        "n_removed_lines": F.coalesce("count", F.lit(0)),
        "n_lines": F.when(F.col("row.text").isNull(), 0).otherwise(F.size(split))}
    # In a column of their own, the new values can't be mistaken for the table's.
    new = joined.select("row", F.struct(*[value.alias(name) for name, value in changed.items()]).alias("new"))
    return new.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in changed], "new.*")
