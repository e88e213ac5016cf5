"""Importance resampling towards a target collection, by hashed n-gram counts.

Each feature of a text falls into a bucket.  A bucket's gain is the logarithm of
how much more often the target uses it than the raw collection.  A document's weight is
the sum of its features' gains; adding Gumbel noise and keeping the highest scores
draws documents without replacement, in proportion to their likelihood ratios.

Texts are worked on in batches: one buffer holds them with a separator after each,
one regular expression finds the words of all of them, and n-grams whose words lie
in different documents are masked before the buckets are counted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.scratch import Scratch
from ledgerline.operators.numbering import number_rows

BUCKETS = 10_000
SEPARATOR = b"\x00"
# Letters, digits and all characters beyond ASCII; the separator is none of them.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Distinct words whose checksums a worker remembers.
KNOWN_WORDS = 500_000


class _Checksums(dict):
    """The checksum of each word met, worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = zlib.crc32(word)
        return found


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int,
             checksums: _Checksums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and bucket of every run of 1 to ``longest`` words, and the words per row."""
    rows = len(offsets) - 1
    content = data.tobytes()
    joined = SEPARATOR.join([content[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
    joined = joined.translate(_LOWER)
    starts = offsets[:-1] + np.arange(rows)  # each text moves by the separators before it
    found = WORD.findall(joined)
    # A word starts where a byte of a word follows one that is none.
    inside = _IN_WORD[np.frombuffer(joined, np.uint8)]
    begins = np.flatnonzero(inside & ~np.append(False, inside[:-1])[:len(inside)])
    row = np.searchsorted(starts, begins, "right") - 1
    sums = np.fromiter(map(checksums.__getitem__, found), np.uint32, len(found))
    all_rows, all_buckets = [row], [sums % buckets]
    for n in range(2, longest + 1):
        # A checksum goes on from that of the shorter run that starts at the same word.
        sums = np.fromiter((zlib.crc32(word, zlib.crc32(b" ", before)) for before, word in
                            zip(sums.tolist(), found[n - 1:], strict=False)), np.uint32, max(len(found) - n + 1, 0))
        same = row[:len(sums)] == row[n - 1:]
        all_rows.append(row[:len(sums)][same])
        all_buckets.append((sums % buckets)[same])
    return np.concatenate(all_rows), np.concatenate(all_buckets).astype(np.int64), np.bincount(row, minlength=rows)


def _counts(longest: int, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, checksums = np.zeros(buckets, np.int64), _Checksums()
        for _, data, offsets in columns.text_slices(batches):
            total += np.bincount(features(data, offsets, longest, buckets, checksums)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    rows = (docs.select("text").mapInArrow(_counts(longest, buckets), "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the smoothed log ratio of target to raw, rounded down, per bucket."""
    raw_total, target_total = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * raw_total / ((s + 1) * target_total)))
                     for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(gains: np.ndarray, longest: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = _Checksums()
        for part, data, offsets in columns.text_slices(batches):
            row, bucket, n_words = features(data, offsets, longest, len(gains), checksums)
            sums = np.bincount(row, gains[bucket], minlength=part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words), pa.array(np.bincount(row, minlength=part.num_rows)),
                 pa.array(sums)], ["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, so that they look like ``target`` texts.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank`` (from 1 for the highest score, null for documents not drawn).  Only
    documents with ``least_words`` words can be drawn; ties go to the smaller id.

    The noise depends on ``seed`` and the id alone, so rows that repeat an id have the
    same noise, and each can be drawn.  A row without an id has no score and is never drawn.
    Null texts are empty and weigh 0.  An empty ``target`` or ``docs`` is allowed.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    # The place of the noise among equally likely values, between 0 and 1.
    place = f"(conv(substr(sha2(concat('{seed}:', doc_id), 256), 1, 8), 16, 10) + 0.5D) / 4294967296D"
    weighed = scratch.store(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_weights(gains, longest), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.expr(f"weight + cast(floor(-1000 * ln(-ln({place}))) as bigint)")), "weights")
    eligible = F.expr(f"n_words >= {least_words} and doc_id is not null")
    wanted = weighed.where(eligible).count() * percent // 100
    numbered = number_rows(weighed.where(eligible), [F.desc("score"), F.asc("doc_id")], "place").df
    drawn = F.when(F.col("place") <= wanted, F.col("place")).alias("rank")
    result = ["doc_id", "n_features", "weight", "score"]
    return numbered.select(*result, drawn).union(
        weighed.where(~eligible).select(*result, F.lit(None).cast("long").alias("rank")))
