"""Near-duplicate documents by MinHash.

Each document is the set of its word shingles.  Many universal hash functions
give one minimum each; minima are banded, and documents that agree in a whole
band share a bucket.  Pairs from a bucket are tested on their signatures first
and then on the full sets.  Verified links are joined into components.

A bucket may hold a large part of the corpus, so its members are never all
paired.  Each is compared with one pivot, and linked members are joined into
components.  Members that are still apart are compared only where they share one of
their rarest shingles, as two similar sets do.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.components import connected_components
from ledgerline.llm.scratch import Scratch
from ledgerline.llm.shingles import as_lists, fingerprints, may_agree, rarest, shingle_sets

BAND_ROWS = 7
# Minima that give two bits each to a signature.
SIGNED_MINIMA = 1024
# Share of pairs exactly at the threshold that may meet in no band.
MISSED = 1e-6
# At most this share of pairs at the threshold fails the signature test.
MISJUDGED = 1e-6


def band_count(similarity: float, missed: float = MISSED) -> int:
    """Bands of ``BAND_ROWS`` minima that a pair at ``similarity`` needs to meet but for a share ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-similarity ** BAND_ROWS))


def most_differences(similarity: float, minima: int = SIGNED_MINIMA) -> int:
    """Signature places in which a pair at ``similarity`` may differ and still pass.

    Different minima have equal bits in one place of four.
    """
    p, rest = (1 - similarity) * 3 / 4, 1.0
    for k in range(minima + 1):
        chances = math.lgamma(minima + 1) - math.lgamma(k + 1) - math.lgamma(minima - k + 1)
        rest -= math.exp(chances + k * math.log(p) + (minima - k) * math.log1p(-p)) if p else k == 0
        if rest <= MISJUDGED:
            return k
    return minima


class _Minima:
    """Minima of universal hash functions over a set of shingles."""

    def __init__(self, count: int):
        seeds = columns.mix(np.arange(2 * count, dtype=np.uint64))
        self.factor = (seeds[::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self.shift = (seeds[1::2] >> np.uint64(32)).astype(np.uint32)[:, None]
        # Reused, and small enough for a processor's own cache.
        self.held = np.empty((count, 256), np.uint32)

    def __call__(self, members: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        keys = (members >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(keys), 256):
            now = self.held[:, :len(keys[at:at + 256])]
            np.multiply(self.factor, keys[at:at + 256], out=now)
            np.add(now, self.shift, out=now)
            np.minimum(low, now.min(axis=1), out=low)
        return low


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix of 64-bit values as lists."""
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(values).view(np.int64).ravel())


def banded(n: int, bands: int):
    """Per document: set size, set fingerprint and band buckets."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = _Minima(bands * BAND_ROWS)
        band = columns.mix(np.arange(bands, dtype=np.uint64))
        places = columns.mix(np.arange(BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
        for part, sets in shingle_sets(batches, n):
            low = np.stack([minima(members) for members in sets]).astype(np.uint64)
            buckets = columns.mix((low.reshape(len(sets), bands, BAND_ROWS) * places).sum(axis=2) ^ band)
            prints = fingerprints(sets)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0].copy()),
                 pa.array(prints[:, 1].copy()), _lists(buckets)], ["id", "n_shingles", "print_a", "print_b", "buckets"])

    return run


def _signed(n: int):
    """Per document: the full set, and a signature of two bits for each of its minima."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = _Minima(SIGNED_MINIMA)
        for part, sets in shingle_sets(batches, n):
            mixed = columns.mix(np.stack([minima(members) for members in sets]).astype(np.uint64))
            bits = np.hstack([(mixed >> np.uint64(k)).astype(np.uint8) & 1 for k in (0, 1)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), as_lists(sets), _lists(np.packbits(bits, axis=1).view(np.uint64))],
                ["id", "members", "signature"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("total"), shared.alias("shared"))
            .where(F.expr(f"100 * shared >= {percent} * (total - shared)")).select("a", "b"))


def _differing(a: str, b: str) -> str:
    """In how many minima two signatures differ, as SQL."""
    half = SIGNED_MINIMA // 64
    return " + ".join(f"bit_count(({a}[{i}] ^ {b}[{i}]) | ({a}[{i + half}] ^ {b}[{i + half}]))" for i in range(half))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are near-duplicates: near signatures first, then the full sets."""
    left = sets.select(F.col("id").alias("a"), F.col("signature").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("signature").alias("of_b"))
    near = (pairs.join(left, "a").join(right, "b")
            .where(f"{_differing('of_a', 'of_b')} <= {most_differences(percent / 100)}").select("a", "b"))
    return _confirmed(near, sets, percent)


def _pivot_pairs(together: DataFrame) -> DataFrame:
    """Each document with the smallest one of every bucket that it is in."""
    pivots = together.groupBy("bucket").agg(F.min("id").alias("a"))
    return together.join(pivots, "bucket").where("a < id").select("a", F.col("id").alias("b")).distinct()


def _rare_pairs(together: DataFrame, components: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs of unconnected documents whose bucket's pivot can't speak for them.

    In a bucket of more than two documents, those without a common component may still be
    near each other.  They meet only by their rarest shingles, of which similar sets share
    one, and only from outside each shingle's largest component.
    """
    labelled = together.join(components, "id")
    undecided = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                F.count("*").alias("size")).where("low < high and size > 2"))
    ids = together.join(undecided.select("bucket"), "bucket", "left_semi").select("id").distinct()
    held = sets.join(ids, "id", "left_semi").select("id", F.size("members").alias("n"), "members")
    keys = scratch.store(rarest(held, percent).join(components, "id"), "rare")
    largest = (keys.groupBy("token", "component").agg(F.count("*").alias("size"))
               .groupBy("token").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                     F.count("*").alias("n_components")).where("n_components > 1"))
    outside = keys.join(largest, "token").where("component <> largest").select(keys.columns).alias("x")
    return outside.join(keys.alias("y"), F.expr(
        f"x.token = y.token and x.component <> y.component and {may_agree('x', 'y', percent)}")).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document with its near-duplicate group.

    Returns ``doc_id``, ``n_shingles`` (size of its set of ``words``-word
    shingles), ``component_id`` (smallest id reachable over links) and ``kept``
    (true for that smallest document).  Two documents are linked if their sets
    share at least ``percent`` of their union.  Case of A-Z does not count.

    A text with fewer words than a shingle is one shingle.  Null texts and texts
    without words have no shingle, link with nothing and are kept.  Rows without
    an id are returned with a null component and kept.  Rows that repeat an id
    share its result.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    bands = band_count(percent / 100)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = scratch.store(texts.mapInArrow(
        banded(words, bands), "id long, n_shingles long, print_a long, print_b long, buckets array<long>"), "signed")

    # Documents with equal sets form one class; its smallest id stands for it.
    filled = signed.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("print_a", "print_b", "n_shingles").agg(F.min("id").alias("first_id"))
    classes = scratch.store(classes, "classes")
    heads = filled.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    spread = heads.select("id", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").count().where("count > 1").select("bucket")
    together = scratch.store(spread.join(shared, "bucket").distinct(), "together")
    sets = scratch.store(texts.join(together.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
                         .mapInArrow(_signed(words), "id long, members array<long>, signature array<long>"), "sets")
    links = scratch.store(_linked(_pivot_pairs(together), sets, percent), "links")
    joined = connected_components(links, scratch, "first")
    components = scratch.store(sets.select("id").join(joined.toDF("id", "joined"), "id", "left")
                               .select("id", F.coalesce("joined", "id").alias("component")), "components")
    more = scratch.store(_linked(_rare_pairs(together, components, sets, percent, scratch), sets, percent), "more-links")
    joined = connected_components(more.union(joined), scratch, "last")

    result = signed.join(classes, ["print_a", "print_b", "n_shingles"], "left")
    result = result.join(joined, F.col("first_id") == F.col("node"), "left")
    group = F.coalesce("component", "first_id", "id")
    return result.select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), group).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == group)).alias("kept"))

