"""Nearest vectors by inner product, found by cross-polytope hashing.

A pseudo-rotation (signs and fast Hadamard transforms) turns a unit vector, and
its largest coordinate, with sign, is its nearest signed axis.  The axes of one or
more rotations make up its bucket, so that buckets keep their size as the table
grows.  Several such tables are made.  A query probes the likeliest buckets of each
and is compared exactly with the vectors found there.

Only directions are hashed.  Vectors of similar length form a band with tables of
its own, so a few long vectors neither hide the others nor get lost among them.  A band
of few vectors is a single bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.scratch import Scratch

TABLES = 12
# Buckets probed in each table of FEW_BUCKETS; in larger ones the number grows with this power.
PROBES, FEW_BUCKETS, GROWTH = 8, 128, 0.7
# Vectors in a bucket, about.
BUCKET_ROWS = 12
# A band of so few vectors is one bucket.
SMALL_BAND = 1024
# Lengths in one band differ by this factor at most; length 1 is in the middle of its band.
BAND = 1.25
# Bucket members that one task holds at a time; larger buckets are split.
GROUP_ROWS = 16384
# At most so many buckets count as large, which bounds what all tasks must know.
MOST_LARGE = 10_000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each column."""
    step = 1
    while step < len(x):
        pairs = x.reshape(-1, 2, step, x.shape[1])
        x = np.concatenate([pairs[:, :1] + pairs[:, 1:], pairs[:, :1] - pairs[:, 1:]], axis=1).reshape(x.shape)
        step *= 2
    return x


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of one table: three rounds of random signs and a transform."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1]))).T
    for k in range(3):
        seeds = columns.mix(np.arange(width, dtype=np.uint64) + np.uint64((table * 3 + k) << 32))
        x = _hadamard(x * np.where(seeds & np.uint64(1), 1.0, -1.0)[:, None]) / np.sqrt(width)
    return np.ascontiguousarray(x.T)


class Band(NamedTuple):
    """The tables of one band: how many axes each rotation has in them, and the buckets to probe."""

    tables: int
    axes: tuple[int, ...]
    probes: int


def plan_band(rows: int, width: int) -> Band:
    """Tables whose buckets hold about ``BUCKET_ROWS`` of ``rows`` vectors."""
    if rows <= SMALL_BAND:
        return Band(1, (), 1)
    axes, buckets = [], 1
    while rows / buckets >= 2 * BUCKET_ROWS:
        most = 1 << max(width - 1, 0).bit_length()
        axes.append(min(most, 1 << (max(int(rows / buckets / BUCKET_ROWS / 2), 1).bit_length() - 1)))
        buckets *= 2 * axes[-1]
    return Band(TABLES, tuple(axes), int(np.ceil(PROBES * max(buckets / FEW_BUCKETS, 1) ** GROWTH)))


def _buckets(turned: list[np.ndarray], rows: int, probes: int) -> np.ndarray:
    """The ``probes`` likeliest buckets of each row, likeliest first.

    A bucket is the less likely the further its axes are behind the nearest ones.
    """
    code, behind = np.zeros((rows, 1), np.int64), np.zeros((rows, 1))
    for x in turned:
        signed = np.concatenate([x, -x], axis=1)
        order = (signed.argmax(axis=1)[:, None] if probes == 1 else
                 np.argsort(-signed, axis=1, kind="stable")[:, :probes])
        value = np.take_along_axis(signed, order, axis=1)
        # Both lists have the likeliest first, so the i-th of one with the j-th of the other is the (i * j)-th at best.
        i, j = np.nonzero(np.outer(np.arange(1, code.shape[1] + 1), np.arange(1, order.shape[1] + 1)) <= probes)
        behind = behind[:, i] + ((value[:, :1] - value) ** 2)[:, j]
        code = code[:, i] * signed.shape[1] + order[:, j]
        best = np.argsort(behind, axis=1, kind="stable")[:, :probes]
        code, behind = np.take_along_axis(code, best, axis=1), np.take_along_axis(behind, best, axis=1)
    return code


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows so short that their rotations stay in the processor's cache."""
    return (batch.slice(k, 1024) for batch in batches for k in range(0, batch.num_rows, 1024))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("vector").flatten(), float).reshape(batch.num_rows, -1)


def _hashed(batch: pa.RecordBatch, bands: dict[int, Band], asks: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, their buckets and the cells of these, table by table.

    Queries probe every band, members are in their own.  Buckets with the same axis in the
    first rotation make up a cell, so a query's many buckets lie in few cells.
    """
    x = _vectors(batch)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.sqrt((x ** 2).sum(axis=1, keepdims=True))
    own = None if asks else batch.column("band").to_numpy()
    for table in range(max(band.tables for band in bands.values())):
        turned: list[np.ndarray] = []
        for place, (name, band) in enumerate(sorted(bands.items())):
            rows = np.arange(len(x)) if asks else np.flatnonzero(own == name)
            if table >= band.tables or not len(rows):
                continue
            while len(turned) < len(band.axes):
                turned.append(rotate(x, table * 64 + len(turned)))
            code = _buckets([t[rows, :n] for t, n in zip(turned, band.axes, strict=False)], len(rows),
                            band.probes if asks else 1)
            code, number = code.ravel(), place * TABLES + table
            inner = math.prod(2 * n for n in band.axes[1:])
            yield np.repeat(rows, len(code) // len(rows)), code + (number << 44), code // inner + (number << 44)


def _sizes(bands: dict[int, Band]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for _, bucket, _ in _hashed(batch, bands, False):
                yield pa.RecordBatch.from_arrays([pa.array(bucket)], ["bucket"])

    return run


def _place(bands: dict[int, Band], large: dict[int, int], shares: int, asks: bool):
    """Each vector once per group that it must go to, with its buckets there."""
    names, blocks = np.array(sorted(large), np.int64), np.array([large[k] for k in sorted(large)], np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            row, bucket, cell = (np.concatenate(part) for part in zip(*_hashed(batch, bands, asks), strict=True))
            count = np.ones(len(bucket), np.int64)
            if len(names):
                at = np.minimum(np.searchsorted(names, bucket), len(names) - 1)
                count = np.where(names[at] == bucket, blocks[at], 1)
            if asks:
                first = np.repeat(np.cumsum(count) - count, count)
                row, bucket, cell = np.repeat(row, count), np.repeat(bucket, count), np.repeat(cell, count)
                block = np.arange(len(row)) - first
            else:
                ids = batch.column("id").to_numpy()[row].astype(np.uint64)
                block = (columns.mix(ids) % count.astype(np.uint64)).astype(np.int64)
            share = columns.mix(columns.mix(bucket.astype(np.uint64)) + block.astype(np.uint64)) % np.uint64(shares)
            group = columns.mix(columns.mix(cell.astype(np.uint64)) + share).astype(np.int64)
            order = np.lexsort((bucket, group, row))
            row, bucket, group = row[order], bucket[order], group[order]
            # Blocks of a large bucket can share a group, where a query needs the bucket only once.
            once = np.append(True, (row[1:] != row[:-1]) | (group[1:] != group[:-1]) | (bucket[1:] != bucket[:-1]))
            row, bucket, group = row[once], bucket[once], group[once]
            fresh = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (group[1:] != group[:-1])))
            lists = pa.ListArray.from_arrays(pa.array(np.append(fresh, len(row)), pa.int32()), pa.array(bucket))
            source = pa.array(row[fresh])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(source), batch.column("vector").take(source), pa.array(group[fresh]), lists],
                ["id", "vector", "group", "buckets"])

    return run


def _best(ids: np.ndarray, near: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` members with the best scores, smaller ids first among equals; NaN is the worst score."""
    if len(near) > 8 * count:  # to sort all would take longer than to find the limit first
        limit = -np.partition(-scores, count - 1)[count - 1]
        likely = ~(scores < limit)
        near, scores = near[likely], scores[likely]
    best = np.lexsort((ids[near], -scores))[:count]
    return near[best], scores[best]


def _compare(count: int):
    def run(key: tuple, queries: pa.Table, members: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and members.num_rows:
            held = members.combine_chunks().to_batches()[0]
            ids, vectors, lists = held.column("id").to_numpy(), _vectors(held), held.column("buckets")
            bucket = lists.flatten().to_numpy()
            member = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            order = np.argsort(bucket, kind="stable")
            bucket, member = bucket[order], member[order]
            for batch in queries.to_batches():
                asked, own, probed = _vectors(batch), batch.column("id").to_numpy(), batch.column("buckets")
                wanted, ends = probed.flatten().to_numpy(), probed.offsets.to_numpy() - probed.offsets[0].as_py()
                low, high = np.searchsorted(bucket, wanted), np.searchsorted(bucket, wanted, "right")
                for k in range(len(own)):
                    spans = [member[a:b] for a, b in zip(low[ends[k]:ends[k + 1]], high[ends[k]:ends[k + 1]], strict=True)
                             if b > a]
                    if not spans:
                        continue
                    near = np.concatenate(spans)
                    if len(member) > len(ids):  # some members are in several buckets
                        near = np.unique(near)
                    near = near[ids[near] != own[k]]
                    # einsum sums in one fixed order, so a pair scores alike in every group.
                    scores = np.einsum("j,kj->k", asked[k], vectors[near])
                    near, scores = _best(ids, near, scores, count)
                    found.append((np.full(len(near), own[k]), ids[near], scores))
        return pa.table({name: np.concatenate([np.empty(0, kind), *(f[k] for f in found)])
                         for k, (name, kind) in enumerate((("query_id", np.int64), ("id", np.int64), ("score", float)))})

    return run


def in_bands(vectors: DataFrame) -> DataFrame:
    """Adds ``band``, the band of each vector's length.

    The largest component has a column of its own: within the sum it would be sought once per component.
    """
    length = F.log("largest") + F.log(F.aggregate("vector", F.lit(0.0), lambda a, x: a + (x / F.col("largest")) ** 2)) / 2
    return (vectors.withColumn("largest", F.array_max(F.transform("vector", F.abs)))
            .withColumn("band", F.round(length / float(np.log(BAND))).cast("int")).drop("largest"))


def best_pairs(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best pairs of each query, once each, with their rank.

    A pair found in several groups has the same score in each, so its copies share a rank.  That lets
    every task drop the pairs that can't be among the best before the shuffle.
    """
    ranked = found.withColumn("rank", F.expr("dense_rank() over (partition by query_id order by score desc, id)"))
    return ranked.where(f"rank <= {count}").distinct()


def _search(queries: DataFrame, members: DataFrame, bands: dict[int, Band], rows: dict[int, int], count: int) -> DataFrame:
    """The ``count`` nearest members of each query among those in its buckets.

    ``rows`` has the number of members in each band.
    """
    total = sum(band.tables * rows[name] for name, band in bands.items())
    most = max(GROUP_ROWS // 4, total // MOST_LARGE)
    sizes = members.mapInArrow(_sizes(bands), "bucket long").groupBy("bucket").count()
    large = {row.bucket: -(-row[1] // most) for row in sizes.where(F.col("count") > most).collect()}
    cells = sum(band.tables * 2 * band.axes[0] if band.axes else 1 for band in bands.values())
    shares = -(-total // (GROUP_ROWS * cells)) or 1
    schema = "id long, vector array<double>, group long, buckets array<long>"
    asked = queries.mapInArrow(_place(bands, large, shares, True), schema)
    placed = members.mapInArrow(_place(bands, large, shares, False), schema)
    found = (asked.groupBy("group").cogroup(placed.groupBy("group"))
             .applyInArrow(_compare(count), "query_id long, id long, score double"))
    return best_pairs(found, count)


def nearest_vectors(vectors: DataFrame, is_query: str, count: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """For each query, the ``count`` nearest other vectors found, by inner product.

    ``is_query`` is a condition on the columns of ``vectors``.  Returns
    ``query_id``, ``rank`` (from 1), the id and the ``score``; ties go to the
    smaller id.  A query whose buckets hold fewer than ``count`` vectors is compared
    with all, so it gets fewer only if there are no more.

    Null vectors, zero vectors, those with null or non-finite components, and
    those of another than the most common length take no part, nor do rows
    without an id.  Of rows that repeat an id the first by value counts.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    column = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), column.alias("vector"),
                            F.expr(is_query).alias("asks")).where(
        "id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(vector, x -> x <> 0)")
    usable = usable.groupBy("id").agg(F.min("vector").alias("vector"), F.first("asks").alias("asks"))
    usable = scratch.store(in_bands(usable), "vectors")
    size = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    usable = usable.where(F.size("vector") == size.n)
    # Of equal vectors only the first few ids can be among the nearest of any query.
    spread = usable.groupBy("vector", "band", F.pmod("id", F.lit(64)).alias("lane")).agg(F.expr(
        f"slice(array_sort(collect_list(id)), 1, {count + 1})").alias("ids"))
    members = scratch.store(
        spread.groupBy("vector", "band").agg(F.expr(f"slice(array_sort(flatten(collect_list(ids))), 1, {count + 1})")
                                             .alias("ids")).select(F.explode("ids").alias("id"), "vector", "band"), "members")
    rows = {row.band: row[1] for row in members.groupBy("band").count().collect()}
    bands = {name: plan_band(n, size.n) for name, n in rows.items()}
    queries = usable.where("asks").select("id", "vector")
    found = scratch.store(_search(queries, members, bands, rows, count), "found")
    full = found.groupBy("query_id").count().where(F.col("count") >= min(count, size.rows - 1))
    short = queries.join(full, queries["id"] == full["query_id"], "left_anti")
    if size.rows > 1 and any(band.axes for band in bands.values()) and not short.isEmpty():
        everything = _search(short, members, dict.fromkeys(bands, Band(1, (), 1)), rows, count)
        found = found.join(full, "query_id", "left_semi").unionByName(everything)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
