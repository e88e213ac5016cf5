"""Documents packed into token sequences of fixed length by a grouping genetic algorithm.

Documents longer than a sequence are cut; every other one stays whole.  Pieces
are dealt to blocks of bounded size.  Each block is solved by several islands,
whose individuals are full assignments of pieces to sequences.  Crossover copies
whole well-filled sequences from one parent into the other, removes the
sequences that hold the same pieces, and puts the displaced pieces back by best
fit.  Between epochs each island receives its neighbour's best individual.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.scratch import Scratch
from ledgerline.llm.tokens import spans_to_index, tokenizer_at
from ledgerline.session import ship_package

SEQUENCE_TOKENS = 1024
END_ID = 2
BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
GENERATIONS = 12


def _cut(tokenizer: str, capacity: int, end_id: int, literal: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_at(tokenizer, literal)
        for part, data, offsets in columns.text_slices(batches):
            ids, bounds = encode(data, offsets)
            ids = np.insert(ids, bounds[1:], end_id)
            begin = bounds + np.arange(len(bounds))
            total = np.diff(begin)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = spans_to_index(np.zeros(len(total), np.int64), pieces)
            first = total - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            edges = np.append(begin[row] + start, begin[-1]) * 4
            held = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(edges.astype(np.int64)),
                                              pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), held],
                ["doc_id", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, literal: bool = True) -> DataFrame:
    """The token ids of every document and an end id, cut to pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Only the
    first piece of a cut document may be shorter.  A null text is empty and gives
    one piece that holds the end id.  With ``literal``, special tokens' strings in a
    text are ordinary text, so a document can't hold control tokens.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, capacity, end_id, literal),
        "doc_id long, piece int, start long, length long, ids binary")


class _Bins:
    """Open sequences by free room, for best fit in constant time per piece."""

    def __init__(self, capacity: int):
        self.capacity, self.mask = capacity, 0
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, room: int) -> None:
        self.by_room[room].append(bin_id)
        self.mask |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        """The fullest sequence with room for ``length``, taken out, and its room."""
        fitting = self.mask >> length
        if not fitting:
            return None
        room = (fitting & -fitting).bit_length() - 1 + length
        held = self.by_room[room]
        bin_id = held.pop()
        if not held:
            self.mask ^= 1 << room
        return bin_id, room


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """``bins`` with the pieces in ``order`` put where they leave the least room.

    ``bins`` holds -1 for pieces in no sequence.  The result numbers sequences from 0.
    """
    placed = bins >= 0
    used, dense = np.unique(bins[placed], return_inverse=True)
    result = np.full(len(bins), -1)
    result[placed] = dense
    rooms = capacity - np.bincount(dense, lengths[placed], minlength=len(used)).astype(int)
    free = _Bins(capacity)
    for bin_id in np.flatnonzero(rooms).tolist():
        free.add(bin_id, int(rooms[bin_id]))
    count = len(used)
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        found = free.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        result[item] = found[0]
        if found[1] > length:
            free.add(found[0], found[1] - length)
    return result


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Fewer sequences first; among equal counts, room gathered in few sequences."""
    fill = np.bincount(bins, lengths) / capacity
    return float((fill ** 2).mean() - len(fill))


def _crossover(lengths: np.ndarray, to: np.ndarray, source: np.ndarray, capacity: int,
               random: np.random.Generator) -> np.ndarray:
    """``to`` with about half of the well-filled sequences of ``source`` injected."""
    fill = np.bincount(source, lengths)
    chosen = (fill >= np.quantile(fill, 0.25)) & (random.random(len(fill)) < 0.5)
    injected = chosen[source]
    hit = np.zeros(to.max() + 1, bool)
    hit[to[injected]] = True
    # Sequences that leave much room are opened as well, so their pieces can move.
    hit |= np.bincount(to, lengths) < 0.98 * capacity
    displaced = np.flatnonzero(hit[to] & ~injected)
    child = np.where(injected, source + len(to), np.where(hit[to], -1, to))
    order = displaced[np.argsort(-lengths[displaced] * random.uniform(0.97, 1, len(displaced)), kind="stable")]
    return best_fit(lengths, order, child, capacity)


def evolve(lengths: np.ndarray, settlers: list[np.ndarray], capacity: int, seed: list[int]) -> np.ndarray:
    """The best assignment one island finds; it stops at the least possible count."""
    random = np.random.default_rng(seed)
    least = math.ceil(lengths.sum() / capacity)
    people = list(settlers)
    while len(people) < POPULATION:
        noise = random.uniform(0.9, 1, len(lengths)) if people else 1
        people.append(best_fit(lengths, np.argsort(-lengths * noise, kind="stable"),
                               np.full(len(lengths), -1), capacity))
        if people[-1].max() + 1 == least:
            return people[-1]
    marks = [fitness(lengths, p, capacity) for p in people]
    for _ in range(GENERATIONS):
        best = int(np.argmax(marks))
        if people[best].max() + 1 == least:
            break
        other = int(random.integers(len(people)))
        child = _crossover(lengths, people[best], people[other], capacity, random)
        mark, worst = fitness(lengths, child, capacity), int(np.argmin(marks))
        if mark > marks[worst]:
            people[worst], marks[worst] = child, mark
    return people[int(np.argmax(marks))]


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                settlers = [np.array(x) for x in row["settlers"] or []]
                best = evolve(lengths, settlers, capacity, [row["block"], row["island"], epoch])
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "island": row["island"], "lengths": row["lengths"],
                    "mark": fitness(lengths, best, capacity), "bins": best.tolist()}], schema=pa.schema([
                        ("block", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int64())),
                        ("mark", pa.float64()), ("bins", pa.list_(pa.int64()))]))

    return run


def pack(pieces: DataFrame, keys: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` of 1 to ``capacity``; all its columns are kept.
    ``keys`` order the pieces of a block; they may repeat or be null.  Pieces of a sequence lie one after another from 0.
    Full pieces are sequences of their own.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    scratch = Scratch(spark, "packing")
    # Stored numbers tell pieces apart, also those of repeated rows and of documents without an id.
    given = pieces.columns
    pieces = scratch.store(pieces.withColumn("_number", F.monotonically_increasing_id()), "pieces")
    blocks = math.ceil(max(pieces.where(f"length < {capacity}").count(), 1) / BLOCK_PIECES)
    dealt = (pieces.where(f"length < {capacity}")
             .select(*keys, "_number", "length", F.pmod(F.xxhash64("_number"), F.lit(blocks)).alias("block")))
    slots = scratch.store(dealt.select("_number", "length", "block", F.expr(
        f"row_number() over (partition by block order by {', '.join([*keys, '_number'])}) - 1").alias("slot")), "slots")
    tasks = spark.sparkContext.defaultParallelism * 4
    state = (slots.groupBy("block").agg(F.expr(
        "transform(array_sort(collect_list(struct(slot, length))), x -> x.length)").alias("lengths"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        .withColumn("settlers", F.lit(None).cast("array<array<bigint>>")))
    for epoch in range(EPOCHS):
        solved = scratch.store(
            state.repartition(tasks, "block", "island").mapInArrow(
                _epoch(capacity, epoch),
                "block long, island int, lengths array<long>, mark double, bins array<long>"),
            f"epoch-{epoch}")
        migrants = solved.select("block", F.expr(f"pmod(island + 1, {ISLANDS})").alias("island"),
                                 F.col("bins").alias("migrant"))
        state = (solved.join(migrants, ["block", "island"])
                 .select("block", "island", "lengths", F.array("bins", "migrant").alias("settlers")))
    best = solved.groupBy("block").agg(F.max_by("bins", F.struct("mark", "island")).alias("bins"))
    placed = (best.select("block", F.posexplode("bins").alias("slot", "bin"))
              .join(slots, ["block", "slot"])
              .select("_number", F.expr("shiftleft(block, 20) + bin").alias("sequence_id"), F.expr(
                  "sum(length) over (partition by block, bin order by slot) - length").alias("offset")))
    # Full pieces take numbers below zero, from the order in which they are stored.
    full = (pieces.where(f"length = {capacity}")
            .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
    result = [*given, "sequence_id", "offset"]
    return pieces.where(f"length < {capacity}").join(placed, "_number").select(result).union(full.select(result))
