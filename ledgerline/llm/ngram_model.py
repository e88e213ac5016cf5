"""Document probabilities under a word-bigram model kept in log-frequency Bloom filters.

A filter stores, for each bigram, one key per step of its count on a log scale.
A lookup probes the steps in turn until one is missing, and takes the least count of
the last step found.  As no count is overstated, the probabilities after each word add
up to at most one.  Each part of the hash range has a filter of its own, as large as
its bigrams need.  Counts of single words are exact.  Workers ask the parts for the
words and bigrams of their own share of the documents, so no one holds them all.

Words and bigrams travel as sorted arrays of 64-bit hashes, one array for each
pair of a sending and a receiving partition.  Only the gaps between hashes are sent.
Their high bytes are mostly zero and lie together, so Spark's compression removes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.scratch import Scratch

# Probes and bits per key; a key is missed never and found wrongly once in 2**PROBES.
PROBES = 14
KEY_BITS = 21
# The end of a text is a token too, and the context of the first word.
END = np.uint64(0x5DEECE66D)
# Distinct n-grams that a task gathers before it sends them on.
HELD = 4_000_000


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each row's words and end, and where each row begins."""
    words = columns.find_words(data, offsets)
    hashes = columns.SpanHasher(data, columns.FOLDED)(words.start, words.end)
    bounds = np.searchsorted(words.row, np.arange(len(offsets)))
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _bigrams(tokens: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's context and the hash of both together."""
    before = np.append(END, tokens[:-1])
    before[begin[:-1]] = END
    return before, columns.mix(before * np.uint64(3) + columns.mix(tokens))


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _split(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash range begins and ends in sorted keys."""
    edges = [(k << 64) // parts for k in range(1, parts)]
    inner = np.searchsorted(keys, np.array(edges, np.uint64))
    return np.concatenate([[0], inner, [len(keys)]])


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as their first bytes, then their second bytes, and so on."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(content: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as packed gaps."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(content: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(content, np.uint64), dtype=np.uint64)


def _count(parts: int):
    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = _split(keys, parts)
        for part in range(parts):
            a, b = at[part], at[part + 1]
            if b > a:
                yield pa.RecordBatch.from_pydict(
                    {"kind": pa.array([kind], pa.int32()), "part": pa.array([part], pa.int32()),
                     "keys": [_packed_keys(keys[a:b])], "counts": [_packed(counts[a:b])]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.empty(0, np.uint64), np.empty(0, np.int64))] * 2
        fresh: list[list[np.ndarray]] = [[], []]

        def settle() -> None:
            for kind in (0, 1):
                new = np.concatenate([np.empty(0, np.uint64), *fresh[kind]])
                held[kind] = _merge(np.concatenate([held[kind][0], new]),
                                    np.concatenate([held[kind][1], np.ones(len(new), np.int64)]))
                fresh[kind] = []

        for _, data, offsets in columns.text_slices(batches):
            tokens, begin = _tokens(data, offsets)
            fresh[0].append(tokens)
            fresh[1].append(_bigrams(tokens, begin)[1])
            if sum(map(len, fresh[1])) > HELD // 2:
                settle()
                for kind in (0, 1):
                    if len(held[kind][0]) > HELD:
                        yield from rows(kind, *held[kind])
                        held[kind] = (np.empty(0, np.uint64), np.empty(0, np.int64))
        settle()
        for kind in (0, 1):
            yield from rows(kind, *held[kind])

    return run


def _known(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a table, one array after another, and their counts."""
    return (np.concatenate([np.empty(0, np.uint64), *map(_unpacked_keys, table.column("keys").to_pylist())]),
            np.concatenate([np.empty(0, np.int64), *(_unpacked(x, np.int64) for x in table.column("counts").to_pylist())]))


def _gather(key: tuple, table: pa.Table) -> pa.Table:
    """A part's totals with its words and their counts, or with the filter of its bigrams."""
    keys, counts = _merge(*_known(table))
    single = key[0].as_py() == 0
    return pa.table({
        "kind": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()),
        "keys": [_packed_keys(keys) if single else b""], "counts": [_packed(counts) if single else b""],
        "filter": [b"" if single else _fill(keys, counts)], "types": [len(keys)], "tokens": [int(counts.sum())],
        "repeated": [int(counts[counts > 1].sum())]})


def _level(counts: np.ndarray) -> np.ndarray:
    """The step of each count; steps begin at 1, 2, 3, 4, 6, 8, 12, 16 and so on."""
    part, power = np.frexp(counts.astype(float))
    return np.where(counts > 1, 2 * power - 2 + (part >= 0.75), 1)


def _least(steps: np.ndarray) -> np.ndarray:
    """The least count of each step, 0 for step 0."""
    return np.where(steps > 1, (2 + steps % 2) * 2.0 ** (steps // 2 - 1), steps)


def _bit_places(keys: np.ndarray, step: int, bits: int) -> np.ndarray:
    """The places in a part's filter of one step of each key."""
    a = columns.mix(keys + np.uint64(step) * np.uint64(0x9E3779B97F4A7C15))
    b = (a >> np.uint64(32)) | np.uint64(1)
    return ((a + np.arange(PROBES, dtype=np.uint64)[:, None] * b) >> np.uint64(3)) % np.uint64(bits)


def _fill(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter that holds each key once per step of its count."""
    steps = _level(counts)
    content = np.zeros(-(-(int(steps.sum()) * KEY_BITS + 64) // 8) * 8, bool)
    for step in range(1, steps.max(initial=0) + 1):
        content[_bit_places(keys[steps >= step], step, len(content)).ravel()] = True
    return np.packbits(content, bitorder="little").tobytes()


def _steps(content: bytes, keys: np.ndarray) -> np.ndarray:
    """How many steps of each key a filter holds, 0 for keys not found."""
    steps, found, step = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
    bits = np.frombuffer(content, np.uint8)
    while len(found) and len(bits):
        places = _bit_places(keys[found], step, len(bits) * 8)
        found = found[((bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)]
        steps[found] = step
        step += 1
    return steps


def _requests(parts: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """The distinct words (kind 0) and bigrams (kind 1) of a share, by part."""
        found: tuple[list[np.ndarray], ...] = ([np.empty(0, np.uint64)], [np.empty(0, np.uint64)])
        for _, data, offsets in columns.text_slices(table.to_batches()):
            tokens, begin = _tokens(data, offsets)
            found[0].append(np.unique(tokens))
            found[1].append(np.unique(_bigrams(tokens, begin)[1]))
        rows = []
        for kind in (0, 1):
            keys = np.unique(np.concatenate(found[kind]))
            at = _split(keys, parts)
            rows += [(kind, p, _packed_keys(keys[at[p]:at[p + 1]])) for p in range(parts) if at[p + 1] > at[p]]
        kinds, used, wanted = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"share": pa.array([key[0].as_py()] * len(rows), pa.int32()), "kind": pa.array(kinds, pa.int32()),
                         "part": pa.array(used, pa.int32()), "keys": pa.array(wanted, pa.binary())})

    return run


def _answers(key: tuple, asked: pa.Table, known: pa.Table) -> pa.Table:
    """Words found with their counts; for bigrams, the steps of all that were asked for, in their order."""
    keys, counts = _known(known)
    content = b"".join(known.column("filter").to_pylist())
    found_keys, found_counts = [], []
    for kind, wanted in zip(asked.column("kind").to_pylist(), asked.column("keys").to_pylist(), strict=True):
        wanted = _unpacked_keys(wanted)
        if kind == 1:
            found_keys.append(b"")
            found_counts.append(_steps(content, wanted).tobytes())
            continue
        at = np.searchsorted(keys, wanted)
        at[at == len(keys)] = 0
        hit = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
        found_keys.append(_packed_keys(wanted[hit]))
        found_counts.append(_packed(counts[at[hit]]))
    return pa.table({"share": asked.column("share"), "kind": asked.column("kind"), "part": asked.column("part"),
                     "keys": pa.array(found_keys, pa.binary()), "counts": pa.array(found_counts, pa.binary())})


class Totals(NamedTuple):
    """Training tokens and distinct tokens, and the weight of the bigram estimate."""

    tokens: int
    types: int
    weight: float


def _score(totals: Totals):
    def run(key: tuple, docs: pa.Table, known: pa.Table) -> pa.Table:
        single_words = known.filter(pc.equal(known.column("kind"), 0))
        keys, counts = _merge(*_known(single_words))
        keys, counts = np.append(keys, np.uint64(2**64 - 1)), np.append(counts, 0)
        slices = [(part, *_tokens(data, offsets)) for part, data, offsets in columns.text_slices(docs.to_batches())]
        # Parts follow one another in the order of the sorted bigrams that were asked for.
        pairs = known.filter(pc.equal(known.column("kind"), 1)).sort_by("part")
        steps = np.frombuffer(b"".join(pairs.column("counts").to_pylist()), np.uint8)
        which = np.unique(np.concatenate([_bigrams(tokens, begin)[1] for _, tokens, begin in slices]),
                          return_inverse=True)[1]
        steps, done, results = steps[which], 0, []
        for part, tokens, begin in slices:
            at = np.searchsorted(keys, tokens)
            count = np.where(keys[at] == tokens, counts[at], 0)
            single = (count + 0.5) / (totals.tokens + 0.5 * (totals.types + 1))
            previous = np.append(0, count[:-1])
            ends = begin[1:] - 1
            previous[begin[:-1]] = count[ends]  # the context of a first word is an end
            step = steps[done:done + len(tokens)].astype(float)
            done += len(tokens)
            pair = np.minimum(_least(step), np.minimum(previous, count))
            # After a word that training never met, single words are all there is to go by.
            weight = np.where(previous > 0, totals.weight, 0.0)
            mixed = weight * pair / np.maximum(previous, 1) + (1 - weight) * single
            sums = [np.add.reduceat(x, begin[:-1]) for x in (np.log10(single), np.log10(mixed), count > 0)]
            rows = part.num_rows
            results.append(pa.table({
                "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "n_tokens": np.diff(begin), "n_known": sums[2].astype(np.int64),
                "train_tokens": np.full(rows, totals.tokens), "base_score": sums[0], "score": sums[1]}))
        return pa.concat_tables(results)

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """The log10 probability of every document under a bigram model of the training documents.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (true for documents that
    the model must not learn from).  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (single words only) and ``score``.

    Words are lower-cased in A-Z.  A null text is empty and scores its end alone.
    Rows that repeat are counted and scored each.  Without training documents
    every token is equally likely.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-model")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    counted = scratch.store(
        texts.where("not held_out").select("text")
        .mapInArrow(_count(parts), "kind int, part int, keys binary, counts binary")
        .groupBy("kind", "part").applyInArrow(
            _gather, "kind int, part int, keys binary, counts binary, filter binary, types long, tokens long, "
                     "repeated long"), "counts")
    figures = {0: [0, 0, 0], 1: [0, 0, 0]}
    for row in counted.select("kind", "types", "tokens", "repeated").collect():
        figures[row.kind] = [a + b for a, b in zip(figures[row.kind], row[1:4], strict=True)]
    # By Good and Turing, a next bigram is one met before as often as bigrams met twice or
    # more make up the training text.  One more new bigram keeps that below certainty.
    weight = figures[1][2] / (figures[1][1] + 1)
    totals = Totals(figures[0][1], figures[0][0], weight)

    shared = texts.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).repartition(parts, "share")
    asked = shared.groupBy("share").applyInArrow(_requests(parts), "share int, kind int, part int, keys binary")
    known = counted.select("kind", "part", "keys", "counts", "filter")
    answers = (asked.groupBy("kind", "part").cogroup(known.groupBy("kind", "part"))
               .applyInArrow(_answers, "share int, kind int, part int, keys binary, counts binary"))
    return (shared.groupBy("share").cogroup(answers.groupBy("share")).applyInArrow(
        _score(totals), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"))
