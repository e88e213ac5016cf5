"""Languages of mixed-language text: a linear-chain conditional random field over words.

A word's features are its affixes, its inner byte n-grams and how often each
language uses it (the lexicon, counted over all training documents).  The chain
has a learned weight for each change of language between neighbouring words.
Forward-backward gives every word a probability per language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.llm.scratch import Scratch

UNKNOWN = "und"
FEATURE_BITS = 16
# Byte lengths of the affixes; inner n-grams have INNER bytes from up to INNER_PLACES places.
AFFIXES = (2, 3, 4)
INNER, INNER_PLACES = 3, 2
# Documents per language that weights are fitted on, at most, and words taken from each.
FITTED_DOCUMENTS = 1500
FITTED_WORDS = 48
STEPS = 80

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Model(NamedTuple):
    """Learned weights: one row per feature bucket, lexicon scores, and language changes."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    lexicon_weight: float
    changes: np.ndarray


def _features(data: np.ndarray, words: columns.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of each word, its lexicon bucket, and whether it has a letter."""
    hasher = columns.SpanHasher(data, columns.FOLDED)
    start, end, top = words.start, words.end, np.uint64(64 - FEATURE_BITS)
    spans = [(start, np.minimum(start + n, end)) for n in AFFIXES]
    spans += [(np.maximum(end - n, start), end) for n in AFFIXES]
    for k in range(1, INNER_PLACES + 1):
        at = start + (end - start) * k // (INNER_PLACES + 1)
        spans.append((at, np.minimum(at + INNER, end)))
    buckets = np.stack([(columns.mix(hasher(a, b) + np.uint64(k)) >> top).astype(np.int32)
                        for k, (a, b) in enumerate(spans)])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    return buckets, (hasher(start, end) >> top).astype(np.int32), letters[end] > letters[start]


def _emissions(model: Model, buckets: np.ndarray, entry: np.ndarray, lettered: np.ndarray) -> np.ndarray:
    scores = model.lexicon[entry] * np.float32(model.lexicon_weight)
    for row in buckets:
        scores = scores + model.weights[row]
    scores[~lettered] = 0
    return scores


def marginals(scores: np.ndarray, begin: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, by forward-backward over all rows at once.

    ``begin`` holds where each row's words start, and the total.  Rows are
    walked in step, longest first, so that each step is one array operation.
    """
    lengths = np.diff(begin)
    if not len(scores):
        return scores.astype(float)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    steps = int(lengths.max())
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(steps), "right")
    at = np.concatenate([[0], np.cumsum(active)])
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = at[np.arange(len(scores)) - begin[row]] + rank[row]
    local = np.empty(scores.shape)
    local[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    move, forward, backward = np.exp(changes), np.empty(scores.shape), np.ones(scores.shape)
    bounds = at.tolist()
    state = local[:bounds[1]]
    forward[:bounds[1]] = state = state / state.sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a, b = bounds[t], bounds[t + 1]
        state = (state[:b - a] @ move) * local[a:b]
        state /= state.sum(axis=1, keepdims=True)
        forward[a:b] = state
    for t in range(steps - 2, -1, -1):
        a, b, c = bounds[t], bounds[t + 1], bounds[t + 2]
        state = (local[b:c] * backward[b:c]) @ move.T
        backward[a:a + c - b] = state / state.sum(axis=1, keepdims=True)
    both = forward * backward
    return (both / both.sum(axis=1, keepdims=True))[place]


def _lexicon_counts(languages: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
        for part, data, offsets in columns.text_slices(batches):
            words = columns.find_words(data, offsets)
            hashes = columns.SpanHasher(data, columns.FOLDED)(words.start, words.end)
            entry = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            language = np.array([languages.index(x) for x in part.column("lang").to_pylist()])[words.row]
            counts += np.bincount((language << FEATURE_BITS) + entry, minlength=counts.size).reshape(counts.shape)
        language, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(entry), pa.array(counts[language, entry])], ["language", "entry", "n"])

    return run


def _windows(languages: list[str]):
    """Runs of ``FITTED_WORDS`` words: one from each longer document, or several shorter ones joined.

    What is left of a language's short documents is repeated until it fills a run.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(y: int, entry: np.ndarray, buckets: np.ndarray, lettered: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "language": pa.array([y]), "entry": [entry.tobytes()], "buckets": [buckets.tobytes()],
                "lettered": [lettered.tobytes()]})

        short: dict[int, np.ndarray] = {}
        for part, data, offsets in columns.text_slices(batches):
            words = columns.find_words(data, offsets)
            buckets, entry, lettered = _features(data, words)
            begin = np.searchsorted(words.row, np.arange(part.num_rows + 1))
            for i, language in enumerate(part.column("lang").to_pylist()):
                a, b, y = int(begin[i]), int(begin[i + 1]), languages.index(language)
                if b - a >= FITTED_WORDS:
                    a += int(columns.mix(np.array([b - a], np.uint64))[0] % np.uint64(b - a - FITTED_WORDS + 1))
                    b = a + FITTED_WORDS
                    yield row(y, entry[a:b], buckets[:, a:b], lettered[a:b])
                elif b > a:
                    held = np.vstack([entry[a:b], buckets[:, a:b], lettered[a:b]])
                    held = np.hstack([short[y], held]) if y in short else held
                    if held.shape[1] >= FITTED_WORDS:
                        full, held = held[:, :FITTED_WORDS], held[:, FITTED_WORDS:]
                        yield row(y, full[0], full[1:-1], full[-1].astype(bool))
                    short[y] = held
        for y, held in short.items():
            if held.shape[1]:
                full = np.resize(np.arange(held.shape[1]), FITTED_WORDS)
                yield row(y, held[0, full], held[1:-1, full], held[-1, full].astype(bool))

    return run


def fit(training: DataFrame) -> Model:
    """Learn the model from documents with ``text`` and a ``lang`` that is not null.

    The lexicon covers all of them.  The weights are fitted on windows of at most
    ``FITTED_DOCUMENTS`` documents per language; pieces of different documents are
    joined, so that the chain also meets changes of language.
    """
    Scratch(training.sparkSession, "language")
    training = training.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = dict(training.groupBy("lang").count().orderBy("lang").collect())
    languages = list(sizes)
    count = len(languages)
    if not count:
        return Model([], np.zeros((1 << FEATURE_BITS, 0)), np.zeros((1 << FEATURE_BITS, 0)), 0.5, np.zeros((0, 0)))
    lexicon = np.full((1 << FEATURE_BITS, count), 0.5)
    rows = (training.select("text", "lang").mapInArrow(_lexicon_counts(languages), "language long, entry long, n long")
            .groupBy("language", "entry").agg(F.sum("n").alias("n")).toPandas())
    lexicon[rows.entry.to_numpy(int), rows.language.to_numpy(int)] += rows.n.to_numpy(float)
    lexicon = np.log(lexicon / lexicon.sum(axis=0))
    lexicon = (lexicon - lexicon.mean(axis=1, keepdims=True)).astype(np.float32)
    model = Model(languages, np.zeros((1 << FEATURE_BITS, count), np.float32), lexicon, 0.5,
                  np.eye(count) * 3)
    if count < 2:
        return model
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, FITTED_DOCUMENTS / n))])
    chosen = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    windows = (chosen.select("text", "lang").mapInArrow(
        _windows(languages), "language long, entry binary, buckets binary, lettered binary")
        .orderBy(F.xxhash64("buckets")).toPandas())
    return _fit_weights(model, windows) if len(windows) > 1 else model


def _fit_weights(model: Model, windows) -> Model:
    """Adaptive gradient ascent on the likelihood of the known languages of spliced windows."""
    half, n = FITTED_WORDS // 2, len(windows)
    entry = np.stack([np.frombuffer(x, np.int32) for x in windows.entry])
    lettered = np.stack([np.frombuffer(x, bool) for x in windows.lettered])
    buckets = np.stack([np.frombuffer(x, np.int32).reshape(-1, FITTED_WORDS) for x in windows.buckets])
    truth = np.repeat(windows.language.to_numpy()[:, None], FITTED_WORDS, axis=1)
    # The second half of every other window comes from its neighbour.
    taken = np.where(np.arange(n) % 2, np.arange(n) - 1, np.arange(n))
    for array in (entry, lettered, buckets, truth):
        array[..., half:] = array[taken][..., half:]
    flat = buckets.transpose(1, 0, 2).reshape(buckets.shape[1], -1)
    entry, lettered, truth = entry.ravel(), lettered.ravel(), truth.ravel()
    begin, count = np.arange(n + 1) * FITTED_WORDS, len(model.languages)
    goal = np.eye(count)[truth]
    inner = np.arange(len(truth)) % FITTED_WORDS > 0
    seen = np.zeros((count, count))
    np.add.at(seen, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
    # Changes of language inside a text are far rarer than in the spliced windows.
    changes = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True))
    weights, squares = model.weights.copy(), np.full(model.weights.shape, 1e-3, np.float32)
    for _ in range(STEPS):
        now = model._replace(weights=weights, changes=changes)
        error = goal - marginals(_emissions(now, flat, entry, lettered), begin, changes)
        error[~lettered] = 0
        slope = np.zeros(weights.shape)
        for row in flat:
            for y in range(count):
                slope[:, y] += np.bincount(row, error[:, y], minlength=len(weights))
        slope -= 0.05 * weights
        squares += slope ** 2
        weights += 0.1 * slope / np.sqrt(squares)
    return model._replace(weights=weights, changes=changes)


class Labels(NamedTuple):
    """Word probabilities of some rows, and each row's main language and its share."""

    words: columns.Words
    chances: np.ndarray
    best: np.ndarray
    score: np.ndarray


def _labels(model: Model, data: np.ndarray, offsets: np.ndarray) -> Labels:
    """``best`` is the number of languages for rows without a letter."""
    words, rows = columns.find_words(data, offsets), len(offsets) - 1
    buckets, entry, lettered = _features(data, words)
    begin = np.searchsorted(words.row, np.arange(rows + 1))
    chances = marginals(_emissions(model, buckets, entry, lettered), begin, model.changes)
    sums = np.stack([np.bincount(words.row, chances[:, y] * lettered, minlength=rows)
                     for y in range(len(model.languages))], axis=1)
    total = sums.sum(axis=1)
    has_letter = _rows_with_letter(data, offsets, total > 0)
    best = np.where(has_letter, sums.argmax(axis=1), len(model.languages))
    score = np.where(has_letter, sums.max(axis=1) / np.maximum(total, 1e-9), 0.0)
    return Labels(words, chances, best, np.clip(score, 0, 1))


def _label(held_model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = held_model.value
        names = np.array([*model.languages, UNKNOWN])
        for part, data, offsets in columns.text_slices(batches):
            found = _labels(model, data, offsets)
            label, row = found.chances.argmax(axis=1), found.words.row
            fresh = np.append(True, (label[1:] != label[:-1]) | (row[1:] != row[:-1]))[:len(label)]
            first = np.flatnonzero(fresh)
            runs = pa.StructArray.from_arrays(
                [pa.array(names[label[first]]), pa.array(np.diff(np.append(first, len(label))))], ["lang", "n_words"])
            bounds = np.searchsorted(row[first], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[found.best]), pa.array(found.score),
                 pa.ListArray.from_arrays(bounds, runs)], ["doc_id", "lang_pred", "score", "runs"])

    return run


def _select(held_model, least_score: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = held_model.value
        for part, data, offsets in columns.text_slices(batches):
            found = _labels(model, data, offsets)
            yield part.filter(pa.array((found.best < len(model.languages)) & (found.score >= least_score)))

    return run


def _rows_with_letter(data: np.ndarray, offsets: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Rows with a letter; texts without an ASCII letter are looked at character by character."""
    sure = columns.per_row(_LETTER[data] & (data < 128), offsets) > 0
    found = sure.copy()
    for i in np.flatnonzero(likely & ~sure).tolist():
        found[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode())
    return found


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The main language of every document, and the language of each run of its words.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the share of words in that
    language, 0 to 1) and ``runs`` (languages with their word counts, in text
    order).  ``lang_pred`` is ``und``, with score 0, for null texts and for texts
    without a letter, and everywhere if the model knows no language.  Only the
    text matters.  Repeated rows give equal results.
    """
    spark = docs.sparkSession
    Scratch(spark, "language")
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"),
                           F.expr("cast(array() as array<struct<lang:string,n_words:bigint>>)").alias("runs"))
    held = spark.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _label(held), "doc_id long, lang_pred string, score double, runs array<struct<lang:string,n_words:bigint>>")


def keep_known_languages(docs: DataFrame, model: Model, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are mostly in one language of the model, unchanged.

    Null texts, texts without a letter, and texts of which no language has
    ``least_score`` of the words are left out.  No row moves to another task.
    """
    Scratch(docs.sparkSession, "language")
    if not model.languages:
        return docs.limit(0)
    held = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_select(held, least_score), docs.schema)
