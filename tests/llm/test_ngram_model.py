"""Document probabilities against a plain bigram model over exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import ngram_model
from ledgerline.llm.ngram_model import score_documents

SCHEMA = "doc_id long, text string, held_out boolean"
END = None


def least(count: int) -> int:
    """The largest of 1, 2, 3, 4, 6, 8, 12, ... that is not above ``count``."""
    return max((n for k in range(40) for n in (2**k, 3 * 2**k) if n <= count), default=0)


class PlainModel:
    def __init__(self, texts: list[list]):
        self.words = Counter(w for text in texts for w in text)
        self.pairs = Counter(pair for text in texts for pair in zip([END, *text], text))
        self.total = sum(self.words.values())
        self.weight = sum(n for n in self.pairs.values() if n > 1) / (self.total + 1)

    def __call__(self, before, word) -> float:
        single = (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))
        if not self.words[before]:
            return single
        return self.weight * least(self.pairs[before, word]) / self.words[before] + (1 - self.weight) * single


@pytest.mark.parametrize("repeats", [1, 40])
def test_scores_come_from_a_distribution(spark, repeats):
    random.seed(repeats)
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(random.choices(words, range(1, 31), k=random.randrange(60))), i % 5 == 1) for i in range(60)]
    rows = [(i + 1000 * k, text, held) for i, text, held in rows for k in range(repeats)]
    rows += [(-1, "new w1 new w2", True), (-2, None, True), (-3, "w29 W29\tw29", True)]
    tokens = {i: [*(text or "").lower().split(), END] for i, text, _ in rows}
    model = PlainModel([tokens[i] for i, _, held in rows if not held])
    for row in score_documents(spark.createDataFrame(rows, SCHEMA)).collect():
        text = tokens[row.doc_id]
        want = sum(math.log10(model(before, word)) for before, word in zip([END, *text], text))
        assert row.score == pytest.approx(want)
    for before in [*words, END, "new"]:
        assert sum(model(before, word) for word in [*words, END, "new"]) <= 1 + 1e-9


def test_a_new_word_pair_is_never_impossible(spark):
    """Every pair of the training texts occurs twice, and the held-out text has a new one."""
    rows = [(1, "a b", False), (2, "a b", False), (3, "b a", True)]
    assert all(math.isfinite(r.score) for r in score_documents(spark.createDataFrame(rows, SCHEMA)).collect())


def test_hashes_travel_in_fewer_bytes():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 1_000_000, np.uint64))
    sent = ngram_model._packed_keys(keys)
    assert (ngram_model._unpacked_keys(sent) == keys).all()
    assert len(pa.compress(sent, "lz4_raw")) < 0.8 * keys.nbytes
