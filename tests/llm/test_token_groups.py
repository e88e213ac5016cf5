"""The token-group similarity join against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm.token_groups import Group, similar_documents

DOCS = "doc_id long, text string, component int"


def shingles(text: str | None, n: int) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def components(texts: dict, n: int, percent: int) -> dict:
    sets = {i: shingles(text, n) for i, text in texts.items()}
    group = {i: i for i in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if b < a and x and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(x), group[i]) for i, x in sets.items()}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, n, percent):
    pick = random.Random(n)
    words = [f"w{i}" for i in range(3000)]
    base = pick.choices(words, k=300)
    texts: dict = {900: None, 901: "", 902: " \n ", 903: "One two", 904: "one TWO", 905: "one two " * 20_000}
    for i in range(150):  # copies of one text, from nearly equal to too different
        copy = list(base)
        for at in pick.sample(range(300), i // 10):
            copy[at] = pick.choice(words)
        texts[i] = " ".join(copy)
    for i in range(200, 260):
        texts[i] = " ".join(pick.choices(words, k=pick.randrange(1, 60)))
        texts[i + 100] = texts[i] + " end"
    rows = [(i, text, 1) for i, text in texts.items()]
    got = similar_documents(spark.createDataFrame([*rows, rows[0], rows[8], (None, "one two", 1)], DOCS), n, percent).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == components(texts, n, percent)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_group_is_opened_only_within_its_bound():
    group = Group([np.arange(0, 10, dtype=np.int64), np.arange(5, 15, dtype=np.int64)])
    assert group.similar(np.arange(1, 11, dtype=np.int64), 80).tolist() == [0]
    # The union holds all of the query, but neither member is similar.
    assert group.similar(np.arange(0, 15, dtype=np.int64), 80).tolist() == []
    assert group.similar(np.arange(12, 22, dtype=np.int64), 80).tolist() == []
