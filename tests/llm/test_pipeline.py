"""Every stage of the corpus pipeline on a few texts, with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SYLLABLES = {"a": ("ba", "do", "ke", "li", "mu"), "b": ("sch", "ter", "ung", "ich", "erz")}
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int"


def prose(lang: str, seed: int, n: int = 80) -> str:
    """Invented words, twelve to a line."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


def rows(texts: dict) -> list[tuple]:
    return [(i, text, lang, "s", len(text or ""), i) for i, (text, lang) in texts.items()]


def by_id(df) -> dict:
    return {r.doc_id: r.text for r in df.collect()}


@pytest.fixture(scope="module")
def texts() -> dict:
    """Two invented languages; addresses and numbers are made up."""
    found = {i: (prose("ab"[i % 2], i), "ab"[i % 2]) for i in range(40)}
    found[40] = (None, "a")
    found[41] = ("12 34 !!", "a")
    return found


def test_language_stage_keeps_clean_documents(spark, texts):
    docs = spark.createDataFrame(rows(texts), DOCS)
    got = pipeline.keep_known_languages(spark, docs, "")
    assert got.schema == docs.schema
    assert by_id(got) == {i: text for i, (text, _) in texts.items() if i < 40}


def test_line_stage_removes_copied_blocks(spark, texts):
    given = dict(texts)
    given[50] = (texts[0][0] + "\n" + prose("a", 99), "a")
    given[51] = (texts[1][0], "b")
    got = by_id(pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows(given), DOCS), ""))
    assert got[50] == prose("a", 99)
    assert 51 not in got
    assert all(got[i] == text for i, (text, _) in texts.items())


def test_near_duplicate_stage_keeps_one_of_each(spark, texts):
    given = dict(texts)
    given[50] = (texts[3][0] + " moreover", "a")
    docs = spark.createDataFrame(rows(given) + rows(texts)[:2], DOCS)
    got = pipeline.drop_near_duplicates(spark, docs, "")
    assert got.schema == docs.schema
    assert sorted(r.doc_id for r in got.collect()) == sorted(texts)


def test_personal_data_stage_redacts(spark, texts):
    given = dict(texts)
    given[50] = ("Write to jo.doe@example.org or call +49 30 1234567 now", "a")
    docs = spark.createDataFrame(rows(given), DOCS)
    got = pipeline.redact_personal_data(spark, docs, "")
    assert got.schema == docs.schema
    found = by_id(got)
    assert "example" not in found[50] and "1234567" not in found[50] and found[50].startswith("Write to ")
    assert all(found[i] == text for i, (text, _) in texts.items())


def test_packing_stage_holds_every_document(spark, texts):
    docs = spark.createDataFrame(rows(texts) + [(None, "no id", "a", "s", 5, 0)], DOCS)
    got = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in got} == {*texts, None}
    used: dict = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
