"""Importance resampling against a plain version, word by word."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from ledgerline.llm.resampling import resample

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def runs(text: str | None, longest: int) -> list[int]:
    """Buckets of all runs of words."""
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = WORD.findall(low)
    return [zlib.crc32(" ".join(found[i:i + n]).encode()) % 100
            for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def expected(docs: list[tuple], target: list[tuple], longest: int) -> dict[int, list]:
    """Feature count, weight, score and rank by id."""
    raw, aim = [0] * 100, [0] * 100
    for table, counts in ((docs, raw), (target, aim)):
        for _, text in table:
            for bucket in runs(text, longest):
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(raw) + 100) / ((s + 1) * (sum(aim) + 100))))
            for s, t in zip(raw, aim, strict=True)]
    found, able = {}, []
    for i, text in docs:
        buckets = runs(text, longest)
        part = int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        found[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32))), None]
        if len(runs(text, 1)) >= 5:
            able.append(i)
    able.sort(key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(able[:30 * len(able) // 100], 1):
        found[i][3] = rank
    return found


@pytest.mark.parametrize("longest", [1, 3])
def test_resample_equals_plain_version(spark, longest):
    random.seed(3)
    words = ["Ab", "cd", "é", "漢字", "x1", "Éa", "\x00", "-", "q_r", "don't"]
    docs = [(i, " ".join(random.choices(words, k=random.randrange(40)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "word " * 50_000), (203, "a"), (204, "b")]
    target = [(0, "cd x1 cd x1 漢字"), (1, None), (2, "cd cd")]
    given = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as place")
    got = resample(given, spark.createDataFrame(target, "item_id long, text string"), 30, longest, 100, 5, 9)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == expected(docs, target, longest)


def test_odd_rows(spark):
    docs = "doc_id long, text string"
    empty = spark.createDataFrame([], docs)
    assert resample(empty, empty).collect() == []
    text = "one two three " * 10
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], docs)
    got = resample(rows, empty, percent=100).collect()
    assert sorted(r["rank"] for r in got if r.doc_id is not None) == [1, 2, 3]
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)]
