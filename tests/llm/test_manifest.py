"""The Merkle manifest against a plain tree over sorted rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.manifest import leaf_digest, manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and each leaf's siblings to the left and right, level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            pair = nodes[at // 2 * 2:at // 2 * 2 + 2]
            path.append(("".join(pair[:at % 2]), "".join(pair[at % 2 + 1:])))
        places = [at // 2 for at in places]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows: list[tuple], off: set) -> list[tuple]:
    """All result rows for (doc_id, lang, text); rows with ids in ``off`` claim another text."""
    groups: dict = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i, leaf(i, lang, text), leaf(i, lang, "other") if i in off else leaf(i, lang, text)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    grown = []
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        grown.append(tree([node for _, node, _ in groups[name]]))
    root, above = tree([top for top, _ in grown])
    found = []
    for name, (subroot, paths), upper in zip(names, grown, above, strict=True):
        for (i, node, folded), path in zip(groups[name], paths, strict=True):
            for left, right in path + upper:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in path + upper))
            found.append((i, node, subroot, root, proof, folded, folded == root))
    return found


def rows_of(case: str) -> list[tuple]:
    random.seed(5)
    dense = [(i, random.choice("ab"), f"text {i}") for i in range(5000)]
    return {
        "two stages of slot arrays": dense,
        "one row": [(7, "a", "x")],
        "sparse and negative ids": [(random.randrange(-2**63, 2**63), "é" if i % 3 else None, str(i)) for i in range(300)],
        "missing and repeated ids": [(None, None, "a"), (None, None, "b"), (None, None, "a"), (4, "z", None),
                                     (4, "z", None), (4, "z", "c"), (5, "z", ""), (63, "z", "d"), (64, "Z", "漢字 🎉")],
    }[case]


@pytest.mark.parametrize("case", ["two stages of slot arrays", "one row", "sparse and negative ids", "missing and repeated ids"])
def test_manifest_equals_plain_tree(spark, case):
    rows = rows_of(case)
    off = {i for i, *_ in rows if i is not None and i % 7 == 0}
    # Columns named like those that the operator makes.
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns(
        {"node": F.lit("n"), "id": F.lit(1), "tree": F.lit(None).cast("int"), "place": F.lit(0)})
    claimed = F.when(F.col("doc_id").isin(off), leaf_digest("doc_id", "lang", F.lit("other"))).otherwise(
        leaf_digest("doc_id", "lang", "text"))
    got = manifest(docs, leaf_digest("doc_id", "lang", "text"), claimed).collect()
    order = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, got), key=order) == sorted(expected(rows, off), key=order)
    assert all(r.verified == (r.doc_id not in off) for r in got)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest(empty, leaf_digest("text")).collect() == []


def test_fields_do_not_run_together(spark):
    row = spark.createDataFrame([("a", "bc", "ab", "c", None, "-")], "a string, b string, c string, d string, e string, f string")
    one, two, three, four = row.select(leaf_digest("a", "b"), leaf_digest("c", "d"), leaf_digest("e"), leaf_digest("f")).first()
    assert one != two and three != four
