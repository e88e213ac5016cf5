"""Nearest vectors against a full comparison, on unit vectors, mixed lengths and odd tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import neighbours
from ledgerline.llm.neighbours import best_pairs, in_bands, nearest_vectors, plan_band

SCHEMA = "vec_id long, embedding array<double>"


def nearest(vectors: dict[int, np.ndarray], query: int, count: int) -> list[tuple[int, float]]:
    scores = [(-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:count]]


def search(spark, rows, count=20) -> dict[int, list]:
    got: dict[int, list] = {}
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", count=count).collect()
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append(row)
    for answers in got.values():
        assert [r["rank"] for r in answers] == list(range(1, len(answers) + 1))
        order = [(-r.score, r.vec_id) for r in answers]
        assert order == sorted(order) and len({r.vec_id for r in answers}) == len(answers)
    return got


@pytest.mark.parametrize("long", [None, 50.0, 1e200])
def test_most_neighbours_are_found(spark, long):
    x = np.random.default_rng(3).normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if long:
        x[7] *= long
    got = search(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    assert set(got) == set(range(0, 3000, 20))
    vectors, hits = dict(enumerate(x)), 0
    for query, answers in got.items():
        assert len(answers) == 20
        assert all(np.isclose(r.score, x[query] @ x[r.vec_id], rtol=1e-12, atol=1e-15) for r in answers)
        hits += len({r.vec_id for r in answers} & {i for i, _ in nearest(vectors, query, 20)})
    assert hits >= 0.9 * 20 * len(got)


def test_small_tables_return_all_candidates_and_ties_in_order(spark):
    vectors = {i: np.array([1.0, i % 3, 0.0]) for i in range(15)}
    got = search(spark, [(i, v.tolist()) for i, v in vectors.items()]
                 + [(3, [1.0, 0.0, 0.0]), (50, None), (60, [0.0] * 3), (80, [float("nan"), 1.0, 1.0]), (None, [1.0] * 3)])
    assert [(r.vec_id, r.score) for r in got.pop(0)] == nearest(vectors, 0, 20)
    assert not got
    assert search(spark, []) == {} == search(spark, [(0, [1.0, 2.0])])


@pytest.mark.parametrize("size", [4000, 9000])
def test_vectors_that_mostly_coincide_are_searched_whole(spark, size):
    """Most vectors are equal; a query far from all others still gets its full number."""
    rows = [(i, [1.0, 1e-6 * (i % 1500), 0.0, 0.0]) for i in range(1, size)] + [(0, [0.0, 0.0, 0.0, -1.0])]
    got = search(spark, rows)
    assert all(len(answers) == 20 for answers in got.values())
    assert [r.vec_id for r in got[0]] == list(range(1, 21))


def test_the_share_of_probed_buckets_shrinks_with_the_table():
    shares = []
    for rows in (2_000, 50_000, 1_000_000, 10**9):
        band = plan_band(rows, 64)
        shares.append(band.tables * band.probes / np.prod([2.0 * n for n in band.axes]))
    assert shares == sorted(shares, reverse=True)
    assert shares[0] < 1 and shares[-1] < shares[0] / 10


def test_a_band_takes_one_search_for_the_largest_component(spark, tmp_path):
    vectors = [[3.0, -4.0], [1e200, 1e200], [-1e-200, 0.0], [1.0, 0.0]]
    spark.createDataFrame([(v,) for v in vectors], "vector array<double>").write.parquet(f"{tmp_path}/vectors")
    found = in_bands(spark.read.parquet(f"{tmp_path}/vectors"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_max") == 1
    assert {tuple(r.vector): r.band for r in found.collect()} == {
        tuple(v): round(np.log(np.hypot(*v)) / np.log(1.25)) for v in vectors}


@pytest.mark.parametrize("axes, probes", [((), 1), ((16,), 1), ((16, 8), 1), ((16, 8), 5), ((16, 8, 4), 40), ((4, 2), 99)])
def test_likeliest_buckets_equal_a_sort_of_all(monkeypatch, axes, probes):
    """Whole numbers give many ties, of which the first bucket counts as likelier."""
    turned = [np.random.default_rng(k).integers(-3, 4, size=(60, n)).astype(float) for k, n in enumerate(axes)]
    code, behind = np.zeros((60, 1), int), np.zeros((60, 1))
    for x in turned:
        signed = np.concatenate([x, -x], axis=1)
        order = np.argsort(-signed, axis=1, kind="stable")
        gaps = (signed.max(axis=1, keepdims=True) - np.take_along_axis(signed, order, axis=1)) ** 2
        behind = (behind[:, :, None] + gaps[:, None]).reshape(60, -1)
        code = (code[:, :, None] * signed.shape[1] + order[:, None]).reshape(60, -1)
        best = np.argsort(behind, axis=1, kind="stable")
        code, behind = np.take_along_axis(code, best, axis=1), np.take_along_axis(behind, best, axis=1)
    sizes, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, **how: sizes.append(a.shape[1]) or sort(a, **how))
    assert np.array_equal(neighbours._buckets(turned, 60, probes), code[:, :probes])
    # Only buckets that can be among the likeliest are put in order, not all combinations of axes.
    assert max(sizes, default=0) <= max(32, 4 * probes)


def test_buckets_are_counted_in_one_pass(spark, monkeypatch):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(1100, 8)))]
    vectors = spark.createDataFrame(rows, SCHEMA)
    gathered, collect = [], type(vectors).collect
    monkeypatch.setattr(type(vectors), "collect", lambda df: gathered.append(df.columns) or collect(df))
    nearest_vectors(vectors, "vec_id = 0")
    assert gathered == [["n", "rows"], ["band", "count"], ["bucket", "count"]]


def test_pairs_are_dropped_before_the_shuffle_and_copies_count_once(spark):
    rows = [(q, i, float(i // 2)) for q in (1, 2) for i in range(9)] * 3 + [(3, 5, 1.0)]
    best = best_pairs(spark.createDataFrame(rows, "query_id long, id long, score double"), 4)
    plan = best._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in plan and "Final" in plan
    assert best._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    first = [(8, 4.0), (6, 3.0), (7, 3.0), (4, 2.0)]
    assert sorted((r.query_id, r["rank"], r.id, r.score) for r in best.collect()) == [
        *((q, k, *pair) for q in (1, 2) for k, pair in enumerate(first, 1)), (3, 1, 5, 1.0)]


@pytest.mark.parametrize("unknown", [0, 5, 395])
def test_only_likely_members_are_sorted(monkeypatch, unknown):
    pick = np.random.default_rng(8)
    ids, near, scores = pick.permutation(900), pick.permutation(900)[:400], pick.integers(0, 30, 400).astype(float)
    scores[:unknown] = np.nan
    expected = np.lexsort((ids[near], -scores))[:20]
    sizes, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or sort(keys))
    found, best = neighbours._best(ids, near, scores, 20)
    assert np.array_equal(found, near[expected]) and np.array_equal(best, scores[expected], equal_nan=True)
    assert unknown == 395 or sizes[0] < 100


def test_a_query_looks_into_a_split_bucket_once():
    band = {0: neighbours.Band(1, (), 1)}
    batch = pa.RecordBatch.from_pydict({"id": [4, 5], "vector": [[1.0, 0.0], [0.0, 1.0]]})
    placed, = neighbours._place(band, {0: 3}, 1, True)([batch])
    assert placed.column("buckets").to_pylist() == [[0], [0]]
