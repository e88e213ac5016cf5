"""Unreported revenue and late suppliers against SQL; one worker's day against a plain loop."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from conftest import assert_same_rows, duck_for, scale_dir
from ledgerline.plans import causes, inputs, service
from ledgerline.plans.requests import classified_requests
from ledgerline.streaming import routing


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (causes.explain_unreported_revenue, causes.EXPLAIN_UNREPORTED_REVENUE_SQL),
    (causes.suppliers_behind_late_orders, causes.SUPPLIERS_BEHIND_LATE_ORDERS_SQL),
])
def test_causes_equal_sql(spark, scale, query, sql):
    root = scale_dir(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


def test_an_orders_lines_are_summed_before_they_are_shuffled_again(spark):
    plan = causes.explain_unreported_revenue(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(l_orderkey" in plan
    # No hash of the line number, which would scatter an order over all tasks.
    assert not [x for x in plan.splitlines() if "hashpartitioning(l_orderkey" in x and "l_linenumber" in x]


def test_copies_nulls_and_unknown_keys_have_their_own_reasons(spark, tmp_path):
    tables = {
        "order_lines": ("l_orderkey long, l_linenumber int, l_extendedprice decimal(15,2), l_discount decimal(15,2)", [
            *[(1, k, Decimal(10), Decimal("0.10")) for k in range(1, 400)], *[(1, 7, Decimal(10), Decimal("0.10"))] * 3,
            (2, 1, Decimal(5), None), (2, 1, Decimal(5), None), (3, 1, Decimal(8), Decimal(0)), (4, 1, Decimal(8), Decimal(0)),
            (4, 1, Decimal(8), Decimal(0)), (9, 1, Decimal(1), Decimal(0))]),
        "purchase_orders": ("o_orderkey long, o_custkey long", [(1, 1), (2, 2), (3, None), (4, 8), (5, 1)]),
        "buyers": ("c_custkey long, c_mktsegment string", [(1, "BUILDING"), (2, " building"), (3, None)])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = causes.explain_unreported_revenue(spark, str(tmp_path)).collect()
    assert {r.reason: (r.line_count, r.revenue) for r in found} == {
        "reported": (399, Decimal(3591)), "repeated": (3, Decimal(27)), "misspelled_segment": (2, None),
        "no_customer": (1, Decimal(8)), "unknown_customer": (2, Decimal(16)), "unknown_order": (1, Decimal(1))}


def plain_turns(requests: list[tuple]) -> dict[int, tuple[int, int]]:
    found, free = {}, 0
    for number, arrives, takes in sorted(requests, key=lambda r: (r[1], r[0])):
        start = max(free, arrives)
        free = start + takes
        found[number] = (start, free)
    return found


def test_turns_equal_a_plain_loop(spark):
    pick = random.Random(4)
    # Crowds, pauses, requests at the same time and requests that take no time.
    requests = [(i, pick.choice([1000, 50_000]) + pick.randrange(9000), pick.choice([0, 1, 7, 40])) for i in range(900)]
    got = service.serve_in_turn(spark.createDataFrame(requests, "request_id long, arrives long, takes long")).collect()
    assert {r["request_id"]: (r["starts"], r["ends"]) for r in got} == plain_turns(requests)
    empty = spark.createDataFrame([], "request_id long, arrives long, takes long")
    assert service.serve_in_turn(empty).count() == 0


def test_single_worker_takes_median_times(spark):
    root = scale_dir("sf0.01")
    runs = duck_for(root).execute("""
        SELECT report_type, quantile_disc(epoch_us(published_at) - epoch_us(started_at), 0.5)
        FROM report_runs WHERE published_at >= started_at GROUP BY report_type""").fetchall()
    takes = dict(runs)
    routed = routing.routed(classified_requests(spark, root)).selectExpr(
        "request_id", "report_type", "unix_micros(enqueued_at) arrives").distinct().collect()
    expected = plain_turns([(r["request_id"], r["arrives"], takes.get(r["report_type"], 0)) for r in routed])
    got = service.simulate_single_worker(spark, root).selectExpr(
        "request_id", "unix_micros(starts_at) s", "unix_micros(ends_at) e").collect()
    assert len(got) == len(expected) < inputs.requests(spark, root).count()
    assert {r["request_id"]: (r["s"], r["e"]) for r in got} == expected
