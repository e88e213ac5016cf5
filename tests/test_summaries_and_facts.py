"""Answers from stored summaries against exact ones, and order facts from bucketed tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import assert_same_rows, duck_for, scale_dir

from ledgerline.plans import facts, inputs, reports, summaries
from ledgerline.session import output_root
from ledgerline.sinks import storage

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_ranks_are_within_two_percent(spark, scale):
    con = duck_for(scale_dir(scale))
    exact = con.execute(f"""
        WITH input AS (SELECT *, date_trunc('month', order_date) AS month FROM ({{}}) WHERE revenue IS NOT NULL AND order_date IS NOT NULL)
        SELECT a.order_id, count(*), 1 + count(*) FILTER (b.revenue > a.revenue)
        FROM input a JOIN input b ON b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month GROUP BY ALL
    """.format(_revenue_sql())).fetchall()
    got = {r.order_id: r for r in summaries.rank_orders_in_last_year(spark, scale_dir(scale)).collect()}
    assert len(got) == len(exact) > 0
    for order, orders, rank in exact:
        assert got[order].orders == orders
        assert 1 <= got[order].approx_rank <= orders
        assert abs(got[order].approx_rank - rank) <= max(1, 0.02 * orders)


def _revenue_sql() -> str:
    from ledgerline.plans.revenue import ORDER_REVENUE_SQL
    return ORDER_REVENUE_SQL


def test_written_month_replaces_its_summary_and_leaves_others(spark, tmp_path):
    def rows(*found):
        return spark.createDataFrame([(i, date, Decimal(value)) for i, (date, value) in enumerate(found)],
                                     "order_id long, order_date date, revenue decimal(38,4)")
    january, march = dt.date(1995, 1, 9), dt.date(1995, 3, 1)
    table = str(tmp_path / "months")
    summaries.store_periods(summaries.summarize_revenue(rows((january, 5), (january, 7), (march, 6))), table, "month")
    summaries.store_periods(summaries.summarize_revenue(rows((march, 6), (march, 8))), table, "month")
    ranked = summaries.rank_in_last_year(rows((march, 6), (march, 8)), spark.read.parquet(table)).collect()
    assert {(r.order_id, r.orders, r.approx_rank) for r in ranked} == {(0, 4, 3), (1, 4, 1)}


@pytest.mark.parametrize("scale", SCALES)
def test_customers_late_twice_are_within_five_percent(spark, scale):
    late = defaultdict(set)
    for quarter, customer in duck_for(scale_dir(scale)).execute("""
            SELECT date_trunc('quarter', o_orderdate)::DATE, o_custkey FROM purchase_orders
            WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL AND o_orderkey IN (
                SELECT l_orderkey FROM order_lines WHERE l_commitdate < l_receiptdate)""").fetchall():
        late[quarter].add(customer)
    got = summaries.repeat_late_customers(spark, scale_dir(scale)).collect()
    assert {(r.earlier_quarter, r.later_quarter) for r in got} == {(a, b) for a in late for b in late if a < b}
    for r in got:
        a, b = late[r.earlier_quarter], late[r.later_quarter]
        allowed = max(1, 0.05 * len(a | b))
        assert abs(r.in_both - len(a & b)) <= allowed and abs(r.earlier_only - len(a - b)) <= allowed


def test_sketches_of_many_customers_stay_close(spark):
    rows = spark.range(200_000).selectExpr("id % 120000 as o_custkey", "if(id < 120000, date'1995-01-31', date'1995-04-01') as o_orderdate")
    found = summaries.compare_quarters(summaries.summarize_late_customers(rows)).first()
    assert abs(found.in_both - 80_000) <= 6_000 and abs(found.earlier_only - 40_000) <= 6_000


@pytest.mark.parametrize("scale", SCALES)
def test_order_facts_and_the_reports_made_from_them(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(facts.build_order_facts(spark, root), duck_for(root), facts.BUILD_ORDER_FACTS_SQL)
    keys = (reports.CSV_KEY, reports.TXT_KEY)
    from_facts = [storage.read_bytes(storage.join(output_root(spark), key)) for key in keys]
    reports.run_reports(spark, root, output_root(spark))
    assert [storage.read_bytes(storage.join(output_root(spark), key)) for key in keys] == from_facts


def test_bucketed_tables_join_without_an_exchange(spark, tmp_path):
    root = scale_dir("sf0.001")
    orders = facts.store_bucketed(inputs.orders(spark, root), "o_orderkey", str(tmp_path / "orders"), 4)
    lines = facts.store_bucketed(inputs.lines(spark, root), "l_orderkey", str(tmp_path / "lines"), 4)
    plan = facts.order_totals(orders, lines)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
