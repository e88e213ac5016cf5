"""Relational queries against their reference SQL on DuckDB, on every test scale."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, scale_dir
from ledgerline.plans import priority, quality, revenue

CASES = [
    (revenue.building_customers, revenue.BUILDING_CUSTOMERS_SQL),
    (revenue.building_customer_orders, revenue.BUILDING_CUSTOMER_ORDERS_SQL),
    (revenue.building_order_lines, revenue.BUILDING_ORDER_LINES_SQL),
    (revenue.order_revenue_all_dates, revenue.ORDER_REVENUE_SQL),
    (revenue.line_discounted_price, revenue.LINE_DISCOUNTED_PRICE_SQL),
    (revenue.orders_before_cutoff, revenue.ORDERS_BEFORE_CUTOFF_SQL),
    (revenue.number_revenue_rows, revenue.NUMBER_REVENUE_ROWS_SQL),
    (revenue.paginate_revenue_rows, revenue.PAGINATE_REVENUE_ROWS_SQL),
    (revenue.revenue_display_rows, revenue.REVENUE_DISPLAY_ROWS_SQL),
    (revenue.revenue_pages, revenue.REVENUE_PAGES_SQL),
    (revenue.revenue_by_segment, revenue.REVENUE_BY_SEGMENT_SQL),
    (revenue.segment_revenue_totals, revenue.SEGMENT_REVENUE_TOTALS_SQL),
    (revenue.revenue_report_totals, revenue.REVENUE_REPORT_TOTALS_SQL),
    (priority.orders_in_range, priority.ORDERS_IN_RANGE_SQL),
    (priority.late_order_lines, priority.LATE_ORDER_LINES_SQL),
    (priority.orders_with_late_line, priority.ORDERS_WITH_LATE_LINE_SQL),
    (priority.priority_order_counts, priority.PRIORITY_ORDER_COUNTS_SQL),
    (priority.late_priority_by_quarter, priority.LATE_PRIORITY_BY_QUARTER_SQL),
    (priority.late_order_share_by_priority, priority.LATE_ORDER_SHARE_BY_PRIORITY_SQL),
    (priority.late_priority_counts, priority.LATE_PRIORITY_COUNTS_SQL),
    (quality.check_input_schemas, quality.CHECK_INPUT_SCHEMAS_SQL),
    (quality.scan_order_lines, quality.SCAN_ORDER_LINES_SQL),
    (quality.segment_value_counts, quality.SEGMENT_VALUE_COUNTS_SQL),
    (quality.orphan_order_lines, quality.ORPHAN_ORDER_LINES_SQL),
    (quality.orders_without_lines, quality.ORDERS_WITHOUT_LINES_SQL),
    (quality.repeated_order_lines, quality.REPEATED_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, scale, query, sql):
    root = scale_dir(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


@pytest.mark.parametrize("query,sql", [
    (revenue.full_revenue_pages, revenue.FULL_REVENUE_PAGES_SQL),
], ids=["full_revenue_pages"])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_full_pages_match(spark, scale, query, sql):
    root = scale_dir(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql, allow_empty=True)


def test_open_date_bounds_keep_all_orders(spark):
    """Every late order counts when neither bound of the date range is given."""
    from ledgerline.plans.priority import late_priority_counts_of
    orders = spark.sql("select 1L as o_orderkey, date'1992-01-05' as o_orderdate, '1-URGENT' as o_orderpriority "
                       "union all select 2L, date'1998-01-05', '1-URGENT'")
    lines = spark.sql("select o_orderkey as l_orderkey, date'1998-02-01' as l_commitdate, date'1998-02-02' as l_receiptdate "
                      "from values (1L), (2L) as t(o_orderkey)")
    (row,) = late_priority_counts_of(orders, lines, None, None).collect()
    assert row.order_count == 2


def test_csv_keeps_empty_strings_apart_from_nulls(spark, tmp_path):
    """A quoted empty field reads back as an empty string, an unquoted one as null."""
    from ledgerline.sinks.csv import csv_line, read_csv
    rows = [("", None), (None, 1), ("a;b", 2)]
    table = spark.createDataFrame(rows, "name string, n int")
    table.select(csv_line(table, table.columns)).coalesce(1).write.text(str(tmp_path / "out"))
    got = [tuple(r) for r in read_csv(spark, str(tmp_path / "out"), table.schema, header=False).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)
