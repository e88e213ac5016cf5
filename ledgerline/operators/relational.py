"""Filters, joins and aggregations of the reports.

Plain ``DataFrame -> DataFrame`` functions.  Two choices matter at scale:

* Lines are summed per order *before* they meet the orders.  One bulk order
  can hold a tenth of all lines; the partial (map-side) aggregate folds it into
  one row per task before the shuffle, and the join then sees one row per key
  on both sides.  Orders are unique by key, so this equals grouping the joined
  rows by order, date and ship priority.
* Late lines are reduced to distinct order keys the same way before the
  semi-join, so a hot order costs one row per map task, not one per line.

No join carries a broadcast hint: every table grows with the data.  Adaptive
execution picks broadcast joins for small runtime sides and splits skewed
partitions (one customer places a few percent of all orders) on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import discounted_price


def as_date(value: dt.date | str) -> dt.date:
    """A date parameter given as ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def filter_segment(buyers: DataFrame, segment: str = "BUILDING") -> DataFrame:
    """Buyers whose ``c_mktsegment`` equals ``segment`` exactly.

    Case, outer spaces and look-alike letters all differ; null never matches.
    """
    return buyers.filter(F.col("c_mktsegment") == F.lit(segment))


def filter_orders_before(orders: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Orders dated strictly before ``cutoff``; null dates drop out."""
    return orders.filter(F.col("o_orderdate") < _date_lit(cutoff))


def filter_orders_in_range(orders: DataFrame, start: dt.date | str,
                           end: dt.date | str) -> DataFrame:
    """Orders with ``start <= o_orderdate < end``; null dates drop out."""
    return orders.filter((F.col("o_orderdate") >= _date_lit(start))
                         & (F.col("o_orderdate") < _date_lit(end)))


def filter_order_dates(orders: DataFrame, start: dt.date | str | None = None,
                       before: dt.date | str | None = None) -> DataFrame:
    """Optional lower (inclusive) and upper (exclusive) order-date bounds."""
    if start is not None:
        orders = orders.filter(F.col("o_orderdate") >= _date_lit(start))
    if before is not None:
        orders = orders.filter(F.col("o_orderdate") < _date_lit(before))
    return orders


def late_line_condition() -> Column:
    """A line is late when received after its commit date.

    Equal dates are not late, and a null in either date is not late.
    """
    return F.coalesce(F.col("l_commitdate") < F.col("l_receiptdate"), F.lit(False))


def filter_late_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``l_commitdate < l_receiptdate``."""
    return lines.filter(late_line_condition())


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of the given customers (inner join on the customer key)."""
    keys = customers.select(F.col("c_custkey"))
    return orders.join(keys, orders["o_custkey"] == keys["c_custkey"], "left_semi")


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of the given orders, with the order's columns."""
    return orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "inner")


def late_order_keys(lines: DataFrame) -> DataFrame:
    """Distinct keys of orders with at least one late line."""
    return filter_late_lines(lines.select("l_orderkey", "l_commitdate", "l_receiptdate")) \
        .select("l_orderkey").distinct()


def semi_join_late_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders having a late line, each once (``EXISTS``)."""
    late = late_order_keys(lines)
    return orders.join(late, orders["o_orderkey"] == late["l_orderkey"], "left_semi")


def line_revenue_per_order(lines: DataFrame) -> DataFrame:
    """``(l_orderkey, revenue)``: discounted price summed over each order's lines.

    Repeated lines count each time; a null discount adds nothing; revenue is
    null when every line of the order has a null discount.
    """
    return (lines.groupBy("l_orderkey")
            .agg(F.sum(discounted_price()).alias("revenue")))


def agg_order_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(order_id, order_date, revenue)`` for orders that have lines."""
    per_order = line_revenue_per_order(lines.select("l_orderkey", "l_extendedprice", "l_discount"))
    joined = orders.join(per_order, orders["o_orderkey"] == per_order["l_orderkey"], "inner")
    return joined.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_orderdate").alias("order_date"),
        F.col("revenue"),
    )


def agg_priority_count(orders: DataFrame, name: str = "order_count") -> DataFrame:
    """Orders per exact ``o_orderpriority`` value; null is one group."""
    return orders.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias(name))


def revenue_sort_keys(revenue: str = "revenue", date: str = "order_date",
                      key: str = "order_id") -> list[Column]:
    """Report order: revenue descending, then date, then key; nulls last."""
    return [F.desc_nulls_last(revenue), F.asc_nulls_last(date), F.asc_nulls_last(key)]


def priority_sort_keys() -> list[Column]:
    """Priority ascending in code-point order, null last."""
    return [F.asc_nulls_last("o_orderpriority")]
