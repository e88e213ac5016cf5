"""Late orders per priority: orders with a line received after its commit date.

An order counts once however many of its lines are late.  The customer plays
no part.  Priorities are grouped exactly as stored; null is one group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.relational import (
    agg_priority_count,
    filter_late_lines,
    filter_order_dates,
    filter_orders_in_range,
    late_order_keys,
    semi_join_late_orders,
)
from ledgerline.plans import inputs

QUARTER_START = dt.date(1993, 7, 1)
QUARTER_END = dt.date(1993, 10, 1)

PRIORITY_ORDER_COLUMNS = ["o_orderkey", "o_orderdate", "o_orderpriority"]
LATE_LINE_COLUMNS = ["l_orderkey", "l_commitdate", "l_receiptdate"]


def late_priority_counts_of(orders: DataFrame, lines: DataFrame, start: dt.date | str | None,
                            end: dt.date | str | None) -> DataFrame:
    """``(o_orderpriority, order_count)`` for orders in ``[start, end)`` with a late line.

    A bound that is None is open.
    """
    kept = filter_order_dates(orders.select(*PRIORITY_ORDER_COLUMNS), start, end)
    return agg_priority_count(semi_join_late_orders(kept, lines))


def late_priority_counts(spark: SparkSession, root: str, start: dt.date | str | None = QUARTER_START,
                         end: dt.date | str | None = QUARTER_END) -> DataFrame:
    """Late orders per priority for one date range."""
    return late_priority_counts_of(inputs.orders(spark, root, PRIORITY_ORDER_COLUMNS),
                                   inputs.lines(spark, root, LATE_LINE_COLUMNS), start, end)


# --- queries over the tables under ``root`` -------------------------------------------


def orders_in_range(spark: SparkSession, root: str, start: dt.date | str = QUARTER_START,
                    end: dt.date | str = QUARTER_END) -> DataFrame:
    """Orders with ``start <= o_orderdate < end``, as stored."""
    return filter_orders_in_range(inputs.orders(spark, root, PRIORITY_ORDER_COLUMNS), start, end)


def late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines received after their commit date."""
    lines = inputs.lines(spark, root, ["l_orderkey", "l_linenumber", "l_commitdate",
                                       "l_receiptdate"])
    return filter_late_lines(lines)


def orders_with_late_line(spark: SparkSession, root: str) -> DataFrame:
    """Orders with at least one late line, each once, over all dates."""
    return semi_join_late_orders(inputs.orders(spark, root, PRIORITY_ORDER_COLUMNS),
                                 inputs.lines(spark, root, LATE_LINE_COLUMNS))


def priority_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per stored priority value over all dates."""
    return agg_priority_count(inputs.orders(spark, root, ["o_orderpriority"]))


def late_priority_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Late-order counts per priority for every calendar quarter at once."""
    late = orders_with_late_line(spark, root).filter(F.col("o_orderdate").isNotNull())
    return (late.groupBy(F.trunc("o_orderdate", "quarter").alias("quarter_start"),
                         "o_orderpriority")
            .agg(F.count(F.lit(1)).alias("order_count")))


def late_order_share_by_priority(spark: SparkSession, root: str,
                                 start: dt.date | str = QUARTER_START,
                                 end: dt.date | str = QUARTER_END) -> DataFrame:
    """Orders per priority in one range, how many have a late line, and the share."""
    kept = orders_in_range(spark, root, start, end)
    late = late_order_keys(inputs.lines(spark, root, LATE_LINE_COLUMNS)) \
        .withColumn("_late", F.lit(1))
    flagged = kept.join(late, kept["o_orderkey"] == late["l_orderkey"], "left")
    return (flagged.groupBy("o_orderpriority")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("_late").alias("late_orders"))
            .withColumn("late_share", (F.col("late_orders") / F.col("orders")).cast("double")))


def late_orders_per_priority_approx(spark: SparkSession, root: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Approximate distinct late orders per priority (HyperLogLog++, relative error ``rsd``)."""
    late = orders_with_late_line(spark, root)
    return late.groupBy("o_orderpriority").agg(
        F.approx_count_distinct("o_orderkey", rsd).cast("bigint").alias("approx_order_count"))


# --- reference SQL (DuckDB dialect) for testing the queries above ----------------------

_HAS_LATE_LINE = """EXISTS (SELECT 1 FROM order_lines l
                   WHERE l.l_orderkey = o.o_orderkey AND l.l_commitdate < l.l_receiptdate)"""

LATE_PRIORITY_COUNTS_SQL = f"""
    SELECT o_orderpriority, count(*) AS order_count
    FROM purchase_orders o
    WHERE o_orderdate >= DATE '1993-07-01' AND o_orderdate < DATE '1993-10-01'
      AND {_HAS_LATE_LINE}
    GROUP BY o_orderpriority
"""

ORDERS_IN_RANGE_SQL = """
    SELECT o_orderkey, o_orderdate, o_orderpriority FROM purchase_orders
    WHERE o_orderdate >= DATE '1993-07-01' AND o_orderdate < DATE '1993-10-01'
"""

LATE_ORDER_LINES_SQL = """
    SELECT l_orderkey, l_linenumber, l_commitdate, l_receiptdate FROM order_lines
    WHERE l_commitdate < l_receiptdate
"""

ORDERS_WITH_LATE_LINE_SQL = f"""
    SELECT o_orderkey, o_orderdate, o_orderpriority FROM purchase_orders o
    WHERE {_HAS_LATE_LINE}
"""

PRIORITY_ORDER_COUNTS_SQL = """
    SELECT o_orderpriority, count(*) AS order_count FROM purchase_orders GROUP BY o_orderpriority
"""

LATE_PRIORITY_BY_QUARTER_SQL = f"""
    SELECT CAST(date_trunc('quarter', o_orderdate) AS DATE) AS quarter_start, o_orderpriority,
           count(*) AS order_count
    FROM purchase_orders o
    WHERE o_orderdate IS NOT NULL AND {_HAS_LATE_LINE}
    GROUP BY 1, 2
"""

LATE_ORDER_SHARE_BY_PRIORITY_SQL = f"""
    SELECT o_orderpriority, count(*) AS orders,
           CAST(sum(CASE WHEN {_HAS_LATE_LINE} THEN 1 ELSE 0 END) AS BIGINT) AS late_orders,
           CAST(sum(CASE WHEN {_HAS_LATE_LINE} THEN 1 ELSE 0 END) AS DOUBLE) / count(*)
               AS late_share
    FROM purchase_orders o
    WHERE o_orderdate >= DATE '1993-07-01' AND o_orderdate < DATE '1993-10-01'
    GROUP BY o_orderpriority
"""

PRIORITY_REPORT_LINES_SQL = f"""
    SELECT 1 AS line_no, 'order-priority --- order-count' AS text
    UNION ALL
    SELECT CAST(1 + row_number() OVER (ORDER BY o_orderpriority ASC NULLS LAST) AS INTEGER),
           coalesce(o_orderpriority, '') || ' --- ' || CAST(order_count AS VARCHAR)
    FROM ({LATE_PRIORITY_COUNTS_SQL})
"""
