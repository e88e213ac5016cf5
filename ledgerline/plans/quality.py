"""Data-quality queries over the report inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import profiling
from ledgerline.plans import inputs
from ledgerline.sources.tables import check_input_schemas as _check_input_schemas
from ledgerline.sources.tables import read_table


def check_input_schemas(spark: SparkSession, root: str) -> DataFrame:
    """One row per column the reports read, with its found type and whether it passes."""
    return _check_input_schemas(spark, root)


def scan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """All stored order lines, all sixteen columns, read by the declared schema."""
    return read_table(spark, root, "order_lines")


def segment_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Buyers per raw market segment value."""
    return profiling.segment_value_counts(inputs.buyers(spark, root, ["c_mktsegment"]))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines whose order does not exist."""
    lines = inputs.lines(spark, root, ["l_orderkey", "l_linenumber", "l_extendedprice"])
    return profiling.orphan_order_lines(inputs.orders(spark, root, ["o_orderkey"]), lines)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no line at all."""
    orders = inputs.orders(spark, root, ["o_orderkey", "o_custkey", "o_orderdate"])
    return profiling.orders_without_lines(orders, inputs.lines(spark, root, ["l_orderkey"]))


def repeated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line identities stored more than once and the revenue their copies add."""
    lines = inputs.lines(spark, root, ["l_orderkey", "l_linenumber", "l_extendedprice",
                                       "l_discount"])
    return profiling.repeated_order_lines(lines)


# --- reference SQL (DuckDB dialect) for testing the queries above ----------------------

CHECK_INPUT_SCHEMAS_SQL = """
    WITH req(table_name, column_name, required_type) AS (VALUES
        ('buyers', 'c_custkey', 'bigint'), ('buyers', 'c_mktsegment', 'string'),
        ('purchase_orders', 'o_orderkey', 'bigint'), ('purchase_orders', 'o_custkey', 'bigint'),
        ('purchase_orders', 'o_orderdate', 'date'),
        ('purchase_orders', 'o_orderpriority', 'string'),
        ('purchase_orders', 'o_shippriority', 'int'),
        ('order_lines', 'l_orderkey', 'bigint'),
        ('order_lines', 'l_extendedprice', 'decimal(15,2)'),
        ('order_lines', 'l_discount', 'decimal(15,2)'),
        ('order_lines', 'l_commitdate', 'date'), ('order_lines', 'l_receiptdate', 'date')),
    found AS (
        SELECT table_name, column_name,
               CASE lower(data_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string'
                    ELSE lower(replace(data_type, ' ', '')) END AS found_type
        FROM information_schema.columns)
    SELECT r.table_name, r.column_name, r.required_type, f.found_type,
           coalesce(f.found_type = r.required_type, false) AS ok
    FROM req r LEFT JOIN found f USING (table_name, column_name)
"""

SCAN_ORDER_LINES_SQL = "SELECT * FROM order_lines"

SEGMENT_VALUE_COUNTS_SQL = """
    SELECT c_mktsegment, count(*) AS customers FROM buyers GROUP BY c_mktsegment
"""

ORPHAN_ORDER_LINES_SQL = """
    SELECT l_orderkey, l_linenumber, l_extendedprice FROM order_lines l
    WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.o_orderkey = l.l_orderkey)
"""

ORDERS_WITHOUT_LINES_SQL = """
    SELECT o_orderkey, o_custkey, o_orderdate FROM purchase_orders o
    WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.l_orderkey = o.o_orderkey)
"""

REPEATED_ORDER_LINES_SQL = """
    WITH x AS (
        SELECT l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) AS net,
               row_number() OVER (PARTITION BY l_orderkey, l_linenumber) AS rn,
               count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies
        FROM order_lines)
    SELECT l_orderkey, l_linenumber, max(copies) AS copies,
           CAST(sum(CASE WHEN rn > 1 THEN net END) AS DECIMAL(38,4)) AS extra_revenue
    FROM x WHERE copies > 1 GROUP BY l_orderkey, l_linenumber
"""
