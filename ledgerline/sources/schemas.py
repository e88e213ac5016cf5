"""Declared schemas of the report service's tables.

Money is ``decimal(15,2)``, dates are ``date`` and times are UTC ``timestamp``.
Reads use these schemas instead of inferring them, so a changed file is caught
at the boundary rather than deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

BUYERS = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_address", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_phone", T.StringType()),
    T.StructField("c_acctbal", MONEY),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("c_comment", T.StringType()),
])

PURCHASE_ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", MONEY),
    T.StructField("o_orderdate", T.DateType()),
    T.StructField("o_orderpriority", T.StringType()),
    T.StructField("o_clerk", T.StringType()),
    T.StructField("o_shippriority", T.IntegerType()),
    T.StructField("o_comment", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", MONEY),
    T.StructField("l_extendedprice", MONEY),
    T.StructField("l_discount", MONEY),
    T.StructField("l_tax", MONEY),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.DateType()),
    T.StructField("l_commitdate", T.DateType()),
    T.StructField("l_receiptdate", T.DateType()),
    T.StructField("l_shipinstruct", T.StringType()),
    T.StructField("l_shipmode", T.StringType()),
    T.StructField("l_comment", T.StringType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
])

REPORT_CATALOG = T.StructType([
    T.StructField("report_type", T.StringType()),
    T.StructField("report_name", T.StringType()),
    T.StructField("market_segment", T.StringType()),
    T.StructField("order_date_from", T.DateType()),
    T.StructField("order_date_before", T.DateType()),
    T.StructField("output_key", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])

REQUEST_DELIVERIES = T.StructType([
    T.StructField("delivery_no", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

REPORT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()),
])

TABLES: dict[str, T.StructType] = {
    "buyers": BUYERS,
    "purchase_orders": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "report_requests": REPORT_REQUESTS,
    "report_catalog": REPORT_CATALOG,
    "request_deliveries": REQUEST_DELIVERIES,
    "report_runs": REPORT_RUNS,
}

# Columns the four reports read, with the type each must have, in the order
# they are checked before a report starts.
REPORT_INPUT_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("buyers", "c_custkey", T.LongType()),
    ("buyers", "c_mktsegment", T.StringType()),
    ("purchase_orders", "o_orderkey", T.LongType()),
    ("purchase_orders", "o_custkey", T.LongType()),
    ("purchase_orders", "o_orderdate", T.DateType()),
    ("purchase_orders", "o_orderpriority", T.StringType()),
    ("purchase_orders", "o_shippriority", T.IntegerType()),
    ("order_lines", "l_orderkey", T.LongType()),
    ("order_lines", "l_extendedprice", MONEY),
    ("order_lines", "l_discount", MONEY),
    ("order_lines", "l_commitdate", T.DateType()),
    ("order_lines", "l_receiptdate", T.DateType()),
]
