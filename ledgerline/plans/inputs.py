"""Loading the report inputs with only the columns a plan reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import read_table

BUYER_COLUMNS = ["c_custkey", "c_mktsegment"]
ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority", "o_shippriority"]
LINE_COLUMNS = ["l_orderkey", "l_extendedprice", "l_discount", "l_commitdate", "l_receiptdate"]


def buyers(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "buyers", columns or BUYER_COLUMNS)


def orders(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "purchase_orders", columns or ORDER_COLUMNS)


def lines(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "order_lines", columns or LINE_COLUMNS)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_catalog")


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_requests")
