"""One stored row per order with all that the reports need.

Orders and lines are first stored in buckets by order key.  Joining and summing them by
order then moves no row of either, however often it is done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import discounted_price
from ledgerline.plans import inputs, reports
from ledgerline.session import output_root, scratch_dir


def store_bucketed(rows: DataFrame, key: str, path: str, buckets: int) -> DataFrame:
    """``rows`` as a table in ``buckets`` by ``key``, one sorted file per bucket."""
    name = f"bucketed_{uuid.uuid4().hex}"
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(name))
    return rows.sparkSession.table(name)


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with its line count, late lines and revenue."""
    per_order = lines.groupBy("l_orderkey").agg(
        F.count("*").alias("line_count"), F.count_if(F.col("l_commitdate") < F.col("l_receiptdate")).alias("late_lines"),
        F.sum(discounted_price()).cast("decimal(38,4)").alias("revenue"))
    # A merge join reads both sides bucket by bucket; a broadcast would send one side everywhere.
    return orders.join(per_order.hint("merge"), orders["o_orderkey"] == per_order["l_orderkey"], "left")


def order_facts(buyers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order: date, priority, its customer's segment, and its lines' figures."""
    totals = order_totals(orders, lines)
    return totals.join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left").select(
        F.col("o_orderkey").alias("order_id"), F.col("o_orderdate").alias("order_date"),
        F.col("o_orderpriority").alias("order_priority"), F.col("c_mktsegment").alias("market_segment"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"), F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
        "revenue")


def build_order_facts(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Store the facts of every order, and make all catalog reports from them alone.

    ``buckets`` defaults to ``spark.sql.shuffle.partitions``, which is sized to the data.
    """
    scratch = scratch_dir(spark, "order-facts")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = store_bucketed(inputs.orders(spark, root), "o_orderkey", f"{scratch}/orders", buckets)
    lines = store_bucketed(inputs.lines(spark, root), "l_orderkey", f"{scratch}/lines", buckets)
    order_facts(inputs.buyers(spark, root), orders, lines).write.parquet(f"{scratch}/facts")
    facts = spark.read.parquet(f"{scratch}/facts")
    reports.run_reports(spark, root, output_root(spark), facts=facts)
    return facts


# --- reference SQL (DuckDB dialect) for testing the query above ---------------------------

BUILD_ORDER_FACTS_SQL = """
    SELECT o_orderkey AS order_id, o_orderdate AS order_date, o_orderpriority AS order_priority,
           c_mktsegment AS market_segment, count(l_orderkey) AS line_count,
           count(*) FILTER (l_commitdate < l_receiptdate) AS late_lines,
           CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38, 4)) AS revenue
    FROM purchase_orders LEFT JOIN buyers ON c_custkey = o_custkey LEFT JOIN order_lines ON l_orderkey = o_orderkey
    GROUP BY ALL
"""
