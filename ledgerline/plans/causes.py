"""What lies behind the reports: revenue that they leave out, and suppliers that make orders late."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import discounted_price
from ledgerline.operators.relational import late_line_condition
from ledgerline.plans import inputs


def explain_unreported_revenue(spark: SparkSession, root: str, segment: str = "BUILDING") -> DataFrame:
    """Where the revenue of all order lines goes: lines and revenue per reason.

    ``segment`` is in upper case.  Lines are summed per order, and orders per customer, before
    they are joined, so neither a bulk order nor a customer with many orders makes a join uneven.
    """
    lines = inputs.lines(spark, root, ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount"])
    # Dealt by range, an order's lines lie side by side and leave their task as one row; a bulk order takes several tasks.
    lines = lines.repartitionByRange("l_orderkey", "l_linenumber").withColumn("price", discounted_price())
    # Copies of a line are equal: the first one is reported, the others count twice.
    copies = Window.partitionBy("l_orderkey", "l_linenumber").orderBy(F.desc("price"))
    first = F.col("copy") == 1
    per_order = lines.withColumn("copy", F.row_number().over(copies)).groupBy("l_orderkey").agg(
        F.count_if(first).alias("first_lines"), F.sum(F.when(first, F.col("price"))).alias("first_revenue"),
        F.count_if(~first).alias("more_lines"), F.sum(F.when(~first, F.col("price"))).alias("more_revenue"))
    orders = inputs.orders(spark, root, ["o_orderkey", "o_custkey"])
    sums = ["first_lines", "first_revenue", "more_lines", "more_revenue"]
    per_customer = (per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
                    .groupBy("o_custkey", F.col("o_orderkey").isNotNull().alias("known"))
                    .agg(*[F.sum(c).alias(c) for c in sums]))
    buyers = inputs.buyers(spark, root, ["c_custkey", "c_mktsegment"])
    bare = F.regexp_replace("c_mktsegment", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    reason = (F.when(~F.col("known"), "unknown_order").when(F.col("o_custkey").isNull(), "no_customer")
              .when(F.col("c_custkey").isNull(), "unknown_customer").when(F.col("c_mktsegment").isNull(), "no_segment")
              .when(F.col("c_mktsegment") == segment, "reported")
              .when(F.translate(bare, string.ascii_lowercase, string.ascii_uppercase) == segment, "misspelled_segment")
              .otherwise("other_segment"))
    per_reason = (per_customer.join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left")
                  .groupBy(reason.alias("why")).agg(*[F.sum(c).alias(c) for c in sums]))
    parts = F.array(F.struct(F.col("why").alias("reason"), F.col("first_lines").alias("n"), F.col("first_revenue").alias("price")),
                    F.struct(F.when(F.col("why") == "reported", "repeated").otherwise(F.col("why")).alias("reason"),
                             F.col("more_lines").alias("n"), F.col("more_revenue").alias("price")))
    return (per_reason.select(F.inline(parts)).where("n > 0").groupBy("reason")
            .agg(F.sum("n").alias("line_count"), F.sum("price").cast("decimal(38,4)").alias("revenue")))


def suppliers_behind_late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier with late lines: its late orders, and those that only it made late.

    An order counts as made late by one supplier only if others delivered to it in time.
    After the first sum an order has at most one row per supplier.
    """
    lines = inputs.lines(spark, root, ["l_orderkey", "l_suppkey", "l_commitdate", "l_receiptdate"])
    orders = inputs.orders(spark, root, ["o_orderkey"])
    shares = (lines.groupBy("l_orderkey", "l_suppkey").agg(F.max(late_line_condition()).alias("late"))
              .join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi"))
    order = Window.partitionBy("l_orderkey")
    alone = (F.count_if("late").over(order) == 1) & (F.count(F.lit(1)).over(order) > 1)
    return (shares.withColumn("alone", alone).where("late").groupBy(F.col("l_suppkey").alias("supplier_key"))
            .agg(F.count(F.lit(1)).alias("late_orders"), F.count_if("alone").alias("sole_cause")))


# --- reference SQL (DuckDB dialect) for testing the queries above ---------------------------

# The character class lists all Unicode white space.
EXPLAIN_UNREPORTED_REVENUE_SQL = r"""
    WITH placed AS (
        SELECT l_extendedprice * (1 - l_discount) AS price, o_orderkey, o_custkey, c_custkey, c_mktsegment AS segment,
               row_number() OVER (PARTITION BY l_orderkey, l_linenumber) AS copy
        FROM order_lines LEFT JOIN purchase_orders ON l_orderkey = o_orderkey LEFT JOIN buyers ON o_custkey = c_custkey)
    SELECT CASE WHEN o_orderkey IS NULL THEN 'unknown_order' WHEN o_custkey IS NULL THEN 'no_customer'
                WHEN c_custkey IS NULL THEN 'unknown_customer' WHEN segment IS NULL THEN 'no_segment'
                WHEN segment = 'BUILDING' THEN CASE WHEN copy > 1 THEN 'repeated' ELSE 'reported' END
                WHEN translate(regexp_replace(segment, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'BUILDING' THEN 'misspelled_segment'
                ELSE 'other_segment' END AS reason,
           count(*) AS line_count, CAST(sum(price) AS DECIMAL(38, 4)) AS revenue
    FROM placed GROUP BY reason
"""

SUPPLIERS_BEHIND_LATE_ORDERS_SQL = """
    WITH shares AS (
        SELECT l_orderkey, l_suppkey, bool_or(coalesce(l_commitdate < l_receiptdate, false)) AS late
        FROM order_lines WHERE l_orderkey IN (SELECT o_orderkey FROM purchase_orders) GROUP BY ALL)
    SELECT l_suppkey AS supplier_key, count(*) AS late_orders,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shares o WHERE o.l_orderkey = s.l_orderkey AND o.l_suppkey <> s.l_suppkey)
                            AND NOT EXISTS (SELECT 1 FROM shares o WHERE o.l_orderkey = s.l_orderkey
                                            AND o.l_suppkey <> s.l_suppkey AND o.late)) AS sole_cause
    FROM shares s WHERE late GROUP BY l_suppkey
"""
