"""Questions over long periods, answered from one small stored summary per month or quarter.

Summaries are sketches of bounded size.  They merge, so any run of periods is answered
from them alone, and a new period needs no reading of older orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.relational import semi_join_late_orders
from ledgerline.plans import inputs, revenue
from ledgerline.session import scratch_dir

# A larger value makes ranks closer and summaries larger; 1000 keeps ranks within half a percent.
RANK_DETAIL = 1000
STEPS = 200
# Two to this power is the number of customers up to which a quarter's summary is exact.
CUSTOMER_DETAIL = 14


def store_periods(rows: DataFrame, table: str, period: str) -> None:
    """Write one summary per period; a period that is written again replaces its earlier summary."""
    (rows.coalesce(1).write.mode("overwrite").partitionBy(period)
     .option("partitionOverwriteMode", "dynamic").parquet(table))


def summarize_revenue(per_order: DataFrame) -> DataFrame:
    """``(month, orders, revenues)`` of the orders that have a date and a revenue."""
    return (per_order.where("order_date is not null and revenue is not null")
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count("*").alias("orders"),
                 F.kll_sketch_agg_double(F.col("revenue").cast("double"), RANK_DETAIL).alias("revenues")))


def last_year(months: DataFrame) -> DataFrame:
    """For each summarized month, one summary of it and the eleven months before."""
    reached = months.select(F.explode(F.sequence(F.lit(0), F.lit(11))).alias("later"), "*").selectExpr(
        "cast(add_months(month, later) as date) as month", "orders", "revenues")
    return (reached.join(months.select("month"), "month", "left_semi").groupBy("month")
            .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("revenues").alias("revenues")))


def rank_in_last_year(per_order: DataFrame, months: DataFrame) -> DataFrame:
    """Each order's place by revenue, from 1 for the greatest, in the twelve months up to its own."""
    # Revenues that cut a year's orders into STEPS equal parts, each taken from the middle of its part.
    middles = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    years = last_year(months).select("month", "orders", F.kll_sketch_get_quantile_double("revenues", middles).alias("cuts"))
    ranked = per_order.where("order_date is not null and revenue is not null").join(
        years, F.trunc("order_date", "month") == F.col("month"))
    above = F.size(F.filter("cuts", lambda cut: cut > F.col("revenue").cast("double")))
    return ranked.select("order_id", F.col("revenue").cast("decimal(38,4)").alias("revenue"), "orders",
                         F.least("orders", F.round(above * F.col("orders") / STEPS).cast("long") + 1).alias("approx_rank"))


def summarize_late_customers(late_orders: DataFrame) -> DataFrame:
    """``(quarter, customers)``: a sketch of the customers with a late order in each quarter."""
    return (late_orders.where("o_orderdate is not null and o_custkey is not null")
            .groupBy(F.trunc("o_orderdate", "quarter").alias("quarter"))
            .agg(F.theta_sketch_agg("o_custkey", CUSTOMER_DETAIL).alias("customers")))


def compare_quarters(quarters: DataFrame) -> DataFrame:
    """For every two quarters, how many customers are late in both, and in the earlier one only."""
    earlier = quarters.selectExpr("quarter as earlier_quarter", "customers as earlier")
    later = quarters.selectExpr("quarter as later_quarter", "customers as later")
    # One row per quarter on each side.
    return earlier.join(later, F.col("earlier_quarter") < F.col("later_quarter")).select(
        "earlier_quarter", "later_quarter",
        F.theta_sketch_estimate(F.theta_intersection("earlier", "later")).alias("in_both"),
        F.theta_sketch_estimate(F.theta_difference("earlier", "later")).alias("earlier_only"))


# --- queries over the tables under ``root`` -------------------------------------------


def rank_orders_in_last_year(spark: SparkSession, root: str) -> DataFrame:
    """Where each order's revenue ranks among those of the twelve months up to its own."""
    per_order = revenue.order_revenue(spark, root)
    table = scratch_dir(spark, "revenue-months")
    store_periods(summarize_revenue(per_order), table, "month")
    return rank_in_last_year(per_order, spark.read.schema("orders long, revenues binary, month date").parquet(table))


def repeat_late_customers(spark: SparkSession, root: str) -> DataFrame:
    """Whether lateness keeps hitting the same customers, for every two quarters."""
    orders = inputs.orders(spark, root, ["o_orderkey", "o_orderdate", "o_custkey"])
    table = scratch_dir(spark, "late-customers")
    store_periods(summarize_late_customers(semi_join_late_orders(orders, inputs.lines(spark, root))), table, "quarter")
    return compare_quarters(spark.read.schema("customers binary, quarter date").parquet(table))
