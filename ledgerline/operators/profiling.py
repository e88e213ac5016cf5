"""Data-quality profiles of the report inputs.

They show what the exact-match reports leave out or count more than once:
off-spelled segments, orphan lines, orders without lines, repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import discounted_price


def segment_value_counts(buyers: DataFrame) -> DataFrame:
    """Buyers per raw ``c_mktsegment`` value, null as its own group."""
    return buyers.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("customers"))


def orphan_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order key names no order (``NOT EXISTS``).

    A null line key matches no order, so it is an orphan as well.
    """
    keys = orders.select("o_orderkey")
    return lines.join(keys, lines["l_orderkey"] == keys["o_orderkey"], "left_anti")


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose key appears on no line.

    Line keys are reduced to distinct values first, which folds the bulk
    order's lines map-side.
    """
    keys = lines.select("l_orderkey").distinct()
    return orders.join(keys, orders["o_orderkey"] == keys["l_orderkey"], "left_anti")


def repeated_order_lines(lines: DataFrame) -> DataFrame:
    """Line identities stored more than once, with the revenue of the extra copies.

    Copies of one line are identical, so the extra revenue is the per-copy
    price times ``copies - 1``; that is what a sum over all copies but one gives.
    """
    net = discounted_price()
    grouped = (lines.groupBy("l_orderkey", "l_linenumber")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.sum(net).alias("_all"),
                    F.max(net).alias("_one")))
    extra = (F.col("_all") - F.col("_one")).cast("decimal(38,4)")
    return (grouped.filter(F.col("copies") > 1)
            .select("l_orderkey", "l_linenumber", "copies", extra.alias("extra_revenue")))
