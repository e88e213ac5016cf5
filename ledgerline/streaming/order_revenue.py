"""A stored table of revenue per order that follows the stream of order lines.

Spark's state store keeps the sums, so old lines are never read again.  Each micro-batch
writes the orders that it changed, with their new sums, to a folder of its own; the
newest row of an order counts.  A batch replayed after a crash starts from the state
before it and writes its folder anew, so it adds nothing twice.  Readers take a batch
only when its folder is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import discounted_price
from ledgerline.sinks import storage
from ledgerline.streaming import state

SCHEMA = "order_id bigint, line_count bigint, revenue decimal(38,4)"


def maintain(lines: DataFrame, table: str, checkpoint: str,
             trigger: dict | None = None) -> StreamingQuery:
    """Start adding the streamed ``lines`` to ``table``; sums and progress go to ``checkpoint``."""
    sums = lines.groupBy(F.col("l_orderkey").alias("order_id")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(discounted_price()).cast("decimal(38,4)").alias("revenue"))
    return (sums.writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch_id: state.write_batch(changed, table, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current(spark: SparkSession, table: str) -> DataFrame:
    """``(order_id, line_count, revenue)`` of every order with a line so far.

    Repeated lines count each time.  A null discount adds nothing to the
    revenue, which is null if the order has no other lines.
    """
    folders = [f for f in storage.list_folders(table) if storage.exists(storage.join(f, "_SUCCESS"))]
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    rows = spark.read.schema(f"{SCHEMA}, batch_id bigint").option("basePath", table).parquet(*folders)
    newest = F.max_by(F.struct("line_count", "revenue"), "batch_id").alias("newest")
    return rows.groupBy("order_id").agg(newest).select("order_id", "newest.*")
