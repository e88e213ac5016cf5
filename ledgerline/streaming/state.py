"""Stateful building blocks of the request streams and their durable sinks.

Redelivered copies are removed with a *request ledger*: a streaming
aggregation keyed by ``request_id`` that keeps one copy's columns and the
first and last micro-batch time the request was seen.  An aggregation, unlike
streaming deduplication, combines rows map-side before its shuffle, so a
request delivered millions of times costs one row per task, not millions of
rows in one task.  In update mode the ledger emits a request whenever a copy
arrives; it is a first delivery exactly when its first and last batch times
are equal.  Batch times come from ``current_timestamp()``, which a stream
fixes per micro-batch and restores when a batch is replayed.

Copies can arrive long after the original (the stored queue holds copies
delivered days later than rows enqueued after them), so no watermark is set and
no row is ever dropped as late; the state holds one entry per distinct request,
kept in the RocksDB state store the session selects.

Results are written per micro-batch to ``<table>/batch_id=<n>``.  A
micro-batch replayed after a crash rewrites its own folder, so the table never
holds a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sinks import storage

ROW = "_row"
FIRST_SEEN = "_first_seen"
LAST_SEEN = "_last_seen"
DELIVERIES = "deliveries"
ROWS_PER_FILE = 1_000_000


def request_ledger(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Streaming ``(request_id, _row<columns>, deliveries, _first_seen, _last_seen)``.

    Run it in update mode.  ``columns`` come from one copy of the request;
    copies are identical, and taking the largest struct keeps them together.
    """
    seen = stream.withColumn("_seen", F.current_timestamp())
    return seen.groupBy("request_id").agg(
        F.max(F.struct(*columns)).alias(ROW),
        F.count(F.lit(1)).alias(DELIVERIES),
        F.min("_seen").alias(FIRST_SEEN),
        F.max("_seen").alias(LAST_SEEN))


def first_deliveries(ledger_batch: DataFrame) -> DataFrame:
    """Requests of one ledger micro-batch that were not seen in an earlier batch."""
    return (ledger_batch.filter(F.col(FIRST_SEEN) == F.col(LAST_SEEN))
            .select("request_id", f"{ROW}.*"))


def start_ledger(ledger: DataFrame, handle: Callable[[DataFrame, int], None],
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a request ledger in update mode, passing each micro-batch to ``handle``."""
    return (ledger.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def batch_folder(table: str, batch_id: int) -> str:
    return storage.join(table, f"batch_id={batch_id}")


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing that batch's earlier output.

    The number of files follows the number of rows, not that of state partitions.
    """
    held = rows.persist()
    try:
        files = max(1, -(-held.count() // ROWS_PER_FILE))
        held.coalesce(files).write.mode("overwrite").parquet(batch_folder(table, batch_id))
    finally:
        held.unpersist()


def summed_by_key(spark: SparkSession, table: str, keys: list[str], value: str,
                  schema: str) -> DataFrame:
    """Totals of a table of per-batch increments: ``value`` summed over batches per key."""
    if not storage.exists(table):
        return spark.createDataFrame([], schema)
    return (spark.read.parquet(table).groupBy(*keys)
            .agg(F.sum(value).cast("bigint").alias(value)))


def batch_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of an append-per-batch table, without the batch column."""
    if not storage.exists(table):
        return spark.createDataFrame([], schema)
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.parquet(table).select(*names)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
