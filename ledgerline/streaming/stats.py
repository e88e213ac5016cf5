"""Running statistics over the request stream.

* outcome counts: deliveries (every stored row, copies included) and distinct
  requests per routing outcome.
* hourly windows: distinct requests per whole UTC hour of ``enqueued_at`` and
  outcome.  A row counts in its own hour however late it is delivered.

Both follow the request ledger, so the queue is read and decoded once and every
figure stands at the same micro-batch.  Each batch adds its newly seen requests
as sums per outcome or window.  Copies are kept apart: a request that was
delivered more than once adds a row with its deliveries so far, of which the
latest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sinks import storage
from ledgerline.streaming import state

OUTCOME_COUNT_SCHEMA = "outcome string, deliveries bigint, requests bigint"
WINDOW_COUNT_SCHEMA = "window_start timestamp, outcome string, requests bigint"
WINDOW = "1 hour"


def window_start() -> Column:
    """Start of the whole UTC hour holding ``enqueued_at``."""
    return F.window("enqueued_at", WINDOW).start.alias("window_start")


def start_outcome_counts(classified: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Deliveries and distinct requests per outcome, for ``current_outcome_counts``."""
    ledger = state.request_ledger(classified, ["outcome"])

    def handle(ledger_batch: DataFrame, batch_id: int) -> None:
        repeated = F.col(state.DELIVERIES) > 1
        first = F.col(state.FIRST_SEEN) == F.col(state.LAST_SEEN)
        counts = (ledger_batch
                  .groupBy(f"{state.ROW}.outcome", F.when(repeated, F.col("request_id")).alias("request_id"))
                  .agg(F.count_if(first).alias("requests"),
                       F.max(F.when(repeated, F.col(state.DELIVERIES))).alias(state.DELIVERIES)))
        state.write_batch(counts, table, batch_id)

    return state.start_ledger(ledger, handle, checkpoint, trigger)


def start_request_counts(classified: DataFrame, keys: list[Column | str], table: str,
                         checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Distinct requests per ``keys``, written as one increment table per micro-batch."""
    ledger = state.request_ledger(classified, ["outcome", "enqueued_at"])

    def handle(ledger_batch: DataFrame, batch_id: int) -> None:
        firsts = state.first_deliveries(ledger_batch)
        increments = firsts.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
        state.write_batch(increments, table, batch_id)

    return state.start_ledger(ledger, handle, checkpoint, trigger)


def current_outcome_counts(spark: SparkSession, table: str) -> DataFrame:
    """``outcome``, ``deliveries`` and ``requests`` as of the last complete micro-batch."""
    if not storage.exists(table):
        return spark.createDataFrame([], OUTCOME_COUNT_SCHEMA)
    # Deliveries only grow, so the largest figure of a request is its latest.
    requests = (spark.read.parquet(table).groupBy("outcome", "request_id")
                .agg(F.sum("requests").alias("requests"),
                     F.coalesce(F.max(state.DELIVERIES) - 1, F.lit(0)).alias("copies")))
    return (requests.groupBy("outcome")
            .agg(F.sum(F.col("requests") + F.col("copies")).alias("deliveries"),
                 F.sum("requests").alias("requests")))


def current_window_counts(spark: SparkSession, table: str) -> DataFrame:
    return state.summed_by_key(spark, table, ["window_start", "outcome"], "requests",
                               WINDOW_COUNT_SCHEMA)
