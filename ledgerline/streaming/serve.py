"""The report server: a stream of requests in, published reports and outcomes out.

Each request body is decoded strictly and routed by exact match of its type
against the report catalog (``routing``).  Redelivered copies are removed by
the request ledger (``state``), whose state lives in the checkpoint, so a copy
in a later micro-batch or after a restart yields nothing.

Per micro-batch the server runs every requested report type once against the
current tables, however many requests in the batch name it (``data_id`` does
not change a report), and publishes it at the catalog's output key.  A report
that raises marks its requests ``failed`` and the stream goes on; bodies that
do not decode and unknown types are recorded as ``malformed`` and
``invalid_type``, never dropped.  The outcomes of batch ``n`` are written to
``<outcomes>/batch_id=<n>`` with the time they were handled: a batch replayed after a crash replaces its own
outcomes, and the checkpoint makes a restart start after the last committed
batch.  Requests that don't route can be kept with their bodies in a table of
their own, written the same way.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import inputs, reports
from ledgerline.sinks import pdf
from ledgerline.streaming import routing, source, state

LOG = logging.getLogger(__name__)

OUTCOME_SCHEMA = "request_id bigint, report_type string, status string"
HISTORY_SCHEMA = f"{OUTCOME_SCHEMA}, batch_id bigint, handled_at timestamp"
REJECT_SCHEMA = "request_id bigint, body string, reason string"
DONE = "done"
FAILED = "failed"
AVAILABLE_NOW = {"availableNow": True}


def classify(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode and route a request stream against the catalog."""
    return routing.route(routing.decode(stream), catalog)


def outcomes_of(batch: DataFrame, statuses: dict[str, str]) -> DataFrame:
    """``(request_id, report_type, status)`` for the routed and rejected rows of a batch."""
    spark = batch.sparkSession
    status_rows = spark.createDataFrame(sorted(statuses.items()),
                                        "report_type string, status string")
    # At most one row per report type run in this batch, built on the driver.
    joined = batch.join(F.broadcast(status_rows), "report_type", "left")
    status = (F.when(F.col("malformed"), F.lit(routing.MALFORMED))
              .when(F.col("report_type").isNull(), F.lit(routing.INVALID_TYPE))
              .otherwise(F.coalesce(F.col("status"), F.lit(FAILED))))
    return joined.select(
        "request_id",
        F.when(~F.col("malformed"), F.col("type")).alias("report_type"),
        status.alias("status"),
        F.current_timestamp().alias("handled_at"))


def run_requested(spark: SparkSession, kinds: list[str], tables_root: str, out_root: str,
                  layout: pdf.Layout = pdf.DEFAULT_LAYOUT) -> dict[str, str]:
    """Run each report type once; ``done`` or ``failed`` per type.

    The types run one at a time so that one failure cannot fail the others,
    but they share one per-order revenue result.
    """
    statuses = {}
    shared: dict[str, DataFrame] = {}
    for kind in kinds:
        try:
            reports.run_reports(spark, tables_root, out_root, report_types=[kind], layout=layout,
                                shared=shared)
            statuses[kind] = DONE
        except Exception:
            # One failing report must not stop the stream or the other reports.
            LOG.exception("report %s failed", kind)
            statuses[kind] = FAILED
    return statuses


def batch_handler(tables_root: str, out_root: str, outcome_table: str,
                  layout: pdf.Layout = pdf.DEFAULT_LAYOUT, reject_table: str | None = None):
    """``foreachBatch`` function that serves one micro-batch of distinct requests."""

    def handle(ledger_batch: DataFrame, batch_id: int) -> None:
        batch = state.first_deliveries(ledger_batch).persist()
        try:
            # One row per requested report type: bounded by the catalog size.
            kinds = sorted(r[0] for r in batch.filter(F.col("report_type").isNotNull())
                           .select("report_type").distinct().collect())
            if reject_table:
                state.write_batch(routing.rejected(batch), reject_table, batch_id)
            statuses = run_requested(batch.sparkSession, kinds, tables_root, out_root, layout)
            state.write_batch(outcomes_of(batch, statuses), outcome_table, batch_id)
        finally:
            batch.unpersist()

    return handle


def serve_requests(stream: DataFrame, catalog: DataFrame, tables_root: str, out_root: str,
                   outcome_table: str, checkpoint: str, trigger: dict | None = None,
                   layout: pdf.Layout = pdf.DEFAULT_LAYOUT,
                   reject_table: str | None = None) -> StreamingQuery:
    """Start serving ``stream``; outcomes go to ``outcome_table``, progress to ``checkpoint``.

    With a ``reject_table``, requests that don't route are stored there with
    their bodies and the reason.
    """
    classified, columns = classify(stream, catalog), ["type", "malformed", "report_type"]
    if reject_table:
        # Only bodies of rejected requests take room in the stream's state.
        classified = classified.withColumn("body", F.when(F.col("report_type").isNull(),
                                                          F.col("body")))
        columns += ["body", "outcome"]
    handle = batch_handler(tables_root, out_root, outcome_table, layout, reject_table)
    return state.start_ledger(state.request_ledger(classified, columns), handle, checkpoint,
                              trigger or AVAILABLE_NOW)


def serve_until_caught_up(spark: SparkSession, queue: str, tables_root: str, out_root: str,
                          outcome_table: str, checkpoint: str,
                          max_files_per_trigger: int = source.DEFAULT_MAX_FILES_PER_TRIGGER,
                          reject_table: str | None = None) -> None:
    """Serve every request now in ``queue`` that the checkpoint has not committed, then stop."""
    stream = source.request_stream(spark, queue, max_files_per_trigger)
    query = serve_requests(stream, inputs.catalog(spark, tables_root), tables_root, out_root,
                           outcome_table, checkpoint, reject_table=reject_table)
    state.run_available(query)


def read_outcomes(spark: SparkSession, outcome_table: str) -> DataFrame:
    """The outcome table: one row per distinct request served so far."""
    return state.batch_rows(spark, outcome_table, OUTCOME_SCHEMA)


def read_history(spark: SparkSession, outcome_table: str) -> DataFrame:
    """The outcome table with the micro-batch that handled each request, and when.

    A replayed micro-batch shows up once, under its old number and with the time of the replay.
    """
    rows = state.batch_rows(spark, outcome_table, HISTORY_SCHEMA)
    return rows.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def read_rejects(spark: SparkSession, reject_table: str) -> DataFrame:
    """``(request_id, body, reason)`` of every distinct request that was turned away."""
    return state.batch_rows(spark, reject_table, REJECT_SCHEMA)
