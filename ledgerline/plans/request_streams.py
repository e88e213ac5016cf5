"""Stream jobs over the stored request queue, each run until caught up.

Every query here streams ``report_requests`` below ``root`` through a fresh
checkpoint in the shared folder, runs until every stored row is processed
(``availableNow``), and returns the job's final table as a batch frame.  In
production the same jobs run on a queue folder with a processing-time trigger
(``ledgerline.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import inputs
from ledgerline.session import output_root, scratch_dir
from ledgerline.sinks import storage
from ledgerline.sources.schemas import ORDER_LINES, REPORT_REQUESTS, REPORT_RUNS, REQUEST_DELIVERIES
from ledgerline.sources.tables import read_table, table_path
from ledgerline.streaming import order_revenue, routing, serve, source, stalls, state, stats, waits

REQUEST_SCHEMA = "request_id bigint, body string, enqueued_at timestamp, content_type string"


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new (output, checkpoint) pair for one run."""
    scratch = scratch_dir(spark, purpose)
    return storage.join(scratch, "output"), storage.join(scratch, "checkpoint")


def _append_to_files(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    """Run an append stream into a Parquet file sink and read what it committed."""
    out, checkpoint = _folders(spark, purpose)
    query = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    state.run_available(query)
    return spark.read.schema(REPORT_REQUESTS).parquet(out)


def read_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row of the queue, copies included, values unchanged."""
    return _append_to_files(spark, source.stored_request_stream(spark, root), "request-stream")


def dedupe_redelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct request; copies in later batches or runs add nothing."""
    table, checkpoint = _folders(spark, "distinct-requests")
    columns = [f.name for f in REPORT_REQUESTS.fields if f.name != "request_id"]
    ledger = state.request_ledger(source.stored_request_stream(spark, root), columns)

    def handle(ledger_batch: DataFrame, batch_id: int) -> None:
        state.write_batch(state.first_deliveries(ledger_batch), table, batch_id)

    state.run_available(state.start_ledger(ledger, handle, checkpoint))
    return state.batch_rows(spark, table, REQUEST_SCHEMA)


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return serve.classify(source.stored_request_stream(spark, root), inputs.catalog(spark, root))


def request_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and distinct requests per routing outcome."""
    table, checkpoint = _folders(spark, "outcome-counts")
    state.run_available(stats.start_outcome_counts(_classified(spark, root), table, checkpoint))
    return stats.current_outcome_counts(spark, table)


def requests_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per UTC hour of enqueue time and routing outcome."""
    table, checkpoint = _folders(spark, "window-counts")
    state.run_available(stats.start_request_counts(
        _classified(spark, root), [stats.window_start(), "outcome"], table, checkpoint))
    return stats.current_window_counts(spark, table)


def serve_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Serve every stored request: publish requested reports, record one outcome each."""
    outcomes, checkpoint = _folders(spark, "report-server")
    serve.serve_until_caught_up(spark, table_path(root, "report_requests"), root,
                                output_root(spark), outcomes, checkpoint)
    return serve.read_outcomes(spark, outcomes)


def repair_rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Serve the queue, keep what was turned away, and enqueue again what can be repaired.

    A type that is wrong only in case or padding is repaired.  Repaired
    requests keep their ids, so they go to a queue folder of their own: in the
    first one they would count as redelivered.
    """
    outcomes, checkpoint = _folders(spark, "repair-requests")
    rejects, queue = f"{outcomes}-rejects", f"{outcomes}-repaired"
    serve.serve_until_caught_up(spark, table_path(root, "report_requests"), root,
                                output_root(spark), outcomes, checkpoint, reject_table=rejects)
    found = routing.repair(serve.read_rejects(spark, rejects), inputs.catalog(spark, root))
    (found.where("repaired_body is not null")
     .select("request_id", F.col("repaired_body").alias("body"),
             F.current_timestamp().alias("enqueued_at"),
             F.lit("application/json").alias("content_type"))
     .write.mode("append").parquet(queue))
    return found


def maintain_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order, kept current in a stored table as order lines arrive."""
    table, checkpoint = _folders(spark, "order-revenue")
    lines = source.table_stream(spark, table_path(root, "order_lines"), ORDER_LINES)
    state.run_available(order_revenue.maintain(lines, table, checkpoint))
    return order_revenue.current(spark, table)


def live_request_waits(spark: SparkSession, root: str) -> DataFrame:
    """How long each request waited for its deliveries, and which ones were never delivered."""
    table, checkpoint = _folders(spark, "request-waits")
    deliveries = source.table_stream(spark, table_path(root, "request_deliveries"), REQUEST_DELIVERIES)
    state.run_available(waits.follow(source.stored_request_stream(spark, root), deliveries, table, checkpoint))
    return waits.current(spark.read.schema(waits.SCHEMA).parquet(table), inputs.requests(spark, root))


def report_type_stalls(spark: SparkSession, root: str) -> DataFrame:
    """Every time a report type had waiting requests but published nothing for six hours.

    The stored tables end at their newest time, so unserved requests wait until then.
    """
    table, checkpoint = _folders(spark, "report-stalls")
    runs = source.table_stream(spark, table_path(root, "report_runs"), REPORT_RUNS)
    state.run_available(stalls.follow(routing.routed(_classified(spark, root)), runs, table, checkpoint))
    times = (read_table(spark, root, "report_requests", ["enqueued_at"]).toDF("at")
             .union(read_table(spark, root, "report_runs", ["published_at"])))
    now = times.agg(F.unix_micros(F.max("at"))).first()[0] or 0
    return stalls.current(spark.read.schema(stalls.SCHEMA).parquet(table), now)


# --- reference SQL (DuckDB dialect) for testing the queries above ---------------------------

READ_REQUEST_STREAM_SQL = "SELECT request_id, body, enqueued_at, content_type FROM report_requests"

DEDUPE_REDELIVERED_REQUESTS_SQL = """
    SELECT DISTINCT request_id, body, enqueued_at, content_type FROM report_requests
"""

MAINTAIN_ORDER_REVENUE_SQL = """
    SELECT l_orderkey AS order_id, count(*) AS line_count,
           CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38, 4)) AS revenue
    FROM order_lines GROUP BY l_orderkey
"""

LIVE_REQUEST_WAITS_SQL = """
    SELECT request_id, delivery_no, enqueued_at, delivered_at, epoch_us(delivered_at - enqueued_at) / 1e6 AS wait_seconds
    FROM (SELECT DISTINCT request_id, enqueued_at FROM report_requests) r
    LEFT JOIN request_deliveries d USING (request_id)
    WHERE delivered_at BETWEEN enqueued_at AND enqueued_at + INTERVAL 7 DAY
    UNION ALL
    SELECT DISTINCT request_id, CAST(NULL AS BIGINT), enqueued_at, CAST(NULL AS TIMESTAMP), CAST(NULL AS DOUBLE)
    FROM report_requests r WHERE NOT EXISTS (
        SELECT 1 FROM request_deliveries d WHERE d.request_id = r.request_id
        AND d.delivered_at BETWEEN r.enqueued_at AND r.enqueued_at + INTERVAL 7 DAY)
"""

# ``routed_requests`` holds the id and report type of every request that names a report.
REPORT_TYPE_STALLS_SQL = """
    WITH routed AS (
        SELECT DISTINCT request_id, enqueued_at, report_type
        FROM report_requests JOIN routed_requests USING (request_id)),
    served AS (
        SELECT *, (SELECT min(published_at) FROM report_runs p
                   WHERE p.report_type = r.report_type AND published_at >= enqueued_at) AS published_at
        FROM routed r),
    latest AS (SELECT greatest((SELECT max(enqueued_at) FROM report_requests),
                               (SELECT max(published_at) FROM report_runs)) AS latest_at)
    SELECT report_type, min(enqueued_at) AS waiting_since, published_at, count(*) AS requests
    FROM served, latest GROUP BY report_type, published_at, latest_at
    HAVING coalesce(published_at, latest_at) - min(enqueued_at) >= INTERVAL 6 HOUR
"""
