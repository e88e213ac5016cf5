"""Batch views of the request queue: decoded, routed, rejected and re-encoded.

The stream jobs in ``ledgerline.streaming`` use the same functions per
micro-batch; these queries apply them to the whole stored queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.plans import inputs
from ledgerline.session import scratch_dir
from ledgerline.sources.schemas import REPORT_REQUESTS
from ledgerline.streaming import routing


def classified_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every stored request with its decoded fields, catalog match and outcome."""
    return routing.route(routing.decode(inputs.requests(spark, root)), inputs.catalog(spark, root))


def decode_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored request: ``request_id, data_id, type, malformed``."""
    return routing.decode(inputs.requests(spark, root)).select(
        "request_id", "data_id", "type", "malformed")


def encode_requests(spark: SparkSession, root: str) -> DataFrame:
    """Canonical JSON of every decodable request, one row per request id."""
    decoded = routing.decode(inputs.requests(spark, root).select("request_id", "body"))
    return routing.canonical(decoded).dropDuplicates(["request_id"])


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stored requests that name a catalog report, copies included."""
    return routing.routed(classified_requests(spark, root)).select(
        "request_id", "data_id", "report_type", "report_name", "output_key")


def reject_requests(spark: SparkSession, root: str) -> DataFrame:
    """Store the requests that do not route in a table of their own, with the reason.

    The reason is ``malformed`` or ``invalid_type``; the returned rows are read from the table.
    """
    folder = scratch_dir(spark, "rejected-requests")
    rejects = routing.rejected(classified_requests(spark, root))
    rejects.write.parquet(folder)
    return spark.read.schema(rejects.schema).parquet(folder)


def requeue_requests(requests: DataFrame, catalog: DataFrame, folder: str) -> None:
    """Append a canonical copy of every routable request to ``folder``.

    Files are added with ``append``; earlier files are never rewritten.  The
    folder is readable by the request stream source.
    """
    classified = routing.route(routing.decode(requests.select("request_id", "body")), catalog)
    rows = routing.canonical(routing.routed(classified)).dropDuplicates(["request_id"])
    rows.write.mode("append").parquet(folder)


def requeue_valid_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requeue routable requests into a new request folder and read it back."""
    folder = scratch_dir(spark, "requeued-requests")
    requeue_requests(inputs.requests(spark, root), inputs.catalog(spark, root), folder)
    schema = T.StructType([REPORT_REQUESTS["request_id"], REPORT_REQUESTS["body"]])
    return spark.read.schema(schema).parquet(folder)
