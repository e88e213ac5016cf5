"""Decoding, routing and rejecting report requests.

These functions work on batch and streaming frames alike: they are stateless
column expressions plus a join with the report catalog.  The join carries no
broadcast hint: the planner broadcasts the catalog (one row per report type)
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and shuffles both sides otherwise.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.requests import encode_request, with_decoded_request

MALFORMED = "malformed"
INVALID_TYPE = "invalid_type"


def decode(requests: DataFrame) -> DataFrame:
    """Add ``data_id``, ``type`` and ``malformed`` decoded strictly from ``body``."""
    return with_decoded_request(requests, "body")


def route(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog columns and ``outcome`` to decoded requests.

    A request routes when its decoded type equals a catalog ``report_type``
    exactly; ``outcome`` is then that type, otherwise ``malformed`` or
    ``invalid_type``.  ``report_type`` is null for unrouted rows.
    """
    reports = catalog.select(F.col("report_type"), F.col("report_name"), F.col("output_key"))
    joined = decoded.join(reports, (~F.col("malformed")) & (F.col("type") == F.col("report_type")),
                          "left")
    outcome = (F.when(F.col("malformed"), F.lit(MALFORMED))
               .when(F.col("report_type").isNull(), F.lit(INVALID_TYPE))
               .otherwise(F.col("report_type")))
    return joined.withColumn("outcome", outcome)


def routed(classified: DataFrame) -> DataFrame:
    """Rows that name a catalog report.

    The test spans both join sides on purpose: an unrouted row has a reject
    reason as ``outcome`` and a null ``report_type``.  A plain
    ``report_type IS NOT NULL`` would turn the left join into an inner join,
    and the optimizer would then push ``NOT malformed`` below the decoder's
    projections and run the decoder once more in that filter.
    """
    return classified.filter(F.col("outcome").eqNullSafe(F.col("report_type")))


def rejected(classified: DataFrame) -> DataFrame:
    """``(request_id, body, reason)`` of rows that do not route."""
    return (classified.filter(F.col("report_type").isNull())
            .select("request_id", "body", F.col("outcome").alias("reason")))


def canonical(decoded: DataFrame) -> DataFrame:
    """``(request_id, body)`` with the canonical JSON body of decodable rows."""
    return (decoded.filter(~F.col("malformed"))
            .select("request_id", encode_request("data_id", "type").alias("body")))


def _folded(report_type: Column) -> Column:
    """The type without white space around it and with A-Z as a-z; other letters stay."""
    bare = F.regexp_replace(report_type, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def repair(rejects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``repaired_body`` to rejects whose type differs from one report's only in case or padding.

    It is the canonical body naming that report, and null where the type fits
    no report, or more than one, or the body does not decode.
    """
    reports = (catalog.groupBy(_folded(F.col("report_type")).alias("_folded"))
               .agg(F.min("report_type").alias("_meant"),
                    F.count_distinct("report_type").alias("_fitting"))
               .where("_fitting = 1"))
    decoded = decode(rejects).withColumn("_key", F.when(F.col("reason") == INVALID_TYPE,
                                                        _folded(F.col("type"))))
    joined = decoded.join(reports, F.col("_key") == F.col("_folded"), "left")
    return joined.select("request_id", "reason", "body", F.when(
        F.col("_meant").isNotNull(), encode_request("data_id", "_meant")).alias("repaired_body"))
