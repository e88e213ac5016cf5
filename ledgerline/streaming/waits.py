"""How long requests wait to be delivered, followed live, undelivered ones included.

Two streams are joined: requests, and deliveries up to ``longest`` after them.  A
delivery is reported as soon as both are known.  A request without one is reported when
its time is over, and then both streams forget it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COLUMNS = ["request_id", "delivery_no", "enqueued_at", "delivered_at", "wait_seconds"]
SCHEMA = "request_id long, delivery_no long, enqueued_at timestamp, delivered_at timestamp, wait_seconds double"
LONGEST = "7 days"
# Rows of either stream may come this much later than newer ones.
LATENESS = "3 days"


def match_deliveries(requests: DataFrame, deliveries: DataFrame, longest: str = LONGEST) -> DataFrame:
    """Each request with its deliveries of the next ``longest``, or with nulls."""
    given = deliveries.select("delivery_no", F.col("request_id").alias("delivered_id"), "delivered_at")
    matched = requests.select("request_id", "enqueued_at").join(given, F.expr(
        f"request_id = delivered_id and delivered_at between enqueued_at and enqueued_at + interval {longest}"), "left")
    return matched.withColumn("wait_seconds", (F.unix_micros("delivered_at") - F.unix_micros("enqueued_at")) / 1e6).select(COLUMNS)


def follow(requests: DataFrame, deliveries: DataFrame, table: str, checkpoint: str, longest: str = LONGEST,
           lateness: str = LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Write the waits of two streams to ``table``.

    Copies of a request are the same in all columns.  One that comes after the request is
    forgotten is older than the watermark, so it is not taken for a new request.
    """
    asked = requests.withWatermark("enqueued_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    waits = match_deliveries(asked, deliveries.withWatermark("delivered_at", lateness), longest)
    return (waits.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current(reported: DataFrame, requests: DataFrame) -> DataFrame:
    """Everything reported so far, and the requests that may still be delivered."""
    waiting = (requests.select("request_id", "enqueued_at").dropDuplicates(["request_id"])
               .join(reported.select("request_id"), "request_id", "left_anti"))
    return reported.select(COLUMNS).unionByName(waiting, allowMissingColumns=True)
