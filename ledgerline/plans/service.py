"""How well the report service keeps up: latency per report type and queue depth per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows, ordered
from ledgerline.plans import inputs
from ledgerline.plans.requests import classified_requests
from ledgerline.sources.tables import read_table
from ledgerline.streaming import routing

HOUR = 3_600_000_000  # microseconds


def _seconds(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)


def exact_percentiles(values: DataFrame, value: str, percents: dict[str, int]) -> DataFrame:
    """Per ``report_type``, the smallest ``value`` that the given percentages do not exceed.

    The values are sorted across all tasks and picked by position, so that no
    task has to hold those of a whole report type.  Null values are left out.
    """
    known = values.where(F.col(value).isNotNull()).select("report_type", "request_id", value)
    rows = number_rows(known, [F.col("report_type"), F.col(value), F.col("request_id")]).df
    types = rows.groupBy("report_type").agg(F.min("row_no").alias("_first"),
                                            F.count(F.lit(1)).alias("_n"))
    place = F.col("row_no") - F.col("_first") + 1
    return rows.join(types, "report_type").groupBy("report_type").agg(*[
        F.max(F.when(place == F.expr(f"(_n * {percent} + 99) div 100"), F.col(value))).alias(name)
        for name, percent in percents.items()])


def report_latency_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per report type, the time from enqueueing a request to its published report.

    A request counts from its first delivery: it is published when the batch
    that read it first published the report.  Times are in seconds.
    """
    requests = (routing.routed(classified_requests(spark, root))
                .groupBy("request_id").agg(F.min("report_type").alias("report_type"),
                                           F.min("enqueued_at").alias("enqueued_at")))
    deliveries = (read_table(spark, root, "request_deliveries").groupBy("request_id")
                  .agg(F.min(F.struct("delivery_no", "batch_id", "delivered_at")).alias("first"))
                  .select("request_id", "first.batch_id", "first.delivered_at"))
    runs = (read_table(spark, root, "report_runs").groupBy("batch_id", "report_type")
            .agg(F.min("published_at").alias("published_at")))
    served = (requests.join(deliveries, "request_id", "left")
              .join(runs, ["batch_id", "report_type"], "left")
              .select("request_id", "report_type",
                      _seconds("enqueued_at", "published_at").alias("latency"),
                      F.when(F.col("published_at").isNotNull(),
                             _seconds("enqueued_at", "delivered_at")).alias("wait")))
    counts = served.groupBy("report_type").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("latency").isNull()).alias("missing"))
    latency = exact_percentiles(served, "latency", {"median_seconds": 50, "p95_seconds": 95,
                                                    "max_seconds": 100})
    wait = exact_percentiles(served, "wait", {"p95_wait_seconds": 95})
    types = inputs.catalog(spark, root).select("report_type")
    return (types.join(counts, "report_type", "left").join(latency, "report_type", "left")
            .join(wait, "report_type", "left")
            .select("report_type", F.coalesce("requests", F.lit(0)).alias("requests"),
                    F.coalesce("missing", F.lit(0)).alias("unpublished"),
                    "median_seconds", "p95_seconds", "max_seconds", "p95_wait_seconds"))


def _next_full_hour(time: str) -> Column:
    """The first full UTC hour at or after ``time``, in microseconds."""
    micros = F.unix_micros(time)
    return micros + F.pmod(-micros, F.lit(HOUR))


def queue_depth_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How many requests waited at each full UTC hour, and since when the oldest did.

    Requests are first summed per hour; only one row per hour of the queue's
    life reaches the running sums.
    """
    requests = (read_table(spark, root, "report_requests", ["request_id", "enqueued_at"])
                .groupBy("request_id").agg(F.min("enqueued_at").alias("enqueued_at")))
    deliveries = (read_table(spark, root, "request_deliveries", ["request_id", "delivered_at"])
                  .groupBy("request_id").agg(F.min("delivered_at").alias("delivered_at")))
    # A request waits at the full hours from ``start`` up to, but not at, ``end``.
    waits = (requests.join(deliveries, "request_id", "left")
             .select("enqueued_at", _next_full_hour("enqueued_at").alias("start"),
                     F.coalesce(_next_full_hour("delivered_at"), F.lit(2 ** 63 - 1)).alias("end"))
             .where(F.col("start") < F.col("end"))
             .groupBy("start", "end").agg(F.count(F.lit(1)).alias("n"),
                                          F.min("enqueued_at").alias("oldest")))
    hours = requests.agg(_next_full_hour(F.min("enqueued_at")).alias("first"),
                         F.unix_micros(F.max("enqueued_at")).alias("last"))
    hours = hours.where("first <= last").select(
        F.explode(F.sequence("first", "last", F.lit(HOUR))).alias("hour"))
    changes = (hours.select("hour", F.lit(0).alias("n"), F.lit(None).cast("timestamp").alias("oldest"),
                            F.lit(True).alias("shown"))
               .unionByName(waits.select(F.col("start").alias("hour"), "n"), allowMissingColumns=True)
               .unionByName(waits.select(F.col("end").alias("hour"), (-F.col("n")).alias("n"),
                                         "oldest"), allowMissingColumns=True)
               .groupBy("hour").agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest"),
                                    F.max("shown").alias("shown")))
    # The oldest of all requests that leave after an hour waits at it if any does.
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    depth = changes.select("hour", "shown", F.sum("n").over(Window.orderBy("hour")).alias("waiting"),
                           F.min("oldest").over(later).alias("oldest"))
    return depth.where("shown").select(
        F.timestamp_micros("hour").alias("full_hour"), "waiting",
        F.when(F.col("waiting") > 0, F.col("oldest")).alias("oldest_enqueued_at"))


def serve_in_turn(requests: DataFrame) -> DataFrame:
    """When one worker starts and ends each request, if it takes them in order of arrival.

    ``requests`` have ``request_id``, ``arrives`` and ``takes`` in microseconds.  A request ends
    after all work since the last pause: at the largest value, over it and those before it, of
    arrival less the work done earlier, plus the work up to its own end.  So running sums and
    maxima give all times.  They run within sorted partitions; only one row of each is carried over.
    """
    rows = ordered(requests, [F.col("arrives"), F.col("request_id")]).withColumn("part", F.spark_partition_id())
    so_far = Window.partitionBy("part").orderBy("arrives", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("work", F.sum("takes").over(so_far))
    rows = rows.withColumn("free", F.max(F.col("arrives") - F.col("work") + F.col("takes")).over(so_far))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("takes").alias("all_work"), F.max("free").alias("all_free"))
             .withColumn("work_before", F.coalesce(F.sum("all_work").over(earlier), F.lit(0))))
    parts = parts.select("part", "work_before", F.max(F.col("all_free") - F.col("work_before")).over(earlier).alias("free_before"))
    ends = F.greatest(F.col("free") - F.col("work_before"), "free_before") + F.col("work_before") + F.col("work")
    # One row per partition, a number that the session fixes.
    return rows.join(F.broadcast(parts), "part").withColumn("ends", ends).withColumn("starts", ends - F.col("takes"))


def simulate_single_worker(spark: SparkSession, root: str) -> DataFrame:
    """When each request would be served if one worker made every report anew, one at a time.

    A report takes as long as the median of its published runs.
    """
    runs = read_table(spark, root, "report_runs", ["run_id", "report_type", "started_at", "published_at"])
    took = runs.where("published_at >= started_at").select(
        "report_type", F.col("run_id").alias("request_id"),
        (F.unix_micros("published_at") - F.unix_micros("started_at")).alias("took"))
    requests = (routing.routed(classified_requests(spark, root)).groupBy("request_id")
                .agg(F.min("report_type").alias("report_type"), F.unix_micros(F.min("enqueued_at")).alias("arrives"))
                .join(exact_percentiles(took, "took", {"takes": 50}), "report_type", "left")
                .withColumn("takes", F.coalesce("takes", F.lit(0))))
    return serve_in_turn(requests).select("request_id", "report_type", F.timestamp_micros("starts").alias("starts_at"),
                                          F.timestamp_micros("ends").alias("ends_at"))


# --- reference SQL (DuckDB dialect) for testing the queries above ---------------------------

QUEUE_DEPTH_BY_HOUR_SQL = """
    WITH requests AS (SELECT DISTINCT request_id, enqueued_at FROM report_requests),
    waits AS (
        SELECT enqueued_at, (SELECT min(delivered_at) FROM request_deliveries d
                             WHERE d.request_id = r.request_id) AS delivered_at
        FROM requests r),
    hours AS (
        SELECT unnest(generate_series(
            date_trunc('hour', min(enqueued_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND),
            max(enqueued_at), INTERVAL 1 HOUR)) AS full_hour
        FROM requests)
    SELECT full_hour, count(enqueued_at) AS waiting, min(enqueued_at) AS oldest_enqueued_at
    FROM hours LEFT JOIN waits
      ON enqueued_at <= full_hour AND (delivered_at IS NULL OR delivered_at > full_hour)
    GROUP BY full_hour
"""
