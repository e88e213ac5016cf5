"""Report types in trouble: requests wait, but nothing is published for hours.

Requests and publishing times are two streams.  Spark's state store holds them per
report type and hour of enqueueing, so a busy type is spread over many keys.  A
published report reaches the hours whose requests it may serve in time.  Each change
of an hour is reported as a new summary: who waits since when, and what ended it.

A timer per hour of requests raises the alert.  It fires when the oldest request without a
report has waited for ``stall``, also if nothing else arrives.  Timers follow the clock and
no row is ever too late: late requests and reports correct the summary of their hour.
Redelivered copies of a request have its time, so they meet it in its hour.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ledgerline.session import SESSION_DEFAULTS, ship_package

STALL = dt.timedelta(hours=6)
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
HOUR = 3_600_000_000  # microseconds
STATE = "request_ids array<bigint>, enqueued array<bigint>, published array<bigint>, alarm bigint, changes bigint"
# Times are in microseconds.  ``overdue_since`` is set in alerts only, which have no groups.
SCHEMA = ("report_type string, hour bigint, change bigint, first_published bigint, "
          "groups array<struct<published: bigint, since: bigint, requests: bigint>>, overdue_since bigint")


def served_groups(enqueued: np.ndarray, published: np.ndarray) -> list[tuple[int | None, int, int]]:
    """``(published, since, requests)`` of requests that the same report served; null if none did.

    ``published`` is sorted.  A request is served by the first report at or after it.
    """
    ends = np.searchsorted(published, enqueued)
    return [(int(published[end]) if end < len(published) else None, int(enqueued[ends == end].min()), int(count))
            for end, count in zip(*np.unique(ends, return_counts=True), strict=True)]


class _WaitingHours(StatefulProcessor):
    def __init__(self, stall: int):
        self.stall = stall

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getValueState("hour", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ids, enqueued, published, alarm, changes = self.held.get() or ([], [], [], None, 0)
        requests, ends = dict(zip(ids, enqueued, strict=True)), set(published)
        before = len(requests), len(ends)
        for frame in rows:
            is_report = frame["request_id"].isna()
            ends.update(frame.loc[is_report, "at"].tolist())
            asked = frame[~is_report]
            requests.update(zip(asked["request_id"].astype("int64").tolist(), asked["at"].tolist(), strict=True))
        if before == (len(requests), len(ends)):
            return  # copies only
        ends = sorted(ends)
        groups = served_groups(np.array(list(requests.values()), dtype=np.int64), np.array(ends, dtype=np.int64))
        # The oldest request that no report served within the time.
        late = min((since for end, since, _ in groups if end is None or end - since >= self.stall), default=None)
        if late is not None and late != alarm:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer((late + self.stall) // 1000)
        self.held.update((list(requests), list(requests.values()), ends, late, changes + 1))
        own = next((end for end in ends if end // HOUR == key[1]), None)
        yield _summary(key, changes + 1, own, groups, None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        late, changes = self.held.get()[3:]
        if late is not None:
            yield _summary(key, changes, None, None, late)

    def close(self) -> None:
        pass


def _summary(key: tuple, change: int, first: int | None, groups: list | None, overdue: int | None) -> pd.DataFrame:
    named = groups and [dict(zip(("published", "since", "requests"), g, strict=True)) for g in groups]
    return pd.DataFrame({"report_type": [key[0]], "hour": [key[1]], "change": [change],
                         "first_published": pd.array([first], dtype="Int64"), "groups": [named],
                         "overdue_since": pd.array([overdue], dtype="Int64")})


def follow(requests: DataFrame, runs: DataFrame, table: str, checkpoint: str, stall: dt.timedelta = STALL,
           trigger: dict | None = None) -> StreamingQuery:
    """Write summaries and alerts to ``table``.

    ``requests`` are routed: ``request_id, report_type, enqueued_at``.  ``runs`` have
    ``report_type`` and ``published_at``, null if the run failed.
    """
    ship_package(requests.sparkSession)
    wait = stall // dt.timedelta(microseconds=1)
    asked = requests.where("enqueued_at is not null").select(
        "report_type", F.expr(f"unix_micros(enqueued_at) div {HOUR}").alias("hour"), "request_id",
        F.unix_micros("enqueued_at").alias("at"))
    made = runs.where("published_at is not null").select("report_type", F.unix_micros("published_at").alias("at"))
    made = made.select("report_type", F.explode(F.expr(f"sequence((at - {wait}) div {HOUR}, at div {HOUR})")).alias("hour"),
                       F.lit(None).cast("bigint").alias("request_id"), "at")
    watched = asked.unionByName(made).groupBy("report_type", "hour").transformWithStateInPandas(
        _WaitingHours(wait), SCHEMA, "Append", "ProcessingTime")
    spark, trigger = requests.sparkSession, trigger or {"availableNow": True}
    # Timers need a state store that keeps them beside the hours; Spark's default one can't.
    settings = {STATE_STORE: SESSION_DEFAULTS[STATE_STORE]}
    if "availableNow" in trigger:
        # Spark runs batches without rows for the timers' sake, so a run that only catches up would never end.
        settings[EMPTY_BATCHES] = "false"
    kept = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return (watched.writeStream.format("parquet").option("path", table)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def alerts(reported: DataFrame) -> DataFrame:
    """Every alert raised so far: the report type, and since when its oldest request waited."""
    return reported.where("overdue_since is not null").select(
        "report_type", F.timestamp_micros("overdue_since").alias("waiting_since")).distinct()


def current(reported: DataFrame, now: int, stall: dt.timedelta = STALL) -> DataFrame:
    """Each time that requests of a type waited for at least ``stall``, as known by now.

    Requests that the same report served count together, and so do those still waiting at
    ``now`` (in microseconds).  The window runs over one row per report type and hour.
    """
    hours = reported.where("overdue_since is null").groupBy("report_type", "hour").agg(
        F.max_by(F.struct("first_published", "groups"), "change").alias("last")).select("report_type", "hour", "last.*")
    later = Window.partitionBy("report_type").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    groups = (hours.withColumn("next_published", F.min("first_published").over(later))
              .select("report_type", "next_published", F.inline("groups"))
              .withColumn("published", F.coalesce("published", "next_published"))
              .groupBy("report_type", "published").agg(F.min("since").alias("since"), F.sum("requests").alias("requests")))
    waited = F.coalesce("published", F.lit(now)) - F.col("since")
    return groups.where(waited >= stall // dt.timedelta(microseconds=1)).select(
        "report_type", F.timestamp_micros("since").alias("waiting_since"),
        F.timestamp_micros("published").alias("published_at"), "requests")
