"""Stalls of report types: timers, late rows and restarts against a plain search."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows, duck_for, scale_dir
from ledgerline.plans import request_streams
from ledgerline.plans.requests import classified_requests
from ledgerline.sources.schemas import REPORT_RUNS
from ledgerline.streaming import routing, source, stalls, state

START = dt.datetime(2026, 10, 1, 0, 30)
REQUESTS = "request_id long, report_type string, enqueued_at timestamp"


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def test_stalls_equal_sql(spark):
    root = scale_dir("sf0.001")
    con = duck_for(root)
    con.register("routed_requests", routing.routed(classified_requests(spark, root))
                 .select("request_id", "report_type").distinct().toPandas())
    assert_same_rows(request_streams.report_type_stalls(spark, root), con, request_streams.REPORT_TYPE_STALLS_SQL)


def test_any_session_can_follow(spark, tmp_path):
    """The session's own state store may be Spark's default one, which has no timers."""
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    kept = spark.conf.get(stalls.STATE_STORE)
    spark.createDataFrame([(1, "csv", at(0))], REQUESTS).write.parquet(str(tmp_path / "requests"))
    spark.createDataFrame([(0, 0, "csv", START, at(7))], REPORT_RUNS).write.parquet(str(tmp_path / "runs"))
    spark.conf.set(stalls.STATE_STORE, default)
    try:
        state.run_available(stalls.follow(
            spark.readStream.schema(REQUESTS).parquet(str(tmp_path / "requests")),
            source.table_stream(spark, str(tmp_path / "runs"), REPORT_RUNS), str(tmp_path / "stalls"), str(tmp_path / "checkpoint")))
        assert spark.conf.get(stalls.STATE_STORE) == default
    finally:
        spark.conf.set(stalls.STATE_STORE, kept)
    found = stalls.current(spark.read.schema(stalls.SCHEMA).parquet(str(tmp_path / "stalls")), 0)
    assert [tuple(row) for row in found.collect()] == [("csv", at(0), at(7), 1)]


def test_late_rows_and_a_restart_change_nothing(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in ("requests", "runs", "stalls", "checkpoint")}

    def add(requests: list[tuple], published: list[tuple]) -> None:
        spark.createDataFrame(requests, REQUESTS).coalesce(1).write.mode("append").parquet(folders["requests"])
        runs = [(0, 0, kind, START, when) for kind, when in published]
        spark.createDataFrame(runs, REPORT_RUNS).coalesce(1).write.mode("append").parquet(folders["runs"])
        requests = spark.readStream.schema(REQUESTS).parquet(folders["requests"])
        runs = source.table_stream(spark, folders["runs"], REPORT_RUNS)
        state.run_available(stalls.follow(requests, runs, folders["stalls"], folders["checkpoint"]))

    def reported():
        return spark.read.schema(stalls.SCHEMA).parquet(folders["stalls"])

    def found(hours: float) -> set[tuple]:
        now = int(at(hours).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
        return {tuple(row) for row in stalls.current(reported(), now).collect()}

    add([(1, "csv", at(0)), (2, "csv", at(3)), (3, "pdf", at(0)), (4, "txt", at(9))], [("pdf", at(5)), ("csv", None)])
    assert found(5.9) == set()
    assert found(10) == {("csv", at(0), None, 2)}
    # The timer fires although no further request for the report has come.
    assert ("csv", at(0)) in {tuple(row) for row in stalls.alerts(reported()).collect()}
    assert ("pdf", at(0)) not in {tuple(row) for row in stalls.alerts(reported()).collect()}
    # A copy, an older request that comes late, and the report at last.
    add([(1, "csv", at(0)), (5, "csv", at(-2)), (6, "csv", at(30))], [("csv", at(30))])
    assert found(30) == {("csv", at(-2), at(30), 4), ("txt", at(9), None, 1)}
    # A report that was made in between becomes known: nobody waited for so long.
    add([(6, "csv", at(30))], [("csv", at(3.5)), ("txt", at(15))])
    assert found(30) == {("txt", at(9), at(15), 1)}
