"""Queue depth, report latency, request repair and the maintained revenue table."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_for, scale_dir, spark_rows
from ledgerline.functions.requests import with_decoded_request
from ledgerline.plans import inputs, request_streams, requests, service
from ledgerline.sources.schemas import ORDER_LINES
from ledgerline.sources.tables import read_table
from ledgerline.streaming import order_revenue, routing, source, state


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_queue_depth_matches_sql(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(service.queue_depth_by_hour(spark, root), duck_for(root),
                     service.QUEUE_DEPTH_BY_HOUR_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_latency_matches_a_plain_loop(spark, scale):
    root = scale_dir(scale)

    def table(name):
        return pq.read_table(f"{root}/{name}.parquet").to_pylist()

    first, published, enqueued = {}, {}, {r["request_id"]: r["enqueued_at"]
                                          for r in table("report_requests")}
    for row in sorted(table("request_deliveries"), key=lambda r: r["delivery_no"]):
        first.setdefault(row["request_id"], row)
    for row in table("report_runs"):
        if row["published_at"]:
            key = row["batch_id"], row["report_type"]
            published[key] = min(published.get(key, row["published_at"]), row["published_at"])
    latency, wait = collections.defaultdict(list), collections.defaultdict(list)
    count = collections.Counter()
    routed = requests.route_requests(spark, root).select("request_id", "report_type").distinct()
    for request, kind in routed.collect():
        count[kind] += 1
        seen = first.get(request)
        end = published.get((seen["batch_id"], kind)) if seen else None
        if end:
            latency[kind].append((end - enqueued[request]) / dt.timedelta(seconds=1))
            wait[kind].append((seen["delivered_at"] - enqueued[request]) / dt.timedelta(seconds=1))

    def at(values, percent):
        return sorted(values)[math.ceil(len(values) * percent / 100) - 1] if values else None

    want = {r["report_type"]: (count[r["report_type"]],
                               count[r["report_type"]] - len(latency[r["report_type"]]),
                               at(latency[r["report_type"]], 50), at(latency[r["report_type"]], 95),
                               at(latency[r["report_type"]], 100), at(wait[r["report_type"]], 95))
            for r in table("report_catalog")}
    got = {r[0]: tuple(r)[1:] for r in service.report_latency_by_type(spark, root).collect()}
    assert got.keys() == want.keys()
    for kind, figures in want.items():
        assert got[kind] == pytest.approx(figures)


def test_only_case_and_padding_are_repaired(spark):
    # Made-up request bodies.
    bodies = {1: '{"data_id":7,"type":" CSV\\u00a0"}', 2: '{"type":"cſv"}', 3: '{"type":"docx"}',
              4: '{"type":', 5: '{"type":"Pdf\\n"}', 6: '{"type":"c sv"}'}
    rejects = spark.createDataFrame(
        [(n, b, "malformed" if n == 4 else "invalid_type") for n, b in bodies.items()],
        "request_id long, body string, reason string")
    rows = routing.repair(rejects, inputs.catalog(spark, scale_dir("sf0.001"))).collect()
    assert {r["request_id"]: r["body"] for r in rows} == bodies
    assert {r["request_id"]: r["repaired_body"] for r in rows if r["repaired_body"]} == {
        1: '{"data_id":7,"type":"csv"}', 5: '{"data_id":0,"type":"pdf"}'}


def test_body_that_closes_the_wrapping_array_is_malformed(spark):
    # Made-up bodies that try to end the value early.
    bodies = ['{"type":"csv"},"x"] trailing', '{"type":"csv"},"ledgerline"]', '{"type":"csv"}]']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r["malformed"] for r in with_decoded_request(rows).collect()] == [True] * 3


def test_maintained_revenue_ignores_replays_and_order(spark, tmp_path):
    root = scale_dir("sf0.001")
    queue, table, checkpoint = (str(tmp_path / name) for name in ("lines", "table", "checkpoint"))
    for batch, piece in enumerate(read_table(spark, root, "order_lines").randomSplit([1.0] * 3, seed=3)):
        piece.coalesce(2).write.mode("append").parquet(queue)
        for crashed in (True, False):
            lines = source.table_stream(spark, queue, ORDER_LINES)
            state.run_available(order_revenue.maintain(lines, table, checkpoint))
            # Forget that the batch was committed, as a crash would: the second run replays it.
            done = tmp_path / "checkpoint" / "commits" / str(batch)
            if crashed:
                done.unlink()
                (done.parent / f".{batch}.crc").unlink(missing_ok=True)
    (tmp_path / "table" / "batch_id=9").mkdir()  # a batch that is still being written
    assert_same_rows(order_revenue.current(spark, table), duck_for(root),
                     request_streams.MAINTAIN_ORDER_REVENUE_SQL)
    assert spark_rows(request_streams.maintain_order_revenue(spark, root)) == spark_rows(
        order_revenue.current(spark, table))
