"""Waits of streamed requests against a plain join, with a restart in between."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.sources.schemas import REPORT_REQUESTS, REQUEST_DELIVERIES
from ledgerline.streaming import source, state, waits

START = dt.datetime(2026, 10, 1)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("first", ["requests", "deliveries"])
def test_waits_equal_a_plain_join(spark, tmp_path, first):
    # Every tenth request is lost, every seventh delivered twice, every ninth far too late.
    requests = [(i, f"body {i}", at(4 * i), None) for i in range(200)]
    deliveries = []
    for i, _, enqueued, _ in requests:
        if i % 10:
            late = 24 * 8 if i % 9 == 0 else 0
            deliveries.append((2 * i, i, i, enqueued + dt.timedelta(hours=1 + late)))
        if i % 7 == 0 and i % 10:
            deliveries.append((2 * i + 1, i, i, enqueued + dt.timedelta(days=7)))
    expected = set()
    for i, _, enqueued, _ in requests:
        own = [(i, number, enqueued, then, (then - enqueued).total_seconds()) for number, request, _, then in deliveries
               if request == i and dt.timedelta(0) <= then - enqueued <= dt.timedelta(days=7)]
        expected |= set(own or [(i, None, enqueued, None, None)])

    folders = {"requests": str(tmp_path / "requests"), "deliveries": str(tmp_path / "deliveries")}
    schemas = {"requests": REPORT_REQUESTS, "deliveries": REQUEST_DELIVERIES}
    table = str(tmp_path / "waits")

    def add(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("append").parquet(folders[name])

    def run() -> None:
        streams = {name: source.table_stream(spark, folders[name], schemas[name], 1) for name in folders}
        state.run_available(waits.follow(streams["requests"], streams["deliveries"], table, str(tmp_path / "checkpoint")))

    deliveries.sort(key=lambda row: row[3])
    half = {"requests": requests[:100], "deliveries": [d for d in deliveries if d[3] < at(400)]}
    for name in folders:
        add(name, half[name] if name == first else half[name][:1])
    run()
    for name in folders:
        if name != first:
            add(name, half[name][1:])
    run()
    add("requests", requests[100:] + requests[90:100])  # copies among them
    add("deliveries", deliveries[len(half["deliveries"]):])
    run()
    reported = spark.read.schema(waits.SCHEMA).parquet(table)
    assert reported.where("delivery_no is null").count() > 10  # reported while the streams go on
    got = waits.current(reported, spark.read.parquet(folders["requests"])).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
