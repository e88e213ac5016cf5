"""Streams that go by arrival numbers: restarts, merged files and half-written appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.sources.schemas import REPORT_REQUESTS
from ledgerline.streaming import numbered, state

START = dt.datetime(2026, 10, 1)


def requests(spark, first: int, last: int):
    rows = [(i, None if i % 5 == 0 else f"body {i}", START + dt.timedelta(hours=i, microseconds=i), None)
            for i in range(first, last)]
    return spark.createDataFrame([*rows, rows[0]], REPORT_REQUESTS)  # one copy


def test_each_row_is_read_once_although_files_are_merged(spark, tmp_path):
    table, out = str(tmp_path / "table"), str(tmp_path / "out")

    def read(place: str) -> list[tuple]:
        before = spark.read.schema(REPORT_REQUESTS).parquet(out).count() if (tmp_path / "out").exists() else 0
        state.run_available(numbered.stream(spark, place, REPORT_REQUESTS).writeStream.format("parquet")
                            .option("path", out).option("checkpointLocation", str(tmp_path / "checkpoint"))
                            .trigger(availableNow=True).start())
        return spark.read.schema(REPORT_REQUESTS).parquet(out).count() - before

    numbered.append(requests(spark, 0, 40), table, [F.col("request_id")])
    assert read(table) == 41
    numbered.merge_files(spark, table, str(tmp_path / "merged"), rows_per_file=15)
    assert read(str(tmp_path / "merged")) == 0
    numbered.append(requests(spark, 40, 60), table, [F.col("request_id")])
    numbered.merge_files(spark, table, str(tmp_path / "again"))
    assert len(list((tmp_path / "again").glob("*.parquet"))) == 1
    assert read(str(tmp_path / "again")) == 21
    stored = requests(spark, 0, 40).union(requests(spark, 40, 60))
    found = spark.read.schema(REPORT_REQUESTS).parquet(out)
    assert found.exceptAll(stored).isEmpty() and stored.exceptAll(found).isEmpty()


def test_a_stream_stops_before_missing_numbers(spark, tmp_path):
    table = str(tmp_path / "table")
    for numbers in ([1, 2, 3], [6, 7]):
        rows = [(n, "", START, None, n) for n in numbers]
        schema = REPORT_REQUESTS.simpleString()[7:-1] + f",{numbered.NUMBER}:bigint"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table)
    reader = numbered.NumberedRows({"path": table}).streamReader(REPORT_REQUESTS)
    assert reader.latestOffset() == {numbered.NUMBER: 3}
    spans = reader.partitions({numbered.NUMBER: 1}, {numbered.NUMBER: 3})
    assert [(s.first, s.last) for s in spans] == [(2, 3)]
    assert [n for s in spans for batch in reader.read(s) for n in batch.column("request_id").to_pylist()] == [2, 3]
