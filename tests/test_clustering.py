"""Clustered order lines: the same rows, in files of which a narrow range needs few."""

from __future__ import annotations

import pytest
from conftest import duck_for, scale_dir
from pyspark.sql import functions as F

from ledgerline.plans import clustering
from ledgerline.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranges_need_few_files(spark, scale):
    got = clustering.cluster_order_lines(spark, scale_dir(scale)).collect()
    con = duck_for(scale_dir(scale))
    months = con.execute("SELECT count(*) FROM order_lines GROUP BY date_trunc('month', l_shipdate) "
                         "ORDER BY date_trunc('month', l_shipdate)").fetchall()
    keys = con.execute("SELECT sum(n) FROM (SELECT count(*) AS n, ntile(80) OVER (ORDER BY l_orderkey) AS part "
                       "FROM order_lines GROUP BY l_orderkey) GROUP BY part ORDER BY part").fetchall()
    for name, expected in (("l_shipdate", months), ("l_orderkey", keys)):
        rows = sorted((r for r in got if r.column_name == name), key=lambda r: r.range_no)
        assert [(r.range_no, r.line_count) for r in rows] == [(i, n) for i, (n,) in enumerate(expected, 1)]
        assert min(r.files for r in rows) >= 64
        assert sum(r.files_read / r.files for r in rows) / len(rows) <= 0.3


def test_stored_rows_are_unchanged(spark, tmp_path):
    lines = read_table(spark, scale_dir("odd"), "order_lines")
    stored = clustering.store_clustered(lines, ["l_shipdate", "l_orderkey"], str(tmp_path / "lines"), "l_linenumber")
    assert stored.count() == lines.count()
    assert stored.exceptAll(lines).isEmpty()


def test_files_follow_both_columns_and_are_alike_in_size(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("date_add(date'2020-01-01', int(id % 1000)) as day", "id div 10 as number",
                                          "id % 3 as line")
    stored = clustering.store_clustered(rows, ["day", "number"], str(tmp_path / "rows"), "line")
    files = stored.groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), (F.max(F.unix_date("day")) - F.min(F.unix_date("day"))).alias("days"),
        (F.max("number") - F.min("number")).alias("numbers")).collect()
    assert len(files) > 200
    assert max(f.n for f in files) < 50_000 / 50
    assert sum(f.days for f in files) / len(files) < 1000 / 4
    assert sum(f.numbers for f in files) / len(files) < 5000 / 4
