"""Report artifacts: exact text objects, workbook and document round trips, exports."""

from __future__ import annotations

import os
import tempfile
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for, scale_dir
from ledgerline.operators import numbering
from ledgerline.plans import reports, revenue
from ledgerline.session import OUTPUT_ROOT_CONF
from ledgerline.sinks import pdf, storage, text, xlsx

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture()
def out_root(spark):
    """A fresh publish root for one test."""
    root = tempfile.mkdtemp(prefix="ledgerline-artifacts-")
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    yield root
    spark.conf.unset(OUTPUT_ROOT_CONF)


def expected_revenue_csv(con) -> bytes:
    rows = con.execute(f"""
        SELECT CAST(order_id AS VARCHAR), coalesce(CAST(revenue AS VARCHAR), ''),
               coalesce(strftime(order_date, '%Y-%m-%d'), '')
        FROM ({revenue.NUMBERED_REVENUE_SQL}) ORDER BY row_no""").fetchall()
    lines = ["order_id;revenue;order_date"] + [";".join(r) for r in rows]
    return ("\n".join(lines) + "\n").encode()


def expected_priority_txt(con) -> bytes:
    rows = con.execute(f"SELECT text FROM ({reports.REPORT_PRIORITY_TXT_SQL}) ORDER BY line_no")
    return "".join(r[0] + "\n" for r in rows.fetchall()).encode()


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_csv_object_is_exact(spark, out_root, scale):
    root = scale_dir(scale)
    con = duck_for(root)
    df = reports.report_revenue_csv(spark, root)
    assert_same_rows(df, con, reports.REPORT_REVENUE_CSV_SQL)
    with open(os.path.join(out_root, "csv/3.csv"), "rb") as f:
        assert f.read() == expected_revenue_csv(con)


@pytest.mark.parametrize("scale", SCALES)
def test_priority_text_object_is_exact(spark, out_root, scale):
    root = scale_dir(scale)
    con = duck_for(root)
    df = reports.report_priority_txt(spark, root)
    assert_same_rows(df, con, reports.REPORT_PRIORITY_TXT_SQL)
    with open(os.path.join(out_root, "txt/4.txt"), "rb") as f:
        assert f.read() == expected_priority_txt(con)


def test_priority_text_of_empty_result_is_header_alone(spark, out_root):
    counts = spark.createDataFrame([], "o_orderpriority string, order_count bigint")
    target = os.path.join(out_root, "empty.txt")
    reports.write_priority_txt(reports.priority_lines_of(counts), target)
    with open(target, "rb") as f:
        assert f.read() == b"order-priority --- order-count\n"


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_workbook_round_trip(spark, out_root, scale):
    root = scale_dir(scale)
    df = reports.report_revenue_xlsx(spark, root)
    assert_same_rows(df, duck_for(root), reports.REPORT_REVENUE_XLSX_SQL)
    with zipfile.ZipFile(os.path.join(out_root, "xlsx/3.xlsx")) as zf:
        assert zf.testzip() is None
        for name in zf.namelist():
            if name.endswith((".xml", ".rels")):
                ElementTree.fromstring(zf.read(name))
        book = zf.read("xl/workbook.xml").decode()
        assert 'name="Generated"' in book and book.count("<sheet ") == 1


def test_workbook_refuses_rows_above_sheet_limit(spark):
    folder = tempfile.mkdtemp(prefix="ledgerline-xlsx-")
    rows = spark.range(3).select(F.col("id").alias("order_id"), (F.col("id") + 1).alias("row_no"))
    target = os.path.join(folder, "big.xlsx")
    with pytest.raises(ValueError):
        xlsx.write_single_workbook(rows, ["order_id"], target, xlsx.MAX_DATA_ROWS + 1)
    assert not os.path.exists(target)


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_document_round_trip(spark, out_root, scale):
    root = scale_dir(scale)
    df = reports.report_revenue_pdf(spark, root)
    assert_same_rows(df, duck_for(root), reports.REPORT_REVENUE_PDF_SQL)
    data = storage.read_bytes(os.path.join(out_root, "pdf/3.pdf"))
    assert data.startswith(b"%PDF-1.4") and data.rstrip().endswith(b"%%EOF")
    pages = list(pdf.read_pages(data))
    for page_no, content in enumerate(pages, start=1):
        texts = [item[4] for item in pdf.text_items(content)]
        assert texts.count("Order Id") == 1 and texts.count("Revenue") == 1
        assert ("[REPORT NAME]" in texts) == (page_no == 1)
        assert texts[-1] == pdf.DEFAULT_LAYOUT.footer


def test_many_tasks_read_one_document(spark):
    scratch = tempfile.mkdtemp(prefix="ledgerline-pdf-")
    rows = spark.range(600).selectExpr("int(1 + id div 3) as page_no", "int(1 + id % 3) as line_no", "string(id) as order_id",
                                       "'1995-01-02' as order_date", "'7.5' as revenue")
    target = os.path.join(scratch, "long.pdf")
    pdf.write_documents(rows, ["order_id", "order_date", "revenue"], target, os.path.join(scratch, "work"), None)
    back = pdf.read_documents(spark, [(1, target)])
    assert {tuple(r) for r in back.drop("volume_no").collect()} == {tuple(r) for r in rows.collect()}
    for read in (back, pdf.layout_items(spark, [(1, target)])):
        assert read.select(F.spark_partition_id()).distinct().count() > 1


def test_empty_document_has_one_page_with_headings(spark):
    scratch = tempfile.mkdtemp(prefix="ledgerline-pdf-")
    empty = spark.createDataFrame([], "page_no int, line_no int, order_id string, "
                                      "order_date string, revenue string")
    target = os.path.join(scratch, "empty.pdf")
    pdf.write_documents(empty, ["order_id", "order_date", "revenue"], target,
                        os.path.join(scratch, "work"), None, total_pages=0)
    pages = list(pdf.read_pages(storage.read_bytes(target)))
    assert len(pages) == 1
    texts = [item[4] for item in pdf.text_items(pages[0])]
    assert "[REPORT NAME]" in texts and "Order Date" in texts
    assert pdf.table_cells(pages[0]) == []


@pytest.mark.parametrize("scale", SCALES)
def test_orders_export_reads_back_exactly(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(reports.export_orders_csv(spark, root), duck_for(root),
                     reports.EXPORT_ORDERS_CSV_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_csv_parts_read_back_in_order(spark, scale):
    root = scale_dir(scale)
    back = reports.export_revenue_csv_parts(spark, root)
    con = duck_for(root)
    want = con.execute(f"SELECT order_id, revenue, order_date FROM "
                       f"({revenue.NUMBERED_REVENUE_SQL}) ORDER BY row_no").fetchall()
    got = back.orderBy("part_no", "line_in_part").collect()
    assert [(r.order_id, r.revenue, r.order_date) for r in got] == want
    per_part = {}
    for r in got:
        per_part.setdefault(r.part_no, []).append(r.line_in_part)
    assert all(lines == list(range(1, len(lines) + 1)) for lines in per_part.values())


def test_parts_refuse_a_folder_with_earlier_parts(spark):
    folder = tempfile.mkdtemp(prefix="ledgerline-parts-")
    lines = spark.range(1, 4).select(F.col("id").alias("row_no"),
                                     F.col("id").cast("string").alias("line"))
    numbered = numbering.number_rows(lines, [F.col("row_no")]).df.drop("_part")
    text.write_parts(numbered.select("row_no", "line"), folder, ".csv", header="h")
    with pytest.raises(FileExistsError):
        text.write_parts(numbered.select("row_no", "line"), folder, ".csv", header="h")


def test_empty_parts_export_has_one_header_part(spark):
    folder = tempfile.mkdtemp(prefix="ledgerline-parts-")
    empty = spark.createDataFrame([], "row_no long, line string")
    written = text.write_parts(empty, folder, ".csv", header="order_id;revenue;order_date")
    assert len(written) == 1
    assert storage.read_bytes(written[0][0]) == b"order_id;revenue;order_date\n"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_workbook_shards_cover_the_report(spark, scale):
    root = scale_dir(scale)
    back = reports.export_revenue_xlsx_shards(spark, root, rows_per_file=40)
    con = duck_for(root)
    want = con.execute(f"SELECT order_id, revenue, order_date, row_no FROM "
                       f"({revenue.NUMBERED_REVENUE_SQL}) ORDER BY row_no").fetchall()
    got = back.orderBy("file_no", "row_in_file").collect()
    assert [(r.order_id, r.revenue, r.order_date) for r in got] == [w[:3] for w in want]
    assert [(r.file_no, r.row_in_file) for r in got] == [
        (1 + (n - 1) // 40, 1 + (n - 1) % 40) for *_, n in want]


@pytest.mark.parametrize("scale", SCALES)
def test_workbook_shards_default_size(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(reports.export_revenue_xlsx_shards(spark, root), duck_for(root),
                     reports.EXPORT_REVENUE_XLSX_SHARDS_SQL)


@pytest.mark.parametrize("pages_per_file", [1, 2, 1000])
def test_document_volumes_hold_every_page(spark, pages_per_file):
    root = scale_dir("sf0.01")
    back = reports.export_revenue_pdf_volumes(spark, root, pages_per_file=pages_per_file)
    sql = f"""SELECT CAST(1 + (page_no - 1) // {pages_per_file} AS INTEGER) AS volume_no, *
              FROM ({reports.REPORT_REVENUE_PDF_SQL})"""
    assert_same_rows(back, duck_for(root), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_run_all_reports_counts(spark, out_root, scale):
    root = scale_dir(scale)
    assert_same_rows(reports.run_all_reports(spark, root), duck_for(root),
                     reports.RUN_ALL_REPORTS_SQL)
    assert sorted(os.listdir(out_root)) == ["csv", "pdf", "txt", "xlsx"]


def test_publish_twice_gives_same_manifest_and_text(spark, out_root):
    root = scale_dir("sf0.001")
    con = duck_for(root)
    first = sorted(reports.publish_report_artifacts(spark, root).collect())
    csv_bytes = storage.read_bytes(os.path.join(out_root, "csv/3.csv"))
    second = sorted(reports.publish_report_artifacts(spark, root).collect())
    assert first == second
    assert storage.read_bytes(os.path.join(out_root, "csv/3.csv")) == csv_bytes
    by_key = dict(first)
    assert by_key["csv/3.csv"] == len(expected_revenue_csv(con))
    assert by_key["txt/4.txt"] == len(expected_priority_txt(con))
    found = sorted(os.path.relpath(os.path.join(d, f), out_root)
                   for d, _, files in os.walk(out_root) for f in files)
    assert found == ["csv/3.csv", "pdf/3.pdf", "txt/4.txt", "xlsx/3.xlsx"]
