"""The four catalog reports, their sharded exports, publishing and the batch run.

* revenue CSV: revenue per order over all dates, one ``;``-delimited object.
* revenue workbook: the same before a cutoff, one sheet named ``Generated``.
* revenue document: the same before a later cutoff, on numbered A4 pages.
* late-priority text: late orders of one quarter counted per priority.

Every report numbers its rows in report order without a single-task window
(``numbering.number_rows``) and writes them in parallel: ordered blocks for
text and CSV (then a byte copy into the one object), whole workbooks or page
fragments for the others.  Artifacts are staged below the shared folder of the
run and moved onto their fixed keys only when complete, so a rerun replaces
each object and a reader never sees a partial one.

The sharded exports (ordered CSV parts, bounded workbooks, bounded document
volumes) are for results too large for one writer; each writes into a new
folder so that no part of an earlier run can mix with its own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.display import format_line
from ledgerline.operators import numbering, pagination
from ledgerline.operators.relational import (agg_priority_count, filter_order_dates, priority_sort_keys,
                                             revenue_sort_keys)
from ledgerline.plans import inputs, priority, revenue
from ledgerline.session import output_root, scratch_dir
from ledgerline.sinks import csv, pdf, storage, text, together, xlsx
from ledgerline.sources.schemas import PURCHASE_ORDERS
from ledgerline.sources.tables import require_report_inputs

REVENUE_COLUMNS = ["order_id", "revenue", "order_date"]
DOCUMENT_COLUMNS = ["order_id", "order_date", "revenue"]
PRIORITY_HEADER = "order-priority --- order-count"
PRIORITY_LINE = "%s --- %d"

CSV_KEY = "csv/3.csv"
XLSX_KEY = "xlsx/3.xlsx"
PDF_KEY = "pdf/3.pdf"
TXT_KEY = "txt/4.txt"

REVENUE_CSV_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 4)),
    T.StructField("order_date", T.DateType()),
])


@dataclass
class Artifact:
    """A published report object."""

    report_type: str
    output_key: str
    path: str
    bytes: int
    data_rows: int


# --- revenue rows --------------------------------------------------------------------


def numbered_revenue_of(per_order: DataFrame) -> numbering.Numbered:
    """``(order_id, order_date, revenue)`` rows numbered in report order."""
    return numbering.number_rows(per_order, revenue_sort_keys())


def revenue_csv_lines(numbered: DataFrame, columns: list[str] = REVENUE_COLUMNS) -> DataFrame:
    """``(row_no, line)``: the CSV line of each numbered revenue row."""
    return numbered.select("row_no", csv.csv_line(numbered, columns).alias("line"))


def document_rows(numbered: DataFrame) -> DataFrame:
    """Numbered rows with page, line and the three display cells."""
    shown = revenue.display_rows(pagination.paginate(numbered))
    return shown.select("row_no", "page_no", "line_no",
                        F.col("order_id_text").alias("order_id"),
                        F.col("order_date_text").alias("order_date"),
                        F.col("revenue_text").alias("revenue"))


# --- writers of the four artifacts ------------------------------------------------------


def write_revenue_csv(numbered: numbering.Numbered, target: str,
                      columns: list[str] = REVENUE_COLUMNS) -> int:
    """The revenue CSV object: header, then one line per row in row order."""
    return text.write_object(revenue_csv_lines(numbered.df, columns), target,
                             header=csv.csv_header(columns))


def write_revenue_xlsx(numbered: numbering.Numbered, target: str,
                       columns: list[str] = REVENUE_COLUMNS) -> int:
    """The revenue workbook; fails rather than cut rows above the sheet limit."""
    spark = numbered.df.sparkSession
    staging = scratch_dir(spark, "workbook")
    try:
        return xlsx.write_single_workbook(numbered.df, columns, target,
                                          numbered.total(), staging=staging)
    finally:
        storage.remove_run_folder(staging)


def write_revenue_pdf(numbered: numbering.Numbered, target: str,
                      layout: pdf.Layout = pdf.DEFAULT_LAYOUT) -> int:
    """The revenue document at ``target``; the last partial page is kept."""
    spark = numbered.df.sparkSession
    scratch = scratch_dir(spark, "document")
    try:
        pages = pagination.page_count(numbered.total())
        written = pdf.write_documents(document_rows(numbered.df), DOCUMENT_COLUMNS, target,
                                      scratch, None, layout, total_pages=pages)
        return written[0][3]
    finally:
        storage.remove_run_folder(scratch)


def priority_lines_of(counts: DataFrame) -> numbering.Numbered:
    """Numbered ``o_orderpriority --- order_count`` lines, null priority as empty text."""
    numbered = numbering.number_rows(counts, priority_sort_keys())
    lines = numbered.df.select(
        (F.col("row_no") + 1).alias("row_no"),
        format_line(PRIORITY_LINE, F.coalesce(F.col("o_orderpriority"), F.lit("")),
                    F.col("order_count")).alias("line"))
    return numbering.Numbered(lines, numbered.counts)


def write_priority_txt(lines: numbering.Numbered, target: str) -> int:
    """The text report: header line, then one line per priority."""
    return text.write_object(lines.df, target, header=PRIORITY_HEADER)


def priority_report_lines(lines: numbering.Numbered) -> DataFrame:
    """``(line_no, text)`` of the text report, header included."""
    spark = lines.df.sparkSession
    header = spark.createDataFrame([(1, PRIORITY_HEADER)], "line_no int, text string")
    body = lines.df.select(F.col("row_no").cast("int").alias("line_no"),
                           F.col("line").alias("text"))
    return header.unionByName(body)


# --- catalog-driven runs ------------------------------------------------------------------


def _catalog_rows(spark: SparkSession, root: str) -> list[dict]:
    """The report catalog, one small row per report type."""
    return [r.asDict() for r in inputs.catalog(spark, root).collect()]


def _revenue_variant(base: DataFrame, start: dt.date | None,
                     before: dt.date | None) -> DataFrame:
    rows = base
    if start is not None:
        rows = rows.filter(F.col("order_date") >= F.lit(start))
    if before is not None:
        rows = rows.filter(F.col("order_date") < F.lit(before))
    return rows


def run_reports(spark: SparkSession, root: str, out_root: str,
                report_types: list[str] | None = None,
                layout: pdf.Layout = pdf.DEFAULT_LAYOUT,
                shared: dict[str, DataFrame] | None = None, facts: DataFrame | None = None) -> list[Artifact]:
    """Produce the catalog's reports (or only ``report_types``) under ``out_root``.

    Revenue variants of one segment share one per-order result: join, sum and
    sort run once, are written as a reliable checkpoint, and each variant is a
    date filter on it with row numbers of its own.  Pass the same ``shared`` dict to several
    calls to share that result between them too.  Each report runs once per
    call.  With ``facts`` (see ``plans.facts``) only they and the catalog are read.
    """
    entries = [e for e in _catalog_rows(spark, root)
               if report_types is None or e["report_type"] in report_types]
    if not entries:
        return []
    if facts is None:
        require_report_inputs(spark, root)
    shared = {} if shared is None else shared
    artifacts = []
    for entry in sorted(entries, key=lambda e: e["report_type"]):
        kind, key = entry["report_type"], entry["output_key"]
        target = storage.join(out_root, key)
        if entry["report_name"] == "order_revenue":
            segment, columns = entry["market_segment"], entry["columns"]
            if segment is None:
                raise ValueError(f"the catalog names no market segment for report {kind!r}")
            if kind == "pdf" and columns != DOCUMENT_COLUMNS:
                raise ValueError(f"the document shows {DOCUMENT_COLUMNS}, not {columns}")
            if segment not in shared:
                per_order = revenue.order_revenue(spark, root, segment) if facts is None else facts.where(
                    (F.col("market_segment") == segment) & (F.col("line_count") > 0)).select(*DOCUMENT_COLUMNS)
                shared[segment] = numbering.ordered(per_order, revenue_sort_keys())
            rows = _revenue_variant(shared[segment], entry["order_date_from"],
                                    entry["order_date_before"])
            numbered = numbering.number_ordered(rows)
            writer = {"csv": lambda n, t: write_revenue_csv(n, t, columns),
                      "xlsx": lambda n, t: write_revenue_xlsx(n, t, columns),
                      "pdf": lambda n, t: write_revenue_pdf(n, t, layout)}.get(kind)
            if writer is None:
                raise ValueError(f"no writer for revenue report type {kind!r}")
            size = writer(numbered, target)
            data_rows = numbered.total()
        elif entry["report_name"] == "late_priority":
            bounds = entry["order_date_from"], entry["order_date_before"]
            counts = priority.late_priority_counts(spark, root, *bounds) if facts is None else agg_priority_count(
                filter_order_dates(facts.where("late_lines > 0").withColumnsRenamed(
                    {"order_date": "o_orderdate", "order_priority": "o_orderpriority"}), *bounds))
            lines = priority_lines_of(counts)
            size = write_priority_txt(lines, target)
            data_rows = lines.total()
        else:
            raise ValueError(f"unknown report {entry['report_name']!r}")
        artifacts.append(Artifact(kind, key, target, size, data_rows))
    return artifacts


def publish_together(spark: SparkSession, root: str, out_root: str) -> list[Artifact]:
    """Publish all catalog reports under ``out_root``, or leave every earlier one as it is.

    The reports are made in a folder of this run.  Only when all are complete do they
    take their keys.
    """
    scratch = scratch_dir(spark, "reports-together")
    try:
        artifacts = run_reports(spark, root, scratch)
        together.publish(together.stored_chunks(spark, [(a.output_key, a.path) for a in artifacts]), out_root)
    finally:
        storage.remove_run_folder(scratch)
    return [replace(a, path=storage.join(out_root, a.output_key)) for a in artifacts]


def published_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Data rows and total revenue, or order count, of each report found under ``out_root``."""
    figures = []
    for key in (CSV_KEY, XLSX_KEY, PDF_KEY, TXT_KEY):
        path = storage.join(out_root, key)
        if not storage.exists(path):
            continue
        if key == CSV_KEY:
            rows = csv.read_csv(spark, path, REVENUE_CSV_SCHEMA).select(F.col("revenue").alias("value"))
        elif key == XLSX_KEY:
            rows = xlsx.read_workbooks(spark, [(1, path)], [
                ("order_id", "long"), ("revenue", "decimal"), ("order_date", "date")]).select(F.col("revenue").alias("value"))
        elif key == PDF_KEY:
            rows = read_document_cells(spark, [(1, path)], None).select(F.expr("nullif(revenue, '')").alias("value"))
        else:
            rows = spark.read.text(path).where(F.col("value") != PRIORITY_HEADER).select(
                F.substring_index("value", " --- ", -1).alias("value"))
        figures.append(rows.select(F.lit(key).alias("output_key"), F.col("value").cast("decimal(28,4)").alias("value")))
    if not figures:
        return spark.createDataFrame([], "output_key string, data_rows bigint, total decimal(38,4)")
    return reduce(DataFrame.union, figures).groupBy("output_key").agg(
        F.count("*").alias("data_rows"), F.sum("value").cast("decimal(38,4)").alias("total"))


def revenue_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Orders whose revenue or position differs between two published revenue CSV objects.

    An order that only one of them holds has nulls on the other side.
    """
    sides = []
    for path, name in ((before, "before"), (after, "after")):
        rows = csv.with_file_positions(csv.read_csv(spark, path, REVENUE_CSV_SCHEMA))
        sides.append(rows.select("order_id", F.col("revenue").alias(f"revenue_{name}"),
                                 F.col("row_no").alias(f"row_no_{name}")))
    same = (F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
            & F.col("row_no_before").eqNullSafe(F.col("row_no_after")))
    return sides[0].join(sides[1], "order_id", "full").where(~same).select(
        "order_id", "revenue_before", "revenue_after", "row_no_before", "row_no_after")


# --- queries over the tables under ``root`` -----------------------------------------------


def report_revenue_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish the all-dates revenue CSV; return its rows with their file position."""
    require_report_inputs(spark, root)
    numbered = revenue.numbered_revenue(spark, root)
    write_revenue_csv(numbered, storage.join(output_root(spark), CSV_KEY))
    return numbered.df.select(*REVENUE_COLUMNS, "row_no")


def report_priority_txt(spark: SparkSession, root: str) -> DataFrame:
    """Publish the late-priority text report; return its lines."""
    require_report_inputs(spark, root)
    lines = priority_lines_of(priority.late_priority_counts(spark, root))
    write_priority_txt(lines, storage.join(output_root(spark), TXT_KEY))
    return priority_report_lines(lines)


def report_revenue_xlsx(spark: SparkSession, root: str,
                        before: dt.date | str = revenue.XLSX_CUTOFF) -> DataFrame:
    """Publish the revenue workbook; return the rows read back from its sheet."""
    numbered = revenue.numbered_revenue(spark, root, before=before)
    target = storage.join(output_root(spark), XLSX_KEY)
    write_revenue_xlsx(numbered, target)
    back = xlsx.read_workbooks(spark, [(1, target)], [("order_id", "long"),
                                                      ("revenue", "decimal"),
                                                      ("order_date", "date")])
    return back.select(*REVENUE_COLUMNS, F.col("row_in_file").alias("row_no"))


def report_revenue_pdf(spark: SparkSession, root: str,
                       before: dt.date | str = revenue.PDF_CUTOFF) -> DataFrame:
    """Publish the revenue document; return the table cells read back from it."""
    numbered = revenue.numbered_revenue(spark, root, before=before)
    target = storage.join(output_root(spark), PDF_KEY)
    write_revenue_pdf(numbered, target)
    return read_document_cells(spark, [(1, target)], pages_per_file=None)


def read_document_cells(spark: SparkSession, files: list[tuple[int, str]],
                        pages_per_file: int | None) -> DataFrame:
    """Cells of documents read back, with pages numbered across volumes."""
    back = pdf.read_documents(spark, files)
    page = F.col("page_in_volume")
    if pages_per_file is not None:
        page = (F.col("volume_no") - 1) * pages_per_file + F.col("page_in_volume")
    return back.select(F.col("volume_no"), page.cast("int").alias("page_no"), "line_no",
                       F.col("c0").alias("order_id"), F.col("c1").alias("order_date"),
                       F.col("c2").alias("revenue")).drop(
        *(["volume_no"] if pages_per_file is None else []))


def report_revenue_pdf_layout(spark: SparkSession, root: str) -> DataFrame:
    """Every text the revenue document draws, with page, size, gray and position.

    Positions are points from the page's top left; gray 0 is black.  The
    rows show where the title, subtitles, headings, cells and footer land.
    """
    numbered = revenue.numbered_revenue(spark, root, before=revenue.PDF_CUTOFF)
    scratch = scratch_dir(spark, "document-layout")
    target = storage.join(scratch, PDF_KEY)
    write_revenue_pdf(numbered, target)
    items = pdf.layout_items(spark, [(1, target)])
    layout = pdf.DEFAULT_LAYOUT
    role = (F.when(F.col("font_size") == layout.title_size, F.lit("title"))
            .when(F.col("gray") != 0, F.lit("footer"))
            .when((F.col("font_size") == layout.heading_size)
                  & F.col("text").isin(*layout.headings), F.lit("heading"))
            .when(F.col("font_size") == layout.subtitle_size, F.lit("subtitle"))
            .otherwise(F.lit("cell")))
    return items.select(F.col("page_in_volume").alias("page_no"), role.alias("element"),
                        "text", "font_size", "gray", "x", "top")


def export_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export purchase_orders as ordered CSV parts; return the rows read back."""
    orders = inputs.orders(spark, root, [f.name for f in PURCHASE_ORDERS.fields])
    numbered = numbering.number_rows(orders, [F.asc_nulls_last("o_orderkey")])
    columns = [f.name for f in PURCHASE_ORDERS.fields]
    lines = numbered.df.select("row_no", csv.csv_line(numbered.df, columns).alias("line"))
    folder = storage.join(scratch_dir(spark, "orders-export"), "purchase_orders")
    text.write_parts(lines, folder, ".csv", header=csv.csv_header(columns))
    back = csv.with_file_positions(csv.read_csv(spark, folder, PURCHASE_ORDERS))
    return back.select(*columns, "row_no")


def export_revenue_csv_parts(spark: SparkSession, root: str) -> DataFrame:
    """Write the all-dates revenue report as ordered CSV parts; read them back."""
    numbered = revenue.numbered_revenue(spark, root)
    folder = storage.join(scratch_dir(spark, "revenue-parts"), "csv/3")
    text.write_parts(revenue_csv_lines(numbered.df), folder, ".csv",
                     header=csv.csv_header(REVENUE_COLUMNS))
    back = csv.with_file_positions(csv.read_csv(spark, folder, REVENUE_CSV_SCHEMA))
    return back.select(F.col("part_no").cast("int"), "line_in_part", *REVENUE_COLUMNS)


def export_revenue_xlsx_shards(spark: SparkSession, root: str,
                               rows_per_file: int = 100_000) -> DataFrame:
    """Write the all-dates revenue report as bounded workbooks; read them back."""
    numbered = revenue.numbered_revenue(spark, root)
    scratch = scratch_dir(spark, "revenue-workbooks")
    folder = storage.join(scratch, "xlsx/3")
    written = xlsx.write_workbooks(numbered.df, REVENUE_COLUMNS, folder, rows_per_file,
                                   total_rows=numbered.total(),
                                   staging=storage.join(scratch, "tmp"))
    back = xlsx.read_workbooks(spark, [(w[0], w[1]) for w in written],
                               [("order_id", "long"), ("revenue", "decimal"),
                                ("order_date", "date")])
    return back.select("file_no", "row_in_file", *REVENUE_COLUMNS)


def export_revenue_pdf_volumes(spark: SparkSession, root: str,
                               pages_per_file: int = 1000) -> DataFrame:
    """Write the revenue document as volumes of bounded page count; read them back."""
    numbered = revenue.numbered_revenue(spark, root, before=revenue.PDF_CUTOFF)
    scratch = scratch_dir(spark, "revenue-volumes")
    folder = storage.join(scratch, "pdf/3")
    written = pdf.write_documents(document_rows(numbered.df), DOCUMENT_COLUMNS, folder,
                                  storage.join(scratch, "staging"), pages_per_file,
                                  total_pages=pagination.page_count(numbered.total()))
    return read_document_cells(spark, [(w[0], w[1]) for w in written], pages_per_file)


def publish_report_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four catalog reports under the output root; return the manifest."""
    artifacts = run_reports(spark, root, output_root(spark))
    return spark.createDataFrame([(a.output_key, a.bytes) for a in artifacts],
                                 "output_key string, bytes bigint")


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """Produce every catalog report once; return each artifact's data row count."""
    artifacts = run_reports(spark, root, output_root(spark))
    return spark.createDataFrame([(a.report_type, a.output_key, a.data_rows) for a in artifacts],
                                 "report_type string, output_key string, data_rows bigint")


# --- reference SQL (DuckDB dialect) for testing the queries above ---------------------------

REPORT_REVENUE_CSV_SQL = f"""
    SELECT order_id, revenue, order_date, row_no FROM ({revenue.NUMBERED_REVENUE_SQL})
"""

REPORT_REVENUE_XLSX_SQL = f"""
    SELECT order_id, revenue, order_date, row_no
    FROM ({revenue.NUMBERED_TEMPLATE.format(base=revenue.WORKBOOK_REVENUE_SQL)})
"""

REPORT_REVENUE_PDF_SQL = f"""
    SELECT page_no, line_no, CAST(order_id AS VARCHAR) AS order_id,
           coalesce(strftime(order_date, '%Y-%m-%d'), '') AS order_date,
           {revenue.TRIMMED_DECIMAL_TEMPLATE.format(c="revenue")} AS revenue
    FROM ({revenue.PAGED_DOCUMENT_REVENUE_SQL})
"""

REPORT_PRIORITY_TXT_SQL = priority.PRIORITY_REPORT_LINES_SQL

EXPORT_ORDERS_CSV_SQL = """
    SELECT *, row_number() OVER (ORDER BY o_orderkey) AS row_no FROM purchase_orders
"""

EXPORT_REVENUE_XLSX_SHARDS_SQL = f"""
    SELECT CAST(1 + (row_no - 1) // 100000 AS INTEGER) AS file_no,
           1 + (row_no - 1) % 100000 AS row_in_file, order_id, revenue, order_date
    FROM ({revenue.NUMBERED_REVENUE_SQL})
"""

EXPORT_REVENUE_PDF_VOLUMES_SQL = f"""
    SELECT CAST(1 + (page_no - 1) // 1000 AS INTEGER) AS volume_no, *
    FROM ({REPORT_REVENUE_PDF_SQL})
"""

RUN_ALL_REPORTS_SQL = f"""
    SELECT 'csv' AS report_type, 'csv/3.csv' AS output_key,
           (SELECT count(*) FROM ({revenue.ORDER_REVENUE_SQL})) AS data_rows
    UNION ALL
    SELECT 'xlsx', 'xlsx/3.xlsx', (SELECT count(*) FROM ({revenue.WORKBOOK_REVENUE_SQL}))
    UNION ALL
    SELECT 'pdf', 'pdf/3.pdf', (SELECT count(*) FROM ({revenue.DOCUMENT_REVENUE_SQL}))
    UNION ALL
    SELECT 'txt', 'txt/4.txt', (SELECT count(*) FROM ({priority.LATE_PRIORITY_COUNTS_SQL}))
"""
