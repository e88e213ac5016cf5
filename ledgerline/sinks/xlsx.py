"""Excel workbooks (Office Open XML) written and read back on executors.

A report becomes one or more workbooks, each with one sheet and a header row.
Rows arrive numbered in report order; workbook ``file_no`` holds a fixed range
of row numbers.  The rows are range-partitioned on ``file_no`` so that every
task writes whole workbooks, streaming the sheet's row XML into the package as
it goes: memory stays bounded whatever the workbook size.  The row XML itself
(cell references, numbers, date serials, escaped text) is rendered JVM-side
with string expressions; the Python task only frames and compresses it.

Numbers are numeric cells written with their exact decimal text, dates are
numeric serials styled ``yyyy-mm-dd``, text is an inline string and null is an
absent cell.  A sheet holds at most 1,048,576 rows including the header.
"""

from __future__ import annotations

import datetime as dt
import decimal
import uuid
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import ship_package
from ledgerline.sinks import storage

SHEET_NAME = "Generated"
SHEET_ROW_LIMIT = 1_048_576
MAX_DATA_ROWS = SHEET_ROW_LIMIT - 1
FILE_DIGITS = 9
# Day zero of the spreadsheet date serials (1900 date system as Excel counts it).
SERIAL_EPOCH = dt.date(1899, 12, 30)
DATE_STYLE = 1

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_XML_DECL = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

_CONTENT_TYPES = (
    _XML_DECL
    + '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" '
    'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/'
    'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/'
    'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/'
    'vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>')

_ROOT_RELS = (
    _XML_DECL + f'<Relationships xmlns="{_PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/>'
    '</Relationships>')

_WORKBOOK_RELS = (
    _XML_DECL + f'<Relationships xmlns="{_PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{_REL_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
    f'<Relationship Id="rId2" Type="{_REL_NS}/styles" Target="styles.xml"/>'
    '</Relationships>')

_STYLES = (
    _XML_DECL + f'<styleSheet xmlns="{_MAIN_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
    '</cellXfs></styleSheet>')

_SHEET_HEAD = _XML_DECL + f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'
_SHEET_TAIL = "</sheetData></worksheet>"

META_SCHEMA = "file_no int, path string, rows long, bytes long"


def _workbook_xml(sheet_name: str) -> str:
    return (_XML_DECL + f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_REL_NS}"><sheets>'
            f'<sheet name="{_escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>')


def _escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") \
        .replace('"', "&quot;")


def column_letter(index: int) -> str:
    """Spreadsheet column name of 0-based ``index``: A..Z, AA.."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(ord("A") + rem) + name
    return name


def file_name(file_no: int, stem: str = "part") -> str:
    """``<stem>-<file_no, zero-padded>.xlsx``: names sort in file order."""
    return f"{stem}-{file_no:0{FILE_DIGITS}d}.xlsx"


# --- row XML, rendered JVM-side ------------------------------------------------------


def _xml_text(column: Column) -> Column:
    """Text escaped for XML, with characters XML 1.0 cannot hold removed."""
    clean = F.regexp_replace(column, "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]", "")
    clean = F.replace(clean, F.lit("&"), F.lit("&amp;"))
    clean = F.replace(clean, F.lit("<"), F.lit("&lt;"))
    return F.replace(clean, F.lit(">"), F.lit("&gt;"))


def _cell(column: Column, data_type: T.DataType, ref: Column) -> Column:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                              T.DecimalType, T.FloatType, T.DoubleType)):
        body = F.concat(F.lit('<c r="'), ref, F.lit('"><v>'), column.cast("string"),
                        F.lit("</v></c>"))
    elif isinstance(data_type, T.DateType):
        serial = F.datediff(column, F.lit(SERIAL_EPOCH)).cast("string")
        body = F.concat(F.lit('<c r="'), ref, F.lit(f'" s="{DATE_STYLE}"><v>'), serial,
                        F.lit("</v></c>"))
    elif isinstance(data_type, T.BooleanType):
        body = F.concat(F.lit('<c r="'), ref, F.lit('" t="b"><v>'),
                        F.when(column, F.lit("1")).otherwise(F.lit("0")), F.lit("</v></c>"))
    else:
        body = F.concat(F.lit('<c r="'), ref, F.lit('" t="inlineStr"><is><t xml:space="preserve">'),
                        _xml_text(column.cast("string")), F.lit("</t></is></c>"))
    return F.when(column.isNotNull(), body).otherwise(F.lit(""))


def row_xml(df: DataFrame, columns: list[str], sheet_row: Column) -> Column:
    """The ``<row>`` element of ``columns`` at 1-based sheet row ``sheet_row``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row_ref = sheet_row.cast("string")
    cells = [_cell(F.col(c), types[c], F.concat(F.lit(column_letter(i)), row_ref))
             for i, c in enumerate(columns)]
    return F.concat(F.lit('<row r="'), row_ref, F.lit('">'), *cells, F.lit("</row>"))


def header_xml(columns: list[str]) -> str:
    cells = "".join(
        f'<c r="{column_letter(i)}1" t="inlineStr"><is><t xml:space="preserve">{_escape(c)}'
        f"</t></is></c>" for i, c in enumerate(columns))
    return f'<row r="1">{cells}</row>'


# --- package writer (executor side) ----------------------------------------------------


class _Counting:
    """A write-only, non-seekable stream wrapper that knows its position."""

    def __init__(self, out):
        self._out = out
        self.position = 0

    def write(self, data) -> int:
        self._out.write(data)
        self.position += len(data)
        return len(data)

    def tell(self) -> int:
        return self.position

    def flush(self) -> None:
        pass


class _Workbook:
    """One workbook being written to a temporary object."""

    def __init__(self, final_uri: str, staging: str | None, header: str, sheet_name: str):
        self.final_uri = final_uri
        self.tmp_uri = storage.join(staging or final_uri.rsplit("/", 1)[0],
                                    f".tmp-{uuid.uuid4().hex}.xlsx")
        fs, tmp = storage.resolve(self.tmp_uri)
        fs.create_dir(tmp.rsplit("/", 1)[0], recursive=True)
        self._raw = fs.open_output_stream(tmp)
        self._sink = _Counting(self._raw)
        self._zip = zipfile.ZipFile(self._sink, "w", zipfile.ZIP_DEFLATED, compresslevel=6)
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", _workbook_xml(sheet_name))
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._zip.writestr("xl/styles.xml", _STYLES)
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self._sheet.write((_SHEET_HEAD + header).encode("utf-8"))
        self.rows = 0

    def add(self, rows: list[str]) -> None:
        self._sheet.write("".join(rows).encode("utf-8"))
        self.rows += len(rows)

    def close(self) -> int:
        self._sheet.write(_SHEET_TAIL.encode("utf-8"))
        self._sheet.close()
        self._zip.close()
        self._raw.close()
        storage.promote(self.tmp_uri, self.final_uri)
        return self._sink.position


def _writer(folder: str, stem: str, header: str, sheet_name: str, staging: str | None):
    meta = pa.schema([("file_no", pa.int32()), ("path", pa.string()), ("rows", pa.int64()),
                      ("bytes", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[int, str, int, int]] = []
        current_no, book = None, None
        for batch in batches:
            numbers = batch.column("file_no").to_pylist()
            xml = batch.column("xml").to_pylist()
            start = 0
            while start < len(numbers):
                number = numbers[start]
                end = start
                while end < len(numbers) and numbers[end] == number:
                    end += 1
                if number != current_no:
                    if book is not None:
                        done.append((current_no, book.final_uri, book.rows, book.close()))
                    current_no = number
                    book = _Workbook(storage.join(folder, file_name(number, stem)), staging,
                                     header, sheet_name)
                book.add(xml[start:end])
                start = end
        if book is not None:
            done.append((current_no, book.final_uri, book.rows, book.close()))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(list(col)) for col in zip(*done)],
                                             schema=meta)

    return write


def write_workbooks(numbered: DataFrame, columns: list[str], folder: str,
                    rows_per_file: int = 100_000, row_col: str = "row_no", stem: str = "part",
                    sheet_name: str = SHEET_NAME, staging: str | None = None,
                    total_rows: int | None = None) -> list[tuple[int, str, int, int]]:
    """Write numbered rows as workbooks of ``rows_per_file`` rows each.

    Workbook ``file_no = 1 + (row_no - 1) div rows_per_file`` holds its rows in
    ``row_no`` order.  Workbooks are written in parallel, one task per range
    of workbooks.  An empty input gives one header-only workbook.  Returns
    ``(file_no, path, rows, bytes)`` per workbook in file order.
    """
    if not 1 <= rows_per_file <= MAX_DATA_ROWS:
        raise ValueError(f"rows_per_file must be within 1..{MAX_DATA_ROWS}")
    spark = numbered.sparkSession
    ship_package(spark)
    header = header_xml(columns)
    n = F.col(row_col)
    shards = (numbered
              .withColumn("file_no", (F.expr(f"(`{row_col}` - 1) div {rows_per_file}") + 1).cast("int"))
              .withColumn("_sheet_row", (n - 1) % rows_per_file + 2))
    shards = shards.select("file_no", "_sheet_row",
                           row_xml(shards, columns, F.col("_sheet_row")).alias("xml"))
    if total_rows is None:
        total_rows = numbered.count()
    files = max(1, -(-total_rows // rows_per_file))
    slots = min(files, max(1, spark.sparkContext.defaultParallelism * 4))
    ordered = shards.repartitionByRange(slots, "file_no") \
        .sortWithinPartitions("file_no", "_sheet_row")
    meta = ordered.select("file_no", "xml").mapInArrow(
        _writer(folder, stem, header, sheet_name, staging), META_SCHEMA)
    written = sorted((tuple(r) for r in meta.collect()), key=lambda r: r[0])
    if not written:
        book = _Workbook(storage.join(folder, file_name(1, stem)), staging, header, sheet_name)
        written = [(1, book.final_uri, 0, book.close())]
    return written


def write_single_workbook(numbered: DataFrame, columns: list[str], target: str,
                          total_rows: int, row_col: str = "row_no",
                          sheet_name: str = SHEET_NAME, staging: str | None = None) -> int:
    """Write all numbered rows as one workbook at ``target``; returns its length.

    Fails before writing anything when the rows do not fit one sheet: a
    workbook is never cut short.
    """
    if total_rows > MAX_DATA_ROWS:
        raise ValueError(f"{total_rows} rows do not fit one sheet ({MAX_DATA_ROWS} data rows "
                         "at most); write shards instead")
    folder, name = target.rsplit("/", 1)
    stem = name[:-len(".xlsx")] if name.endswith(".xlsx") else name
    scratch = staging or storage.join(folder, f".staging-{uuid.uuid4().hex}")
    try:
        written = write_workbooks(numbered, columns, scratch, MAX_DATA_ROWS, row_col, stem,
                                  sheet_name, storage.join(scratch, "tmp"), total_rows)
        (_no, path, _rows, size), = written
        storage.promote(path, target)
        return size
    finally:
        storage.remove_run_folder(scratch)


# --- reader (executor side) ------------------------------------------------------------

_KINDS = {"long": pa.int64(), "int": pa.int32(), "decimal": pa.decimal128(38, 4),
          "date": pa.date32(), "string": pa.string(), "double": pa.float64()}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _typed(kind: str, raw: str | None, cell_type: str | None, style: str | None):
    if raw is None:
        return None
    if kind == "string":
        return raw
    if kind == "date":
        return SERIAL_EPOCH + dt.timedelta(days=int(decimal.Decimal(raw)))
    if kind == "decimal":
        return decimal.Decimal(raw).quantize(decimal.Decimal("0.0001"),
                                             rounding=decimal.ROUND_HALF_EVEN)
    if kind in ("long", "int"):
        return int(decimal.Decimal(raw))
    return float(raw)


def _sheet_member(zf: zipfile.ZipFile, sheet_name: str) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    for sheet in book.iter(f"{{{_MAIN_NS}}}sheet"):
        if sheet.get("name") == sheet_name:
            target = targets[sheet.get(f"{{{_REL_NS}}}id")]
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError(f"no sheet named {sheet_name}")


def iter_sheet_rows(path: str, sheet_name: str = SHEET_NAME) -> Iterator[tuple[int, dict]]:
    """``(sheet_row, {column_index: (raw, type, style)})`` per row, streamed."""
    fs, p = storage.resolve(path)
    with fs.open_input_file(p) as f, zipfile.ZipFile(f) as zf:
        member = _sheet_member(zf, sheet_name)
        with zf.open(member) as sheet:
            for _event, elem in ElementTree.iterparse(sheet, events=("end",)):
                if elem.tag != f"{{{_MAIN_NS}}}row":
                    continue
                cells = {}
                for c in elem.findall(f"{{{_MAIN_NS}}}c"):
                    cell_type = c.get("t")
                    if cell_type == "inlineStr":
                        t = c.find(f"{{{_MAIN_NS}}}is/{{{_MAIN_NS}}}t")
                        raw = (t.text or "") if t is not None else ""
                    else:
                        v = c.find(f"{{{_MAIN_NS}}}v")
                        raw = v.text if v is not None else None
                    cells[_column_index(c.get("r"))] = (raw, cell_type, c.get("s"))
                yield int(elem.get("r")), cells
                elem.clear()


def _reader(fields: list[tuple[str, str]], sheet_name: str, batch_rows: int = 8192):
    schema = pa.schema([("file_no", pa.int32()), ("row_in_file", pa.int64())]
                       + [(name, _KINDS[kind]) for name, kind in fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_no, path in zip(batch.column("file_no").to_pylist(),
                                     batch.column("path").to_pylist()):
                out: list[list] = [[] for _ in range(len(fields) + 2)]
                for sheet_row, cells in iter_sheet_rows(path, sheet_name):
                    if sheet_row == 1:
                        names = [cells.get(i, ("",))[0] for i in range(len(fields))]
                        if names != [name for name, _ in fields]:
                            raise ValueError(f"{path}: unexpected header {names}")
                        continue
                    out[0].append(file_no)
                    out[1].append(sheet_row - 1)
                    for i, (_name, kind) in enumerate(fields):
                        raw, cell_type, style = cells.get(i, (None, None, None))
                        out[i + 2].append(_typed(kind, raw, cell_type, style))
                    if len(out[0]) >= batch_rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(col, type=schema.field(i).type)
                             for i, col in enumerate(out)], schema=schema)
                        out = [[] for _ in range(len(fields) + 2)]
                if out[0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(col, type=schema.field(i).type) for i, col in enumerate(out)],
                        schema=schema)

    return read


def read_workbooks(spark: SparkSession, files: list[tuple[int, str]],
                   fields: list[tuple[str, str]], sheet_name: str = SHEET_NAME) -> DataFrame:
    """Rows of the named sheet of each ``(file_no, path)``, one task per workbook.

    ``fields`` are ``(header, kind)`` with kind ``long``, ``int``, ``decimal``
    (38,4), ``date``, ``string`` or ``double``.  Output: ``file_no``,
    ``row_in_file`` (1-based below the header) and the fields.
    """
    ship_package(spark)
    kinds = {"long": "bigint", "int": "int", "decimal": "decimal(38,4)", "date": "date",
             "string": "string", "double": "double"}
    ddl = ", ".join(["file_no int", "row_in_file bigint"]
                    + [f"`{name}` {kinds[kind]}" for name, kind in fields])
    listing = spark.createDataFrame(files, "file_no int, path string")
    listing = listing.repartition(max(1, len(files)), "file_no")
    return listing.mapInArrow(_reader(fields, sheet_name), ddl)
