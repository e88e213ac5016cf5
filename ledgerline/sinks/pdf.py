"""Paginated PDF documents rendered in parallel and read back.

A document is a table spread over A4 pages: the first page carries a title
and subtitles, every page repeats the column headings and a footer.  Rows
arrive with ``page_no`` and ``line_no`` already computed (``pagination``), so
each page can be rendered independently.

Rendering runs in parallel: rows are range-partitioned on ``page_no`` (a page
never straddles two tasks) and each task writes its pages as a *fragment*, a
run of PDF objects whose object numbers follow from the page number alone.
The fragment's object offsets go to a small side file.  A document (volume)
is then assembled by one task that streams its fragments in page order behind
a fixed header and appends the page tree and cross-reference table, shifting
the side-file offsets by each fragment's position.  Assembly only copies
bytes, and volumes are assembled in parallel.

Only the standard Helvetica font is used (not embedded), so cell text is
limited to Latin-1; keys, dates and amounts need nothing more.  Content
streams are compressed with Flate.
"""

from __future__ import annotations

import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ship_package
from ledgerline.sinks import storage

FILE_DIGITS = 6
PAGES_PER_BATCH = 500  # pages, or their cells, that a reading task returns at a time
PAGE_WIDTH = 595.28
PAGE_HEIGHT = 841.89


@dataclass(frozen=True)
class Layout:
    """Positions are points from the top left of an A4 page."""

    title: str = "[REPORT NAME]"
    subtitles: tuple[str, ...] = ("[Lorem ipsum dolor sit amet]",) * 3
    footer: str = "lorem ipsum dolor sit amet"
    headings: tuple[str, ...] = ("Order Id", "Order Date", "Revenue")
    margin_x: float = 15.0
    title_y: float = 15.0
    title_size: float = 24.0
    subtitle_size: float = 12.0
    subtitle_gap: float = 7.5
    table_gap: float = 30.0
    later_table_y: float = 20.0
    row_height: float = 25.0
    column_width: float = 188.0
    heading_size: float = 12.0
    heading_rule: float = 2.0
    body_size: float = 10.0
    body_rule: float = 0.5
    footer_size: float = 10.0
    footer_y: float = 818.0
    footer_gray: float = 120 / 255

    def subtitle_ys(self) -> list[float]:
        ys, y, size = [], self.title_y, self.title_size
        for _ in self.subtitles:
            y = y + size + self.subtitle_gap
            ys.append(y)
            size = self.subtitle_size
        return ys

    def table_top(self, page_no: int) -> float:
        if page_no != 1:
            return self.later_table_y
        ys = self.subtitle_ys()
        last = ys[-1] if ys else self.title_y
        return last + self.table_gap


DEFAULT_LAYOUT = Layout()

# Approximate Helvetica advance widths (1/1000 em) used only to centre cell
# text; digits, which make up keys, dates and amounts, are exact.
_NARROW = set(" .,:;!|ijlIft[]()/")
_WIDE = set("ABCDEFGHKNOPQRSUVXYZmw")


def text_width(text: str, size: float) -> float:
    units = 0
    for ch in text:
        if ch.isdigit():
            units += 556
        elif ch == "-":
            units += 333
        elif ch in _NARROW:
            units += 278
        elif ch in _WIDE or ch in "MW":
            units += 722 if ch not in "mw" else 833
        else:
            units += 556
    return units * size / 1000.0


def _pdf_string(text: str) -> bytes:
    raw = text.encode("latin-1", errors="replace")
    return b"(" + raw.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)") + b")"


def _num(value: float) -> str:
    text = f"{value:.2f}".rstrip("0").rstrip(".")
    return text if text not in ("", "-0") else "0"


def _text_op(text: str, size: float, x: float, top: float, gray: float = 0.0) -> bytes:
    """Text whose top edge sits at ``top`` (points from the page top)."""
    baseline = PAGE_HEIGHT - top - size * 0.8
    return (f"BT /F1 {_num(size)} Tf {_num(gray)} g 1 0 0 1 {_num(x)} {_num(baseline)} Tm "
            .encode() + _pdf_string(text) + b" Tj ET\n")


def _rule(x1: float, x2: float, y: float, width: float) -> bytes:
    py = PAGE_HEIGHT - y
    return f"0 G {_num(width)} w {_num(x1)} {_num(py)} m {_num(x2)} {_num(py)} l S\n".encode()


def _cell_text(text: str, size: float, column: int, row_top: float, layout: Layout) -> bytes:
    left = layout.margin_x + column * layout.column_width
    x = left + (layout.column_width - text_width(text, size)) / 2
    top = row_top + (layout.row_height - size) / 2
    return _text_op(text, size, x, top)


def render_page(page_no: int, rows: Iterable[tuple[str, ...]], layout: Layout) -> bytes:
    """The content stream of one page (uncompressed)."""
    out = [b"q\n"]
    if page_no == 1:
        out.append(_text_op(layout.title, layout.title_size, layout.margin_x, layout.title_y))
        for text, y in zip(layout.subtitles, layout.subtitle_ys()):
            out.append(_text_op(text, layout.subtitle_size, layout.margin_x, y))
    top = layout.table_top(page_no)
    width = layout.column_width * len(layout.headings)
    right = layout.margin_x + width
    for i, heading in enumerate(layout.headings):
        out.append(_cell_text(heading, layout.heading_size, i, top, layout))
    out.append(_rule(layout.margin_x, right, top + layout.row_height, layout.heading_rule))
    row_top = top + layout.row_height
    for cells in rows:
        out.append(_rule(layout.margin_x, right, row_top, layout.body_rule))
        for i, text in enumerate(cells):
            if text:
                out.append(_cell_text(text, layout.body_size, i, row_top, layout))
        row_top += layout.row_height
    out.append(_text_op(layout.footer, layout.footer_size, layout.margin_x, layout.footer_y,
                        layout.footer_gray))
    out.append(b"Q\n")
    return b"".join(out)


# --- object numbering --------------------------------------------------------------------
# 1 catalog, 2 page tree, 3 font; page i (0-based within its volume) is object
# 4 + 2i and its content stream 5 + 2i.

_CATALOG, _PAGES, _FONT, _FIRST_PAGE_OBJ = 1, 2, 3, 4


def _page_obj(index: int) -> int:
    return _FIRST_PAGE_OBJ + 2 * index


def _page_objects(index: int, content: bytes) -> bytes:
    page, stream = _page_obj(index), _page_obj(index) + 1
    packed = zlib.compress(content, 6)
    return (f"{page} 0 obj\n<< /Type /Page /Parent {_PAGES} 0 R "
            f"/MediaBox [0 0 {_num(PAGE_WIDTH)} {_num(PAGE_HEIGHT)}] "
            f"/Resources << /Font << /F1 {_FONT} 0 R >> >> /Contents {stream} 0 R >>\nendobj\n"
            f"{stream} 0 obj\n<< /Length {len(packed)} /Filter /FlateDecode >>\nstream\n"
            ).encode() + packed + b"\nendstream\nendobj\n"


def _head() -> tuple[bytes, dict[int, int]]:
    parts = [b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n"]
    offsets = {}
    for number, body in ((_CATALOG, f"<< /Type /Catalog /Pages {_PAGES} 0 R >>"),
                         (_FONT, "<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica "
                                 "/Encoding /WinAnsiEncoding >>")):
        offsets[number] = sum(len(p) for p in parts)
        parts.append(f"{number} 0 obj\n{body}\nendobj\n".encode())
    return b"".join(parts), offsets


def volume_of(page_no: int, pages_per_file: int) -> int:
    return 1 + (page_no - 1) // pages_per_file


def first_page_of(volume_no: int, pages_per_file: int) -> int:
    return (volume_no - 1) * pages_per_file + 1


# --- fragment writer (executor side) ----------------------------------------------------

FRAGMENT_SCHEMA = ("volume_no int, first_page int, pages int, path string, "
                   "offsets_path string, bytes long")


def _fragment_writer(folder: str, pages_per_file: int, layout: Layout, cells: list[str]):
    schema = pa.schema([("volume_no", pa.int32()), ("first_page", pa.int32()),
                        ("pages", pa.int32()), ("path", pa.string()),
                        ("offsets_path", pa.string()), ("bytes", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        state = {"volume": None, "first": None, "pages": 0, "out": None, "offsets": [],
                 "size": 0, "tmp": None}
        page_rows: list[tuple[str, ...]] = []
        current_page = None

        def close_fragment():
            if state["out"] is None:
                return
            state["out"].close()
            name = f"v{state['volume']:0{FILE_DIGITS}d}-p{state['first']:012d}"
            final = storage.join(folder, name + ".frag")
            storage.promote(state["tmp"], final)
            offsets_uri = storage.join(folder, name + ".offsets")
            storage.write_chunks(offsets_uri, ["\n".join(map(str, state["offsets"])).encode()],
                                 storage.join(folder, "tmp"))
            done.append((state["volume"], state["first"], state["pages"], final, offsets_uri,
                         state["size"]))
            state.update(out=None, offsets=[], size=0, pages=0, tmp=None)

        def flush_page():
            nonlocal page_rows
            if current_page is None:
                return
            volume = volume_of(current_page, pages_per_file)
            if state["volume"] != volume:
                close_fragment()
            if state["out"] is None:
                state["volume"], state["first"] = volume, current_page
                state["tmp"] = storage.join(folder, "tmp", f".tmp-{uuid.uuid4().hex}")
                fs, tmp = storage.resolve(state["tmp"])
                fs.create_dir(tmp.rsplit("/", 1)[0], recursive=True)
                state["out"] = fs.open_output_stream(tmp)
            index = current_page - first_page_of(volume, pages_per_file)
            objects = _page_objects(index, render_page(current_page, page_rows, layout))
            page_part = objects.index(b"endobj\n") + len(b"endobj\n")
            state["offsets"] += [state["size"], state["size"] + page_part]
            state["out"].write(objects)
            state["size"] += len(objects)
            state["pages"] += 1
            page_rows = []

        for batch in batches:
            pages = batch.column("page_no").to_pylist()
            columns = [batch.column(c).to_pylist() for c in cells]
            for i, page in enumerate(pages):
                if page != current_page:
                    flush_page()
                    current_page = page
                page_rows.append(tuple((col[i] or "") for col in columns))
        flush_page()
        close_fragment()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*done)],
                                             schema=schema)

    return write


# --- volume assembly (executor side) ------------------------------------------------------


# Offsets in a document's table of objects have ten digits.
MOST_BYTES = 9_999_999_999


def _assemble_volume(target: str, fragments: list[tuple[int, int, str, str, int]],
                     staging: str | None, layout: Layout) -> int:
    """Write one document from ``(first_page, pages, path, offsets_path, bytes)``."""
    head, head_offsets = _head()
    pages_total = sum(f[1] for f in fragments)
    empty_page = None
    if pages_total == 0:
        empty_page = _page_objects(0, render_page(1, [], layout))
        pages_total = 1

    def chunks() -> Iterator[bytes]:
        position = len(head)
        yield head
        page_offsets: list[str] = []
        if empty_page is not None:
            split = empty_page.index(b"endobj\n") + len(b"endobj\n")
            page_offsets = [str(position), str(position + split)]
            position += len(empty_page)
            yield empty_page
        bases = []
        for _first, _pages, path, _offsets, size in fragments:
            bases.append(position)
            yield from storage.stream_file(path)
            position += size
        kids = " ".join(f"{_page_obj(i)} 0 R" for i in range(pages_total))
        pages_obj = (f"{_PAGES} 0 obj\n<< /Type /Pages /Kids [{kids}] /Count {pages_total} >>"
                     "\nendobj\n").encode()
        pages_offset = position
        yield pages_obj
        position += len(pages_obj)
        size = _FIRST_PAGE_OBJ + 2 * pages_total
        xref_offset = position
        if xref_offset > MOST_BYTES:
            raise ValueError(f"a document of {xref_offset} bytes can't be one file; write volumes instead")
        yield f"xref\n0 {size}\n0000000000 65535 f \n".encode()
        fixed = {**head_offsets, _PAGES: pages_offset}
        yield "".join(f"{fixed[n]:010d} 00000 n \n" for n in range(1, _FIRST_PAGE_OBJ)).encode()
        if empty_page is not None:
            yield "".join(f"{int(o):010d} 00000 n \n" for o in page_offsets).encode()
        for base, (_first, _pages, _path, offsets_path, _size) in zip(bases, fragments):
            relative = storage.read_bytes(offsets_path).decode().split()
            yield "".join(f"{base + int(o):010d} 00000 n \n" for o in relative).encode()
        yield (f"trailer\n<< /Size {size} /Root {_CATALOG} 0 R >>\nstartxref\n{xref_offset}\n"
               "%%EOF\n").encode()

    return storage.write_chunks(target, chunks(), staging)


def _volume_assembler(layout: Layout, staging: str | None):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                frags = sorted((f["first_page"], f["pages"], f["path"], f["offsets_path"],
                                f["bytes"]) for f in (row["fragments"] or []))
                size = _assemble_volume(row["target"], frags, staging, layout)
                yield pa.RecordBatch.from_pydict(
                    {"volume_no": [row["volume_no"]], "path": [row["target"]],
                     "pages": [sum(f[1] for f in frags) or 1], "bytes": [size]},
                    schema=pa.schema([("volume_no", pa.int32()), ("path", pa.string()),
                                      ("pages", pa.int32()), ("bytes", pa.int64())]))

    return assemble


def file_name(volume_no: int, stem: str = "volume") -> str:
    """``<stem>-<volume, zero-padded>.pdf``: names sort in volume order."""
    return f"{stem}-{volume_no:0{FILE_DIGITS}d}.pdf"


def write_documents(paged: DataFrame, cells: list[str], targets: dict[int, str] | str,
                    scratch: str, pages_per_file: int | None = None,
                    layout: Layout = DEFAULT_LAYOUT,
                    total_pages: int | None = None) -> list[tuple[int, str, int, int]]:
    """Render ``paged`` rows (``page_no``, ``line_no`` and text ``cells``) as PDF volumes.

    ``targets`` is either a folder (volumes are named by ``file_name``) or,
    when ``pages_per_file`` is None, the single document's object.  Fragments
    go below ``scratch``, a folder of this run that the caller removes.
    Returns ``(volume_no, path, pages, bytes)`` per volume in order.
    """
    spark = paged.sparkSession
    ship_package(spark)
    single = pages_per_file is None
    if total_pages is None:
        total_pages = paged.agg(F.max("page_no")).first()[0] or 0
    per_file = max(1, total_pages) if single else pages_per_file
    if per_file < 1:
        raise ValueError("pages_per_file must be at least 1")
    slots = max(1, min(-(-max(total_pages, 1) // 50),
                       spark.sparkContext.defaultParallelism * 4))
    ordered = (paged.select("page_no", "line_no", *cells)
               .repartitionByRange(slots, "page_no")
               .sortWithinPartitions("page_no", "line_no"))
    frags = ordered.mapInArrow(
        _fragment_writer(storage.join(scratch, "fragments"), per_file, layout, cells),
        FRAGMENT_SCHEMA).collect()
    volumes = max(1, -(-total_pages // per_file))
    by_volume: dict[int, list[dict]] = {v: [] for v in range(1, volumes + 1)}
    for f in frags:
        by_volume[f["volume_no"]].append(f.asDict())
    if single:
        names = {1: targets}
    else:
        names = {v: storage.join(targets, file_name(v)) for v in by_volume}
    plan = spark.createDataFrame(
        [(v, names[v], fl) for v, fl in sorted(by_volume.items())],
        "volume_no int, target string, fragments array<struct<volume_no:int, first_page:int, "
        "pages:int, path:string, offsets_path:string, bytes:long>>")
    plan = plan.repartition(max(1, min(volumes, spark.sparkContext.defaultParallelism * 4)),
                            "volume_no")
    result = plan.mapInArrow(_volume_assembler(layout, storage.join(scratch, "tmp")),
                             "volume_no int, path string, pages int, bytes long").collect()
    return sorted((tuple(r) for r in result), key=lambda r: r[0])


# --- reader -------------------------------------------------------------------------------

_OBJ = re.compile(rb"(\d+) 0 obj\n")
_TOKEN = re.compile(rb"\((?:\\.|[^\\)])*\)|[^\s()]+")


def _unescape(raw: bytes) -> str:
    out = bytearray()
    i = 1
    while i < len(raw) - 1:
        ch = raw[i]
        if ch == 0x5C and i + 1 < len(raw) - 1:
            out.append(raw[i + 1])
            i += 2
        else:
            out.append(ch)
            i += 1
    return out.decode("latin-1")


def _object_at(data: bytes, offset: int) -> bytes:
    end = data.index(b"endobj", offset)
    return data[offset:end]


def text_items(content: bytes) -> list[tuple[float, float, float, float, str]]:
    """``(size, gray, x, top, text)`` of every text drawn by a content stream.

    ``top`` is the text's top edge in points from the page top, the inverse of
    the writer's placement.
    """
    items = []
    stack: list[bytes] = []
    size = gray = x = baseline = 0.0
    for tok in _TOKEN.findall(content):
        if tok == b"Tf":
            size = float(stack[-1])
        elif tok == b"g":
            gray = float(stack[-1])
        elif tok == b"Tm":
            x, baseline = float(stack[-2]), float(stack[-1])
        elif tok == b"Tj":
            top = PAGE_HEIGHT - baseline - size * 0.8
            items.append((size, gray, x, top, _unescape(stack[-1])))
        if tok in (b"Tf", b"g", b"Tm", b"Tj", b"BT", b"ET", b"q", b"Q", b"m", b"l", b"S", b"w",
                   b"G"):
            stack = []
        else:
            stack.append(tok)
    return items


def stored_pages(data: bytes) -> Iterator[tuple[bytes, bool]]:
    """Every page's content stream as stored, in page-tree order, and whether it is compressed.

    Pages are found via the cross-reference table, whose offsets are checked.
    """
    start = int(data[data.rindex(b"startxref") + 9:].split()[0])
    lines = data[start:].split(b"\n")
    if lines[0].strip() != b"xref":
        raise ValueError("no cross-reference table at startxref")
    first, count = map(int, lines[1].split())
    offsets = {}
    for i in range(count):
        entry = lines[2 + i].split()
        if entry[2] == b"n":
            offsets[first + i] = int(entry[0])
    for number, offset in offsets.items():
        m = _OBJ.match(data, offset)
        if not m or int(m.group(1)) != number:
            raise ValueError(f"xref offset of object {number} is wrong")
    trailer = data[data.rindex(b"trailer"):]
    root = int(re.search(rb"/Root (\d+) 0 R", trailer).group(1))
    pages_ref = int(re.search(rb"/Pages (\d+) 0 R", _object_at(data, offsets[root])).group(1))
    kids = re.search(rb"/Kids \[([^\]]*)\]", _object_at(data, offsets[pages_ref])).group(1)
    for ref in re.findall(rb"(\d+) 0 R", kids):
        page = _object_at(data, offsets[int(ref)])
        content_ref = int(re.search(rb"/Contents (\d+) 0 R", page).group(1))
        start = offsets[content_ref]
        body_start = data.index(b"stream\n", start) + len(b"stream\n")
        head = data[start:body_start]
        length = int(re.search(rb"/Length (\d+)", head).group(1))
        yield data[body_start:body_start + length], b"/FlateDecode" in head


def _plain(content: bytes, compressed: bool) -> bytes:
    return zlib.decompress(content) if compressed else content


def read_pages(data: bytes) -> Iterator[bytes]:
    """Content streams of every page in page-tree order, via the xref table."""
    return itertools.starmap(_plain, stored_pages(data))


def table_cells(content: bytes, layout: Layout = DEFAULT_LAYOUT) -> list[tuple[str, ...]]:
    """Body rows of one page's table, top to bottom, as text cells."""
    rows: dict[float, dict[int, str]] = {}
    for size, gray, x, top, text in text_items(content):
        if size != layout.body_size or gray != 0:
            continue
        column = int((x - layout.margin_x) // layout.column_width)
        rows.setdefault(round(top, 1), {})[column] = text
    width = len(layout.headings)
    return [tuple(cells.get(i, "") for i in range(width))
            for _top, cells in sorted(rows.items())]


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for volume_no, path in zip(batch.column("volume_no").to_pylist(),
                                   batch.column("path").to_pylist()):
            pages = enumerate(stored_pages(storage.read_bytes(path)), start=1)
            while some := list(itertools.islice(pages, PAGES_PER_BATCH)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([volume_no] * len(some), pa.int32()),
                     pa.array([page for page, _ in some], pa.int32()),
                     pa.array([content for _, (content, _) in some], pa.binary()),
                     pa.array([compressed for _, (_, compressed) in some])],
                    names=["volume_no", "page_in_volume", "content", "compressed"])


def _spread_pages(spark: SparkSession, files: list[tuple[int, str]]) -> DataFrame:
    """The stored pages of each ``(volume_no, path)``, dealt to all cores.

    One task per document finds its pages; it neither unpacks nor reads them.
    """
    ship_package(spark)
    listing = spark.createDataFrame(files, "volume_no int, path string")
    return (listing.repartition(max(1, len(files)), "volume_no")
            .mapInArrow(_take_apart, "volume_no int, page_in_volume int, content binary, compressed boolean")
            .repartition(spark.sparkContext.defaultParallelism, "volume_no", "page_in_volume"))


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """``(volume_no, page_in_volume, content)`` of some pages at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_PER_BATCH):
            columns = [column.to_pylist() for column in batch.slice(start, PAGES_PER_BATCH).columns]
            yield [(volume_no, page, _plain(content, compressed))
                   for volume_no, page, content, compressed in zip(*columns)]


def _reader(layout: Layout):
    schema = pa.schema([("volume_no", pa.int32()), ("page_in_volume", pa.int32()),
                        ("line_no", pa.int32())]
                       + [(f"c{i}", pa.string()) for i in range(len(layout.headings))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _contents(batches):
            rows = [(volume_no, page, line, *cells) for volume_no, page, content in some
                    for line, cells in enumerate(table_cells(content, layout), start=1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], type=f.type)
                 for i, f in enumerate(schema)], schema=schema)

    return read


def read_documents(spark: SparkSession, files: list[tuple[int, str]],
                   layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Table cells of each ``(volume_no, path)``, read in parallel within documents too.

    Output: ``volume_no``, ``page_in_volume``, ``line_no`` and ``c0..`` per
    column, read through the cross-reference table and page tree.
    """
    ddl = ", ".join(["volume_no int", "page_in_volume int", "line_no int"]
                    + [f"c{i} string" for i in range(len(layout.headings))])
    return _spread_pages(spark, files).mapInArrow(_reader(layout), ddl)


def layout_items(spark: SparkSession, files: list[tuple[int, str]]) -> DataFrame:
    """Every drawn text of each document: page, size, gray, position and text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _contents(batches):
            rows = [(volume_no, page, *item) for volume_no, page, content in some for item in text_items(content)]
            names = ["volume_no", "page_in_volume", "font_size", "gray", "x", "top", "text"]
            yield pa.RecordBatch.from_pydict(
                {n: [r[i] for r in rows] for i, n in enumerate(names)},
                schema=pa.schema([("volume_no", pa.int32()), ("page_in_volume", pa.int32()),
                                  ("font_size", pa.float64()), ("gray", pa.float64()),
                                  ("x", pa.float64()), ("top", pa.float64()),
                                  ("text", pa.string())]))

    return _spread_pages(spark, files).mapInArrow(read, "volume_no int, page_in_volume int, font_size double, "
                                                        "gray double, x double, top double, text string")
