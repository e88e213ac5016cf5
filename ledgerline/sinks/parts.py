"""Ordered parts written on executors, and their assembly into one object.

Report rows arrive numbered and range-partitioned: every partition holds one
contiguous run of row numbers, sorted.  Each task renders its rows into one
part named after its first row number, so name order is row order.  Rendering
of each line happens JVM-side (string expressions); the Python task only
writes bytes, batch by batch, through Arrow.

A single-object report is then assembled by one task that streams the parts,
in name order, into the final object.  That task copies bytes with bounded
memory; the sorting, joining and formatting have all run in parallel before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import ship_package
from ledgerline.sinks import storage

PART_META_SCHEMA = "part string, first_row long, rows long, bytes long"
PART_DIGITS = 12


def part_name(first_row: int, suffix: str) -> str:
    """``part-<first row, zero-padded><suffix>``: names sort in row order."""
    return f"part-{first_row:0{PART_DIGITS}d}{suffix}"


def _line_part_writer(folder: str, suffix: str, header: str | None, staging: str | None):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        rows = 0
        tmp_uri = None
        out = None
        fs = None
        written = 0
        try:
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                lines = batch.column("line").to_pylist()
                if first is None:
                    first = batch.column("row_no")[0].as_py()
                    tmp_uri = storage.join(staging or folder, f".tmp-{uuid.uuid4().hex}")
                    fs, tmp_path = storage.resolve(tmp_uri)
                    fs.create_dir(tmp_path.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(tmp_path)
                    if header is not None:
                        data = (header + "\n").encode("utf-8")
                        out.write(data)
                        written += len(data)
                data = ("\n".join(lines) + "\n").encode("utf-8")
                out.write(data)
                written += len(data)
                rows += len(lines)
        finally:
            if out is not None:
                out.close()
        if first is None:
            return
        final = storage.join(folder, part_name(first, suffix))
        storage.promote(tmp_uri, final)
        yield pa.RecordBatch.from_pydict(
            {"part": [final], "first_row": [first], "rows": [rows], "bytes": [written]},
            schema=pa.schema([("part", pa.string()), ("first_row", pa.int64()),
                              ("rows", pa.int64()), ("bytes", pa.int64())]))

    return write


def write_line_parts(lines: DataFrame, folder: str, suffix: str, header: str | None = None,
                     staging: str | None = None) -> list[tuple[str, int, int, int]]:
    """Write ``(row_no, line)`` rows as ordered text parts under ``folder``.

    ``lines`` must be range-partitioned and sorted by ``row_no``.  ``header``,
    when given, starts every part.  Returns ``(part, first_row, rows, bytes)``
    per written part, in row order (one entry per non-empty partition).
    """
    spark = lines.sparkSession
    ship_package(spark)
    meta = lines.select("row_no", "line").mapInArrow(
        _line_part_writer(folder, suffix, header, staging), PART_META_SCHEMA)
    return sorted((tuple(r) for r in meta.collect()), key=lambda r: r[1])


def _assembler(target: str, pieces: list[tuple[str, str]], staging: str | None):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            pass

        def chunks():
            for kind, value in pieces:
                if kind == "bytes":
                    yield value.encode("utf-8") if isinstance(value, str) else value
                else:
                    yield from storage.stream_file(value)

        size = storage.write_chunks(target, chunks(), staging)
        yield pa.RecordBatch.from_pydict({"target": [target], "bytes": [size]})

    return assemble


def assemble_object(spark: SparkSession, target: str, pieces: list[tuple[str, str | bytes]],
                    staging: str | None = None) -> int:
    """Stream ``pieces`` into one object at ``target`` in one executor task.

    A piece is ``("bytes", literal)`` or ``("file", uri)``.  The object is
    written under a temporary name and moved onto ``target`` when complete.
    Returns its length.
    """
    ship_package(spark)
    one = spark.range(1).repartition(1)
    result = one.mapInArrow(_assembler(target, pieces, staging), "target string, bytes long")
    return int(result.collect()[0]["bytes"])
