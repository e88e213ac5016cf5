"""Reading on from a table whose files may be merged between reads.

A file source remembers the files that it has read, so rows that move into new files come
twice.  Here each row has an arrival number, and a stream remembers the last number it
read.  Numbers start at 1 and have no gaps; each file holds them in order.  A stream goes
only as far as no number is missing, so it never skips rows of an append that is half written.
Executors read the rows; only file footers are read on the driver, each once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.operators.numbering import number_rows
from ledgerline.session import ship_package
from ledgerline.sinks import storage

FORMAT = "numbered_rows"
NUMBER = "arrival_no"
ROWS_PER_FILE = 1_000_000


@dataclass
class Span(InputPartition):
    """A row group of a file, and the first and last number wanted of it."""

    file: str
    group: int
    first: int
    last: int


class _Reader(DataSourceStreamReader):
    def __init__(self, table: str, schema: T.StructType):
        self.table, self.schema = table, schema
        self.footers: dict[str, list[Span]] = {}

    def _spans(self) -> list[Span]:
        """All row groups by number."""
        self.footers = {file: self.footers.get(file) or _numbers(file)
                        for file in storage.list_files(self.table) if file.endswith(".parquet")}
        return sorted((span for spans in self.footers.values() for span in spans), key=lambda span: span.first)

    def initialOffset(self) -> dict:
        return {NUMBER: 0}

    def latestOffset(self) -> dict:
        last = 0
        for span in self._spans():
            if span.first != last + 1:
                break
            last = span.last
        return {NUMBER: last}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        first, last = start[NUMBER] + 1, end[NUMBER]
        return [Span(s.file, s.group, max(s.first, first), min(s.last, last)) for s in self._spans()
                if s.first <= last and s.last >= first]

    def read(self, partition: Span) -> Iterator:
        wanted = to_arrow_schema(self.schema)
        fs, path = storage.resolve(partition.file)
        with fs.open_input_file(path) as f:
            columns = list(dict.fromkeys([*wanted.names, NUMBER]))
            for batch in pq.ParquetFile(f).iter_batches(row_groups=[partition.group], columns=columns):
                number = batch.column(NUMBER)
                kept = batch.filter(pc.and_(pc.greater_equal(number, partition.first), pc.less_equal(number, partition.last)))
                yield kept.select(wanted.names).cast(wanted)


def _numbers(file: str) -> list[Span]:
    """The row groups of a file with their first and last number."""
    fs, path = storage.resolve(file)
    with fs.open_input_file(path) as f:
        footer = pq.read_metadata(f)
    place = footer.schema.names.index(NUMBER)
    ranges = [(i, footer.row_group(i).column(place).statistics) for i in range(footer.num_row_groups)
              if footer.row_group(i).num_rows]
    return [Span(file, i, found.min, found.max) for i, found in ranges]


class NumberedRows(DataSource):
    """The source ``numbered_rows``: ``path`` is a table that ``append`` or ``merge_files`` wrote."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _Reader(self.options["path"], schema)


def stream(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` as a stream.  A restart may name another folder with the same rows."""
    ship_package(spark)
    spark.dataSource.register(NumberedRows)
    return spark.readStream.format(FORMAT).schema(schema).load(table)


def append(rows: DataFrame, table: str, order: list[Column]) -> None:
    """Add ``rows`` after those in ``table``, numbered in ``order``.  One writer at a time."""
    spark = rows.sparkSession
    last = spark.read.parquet(table).agg(F.max(NUMBER)).first()[0] or 0 if storage.exists(table) else 0
    numbered = number_rows(rows, order, NUMBER).df.withColumn(NUMBER, F.col(NUMBER) + last)
    numbered.select(*rows.columns, NUMBER).write.mode("append").parquet(table)


def merge_files(spark: SparkSession, table: str, merged: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the rows of ``table`` to the new folder ``merged``, in files of about ``rows_per_file`` rows.

    The old folder stays as it is for streams that still read it.
    """
    rows = spark.read.parquet(table)
    files = max(1, -(-rows.count() // rows_per_file))
    rows.repartitionByRange(files, NUMBER).sortWithinPartitions(NUMBER).write.parquet(merged)
