"""Typed reads of the report tables.

Every read goes through ``read_table``: the schema in each file's own footer is
compared with the declared schema first, so a column that is missing or retyped
in any part fails with its name instead of turning into a column of nulls.  The
data is then read with the declared schema, which keeps projection and filter
pushdown intact: a report that needs three columns scans three columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.session import share_store_settings, ship_package
from ledgerline.sinks import storage
from ledgerline.sources.schemas import REPORT_INPUT_COLUMNS, TABLES


# Most files whose footers the driver reads by itself.
DRIVER_FOOTERS = 32

# Per table path: the state of its files and the schemas found in them.
_SEEN: dict[str, tuple[int, list[T.StructType]]] = {}


class SchemaMismatch(ValueError):
    """A table lacks a column the job reads, or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _data_files(path: str) -> tuple[pafs.FileInfo, ...]:
    """The Parquet files of a table stored as one file or as a folder of parts."""
    fs, local = storage.resolve(path)
    info = fs.get_file_info(local)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"there is no table at {path}")
    if info.type == pafs.FileType.File:
        return (info,)
    found = fs.get_file_info(pafs.FileSelector(local, recursive=True))
    below = [(i, i.path[len(local):].strip("/").split("/")) for i in found]
    return tuple(i for i, names in below if i.type == pafs.FileType.File
                 and not any(n.startswith(("_", ".")) for n in names))


def _footers(table: str):
    """Task that reads the stored schema of each named file of ``table``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = storage.resolve(table)
        for batch in batches:
            schemas = {_footer(fs, path) for path in batch.column("path").to_pylist()}
            yield pa.RecordBatch.from_pydict({"schema": sorted(schemas)},
                                             schema=pa.schema([("schema", pa.string())]))

    return read


def _footer(fs: pafs.FileSystem, path: str) -> str:
    with fs.open_input_file(path) as f:
        return from_arrow_schema(pq.read_schema(f), prefer_timestamp_ntz=True).json()


def stored_schemas(spark: SparkSession, root: str, name: str) -> list[T.StructType]:
    """The different schemas in the footers of all files of the table, usually one.

    Footers of a few files are read on the driver, which avoids a job each time
    a plan is built; those of a larger folder are read by executors, and only
    the different schemas come back.  They are kept until a file changes.
    Columns that the folder names hold are added with the type Spark gives them.
    """
    share_store_settings(spark)
    path = table_path(root, name)
    files = _data_files(path)
    state = hash(tuple((i.path, i.size, i.mtime_ns) for i in files))
    if _SEEN.get(path, (None,))[0] == state:
        return _SEEN[path][1]
    if len(files) <= DRIVER_FOOTERS:
        fs, _ = storage.resolve(path)
        texts = {_footer(fs, i.path) for i in files}
    else:
        ship_package(spark)
        paths = spark.createDataFrame([(i.path,) for i in files], "path string")
        found = paths.repartition(-(-len(files) // DRIVER_FOOTERS)).mapInArrow(
            _footers(path), "schema string")
        texts = {r["schema"] for r in found.distinct().collect()}
    schemas = [T.StructType.fromJson(json.loads(t)) for t in sorted(texts)]
    if any("=" in i.path[len(storage.resolve(path)[1]):] for i in files):
        whole = spark.read.parquet(path).schema
        schemas = [T.StructType(s.fields + [f for f in whole.fields if f.name not in s.names
                                            and f"/{f.name}=" in files[0].path])
                   for s in schemas]
    _SEEN[path] = (state, schemas)
    return schemas


def _found_type(schemas: list[T.StructType], column: str,
                required: T.DataType) -> T.DataType | None:
    """The column's type in all files; the odd one if a file differs, null if one lacks it."""
    types = [s[column].dataType if column in s.names else None for s in schemas]
    if not types or None in types:
        return None
    return next((t for t in types if t != required), required)


def _check(found: list[T.StructType], wanted: T.StructType, name: str) -> None:
    problems = []
    for field in wanted.fields:
        have = _found_type(found, field.name, field.dataType)
        if have is None:
            problems.append(f"{name}.{field.name} is missing")
        elif have != field.dataType:
            problems.append(
                f"{name}.{field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema.

    ``columns`` narrows both the check and the read to the columns a job uses,
    so a table may carry extra or unrelated columns.
    """
    declared = TABLES[name]
    if columns is not None:
        declared = T.StructType([declared[c] for c in columns])
    _check(stored_schemas(spark, root, name), declared, name)
    return spark.read.schema(declared).parquet(table_path(root, name))


def input_schema_checks(spark: SparkSession, root: str) -> list[tuple]:
    """One tuple per column the reports read: table, column, required, found, ok."""
    found_by_table: dict[str, list[T.StructType]] = {}
    rows = []
    for table, column, required in REPORT_INPUT_COLUMNS:
        if table not in found_by_table:
            try:
                found_by_table[table] = stored_schemas(spark, root, table)
            except FileNotFoundError:  # an absent table has no columns
                found_by_table[table] = []
        found = _found_type(found_by_table[table], column, required)
        found_type = found.simpleString() if found is not None else None
        rows.append((table, column, required.simpleString(), found_type,
                     found_type == required.simpleString()))
    return rows


def check_input_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The column checks as a DataFrame (see ``input_schema_checks``)."""
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("required_type", T.StringType(), False),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("ok", T.BooleanType(), False),
    ])
    return spark.createDataFrame(input_schema_checks(spark, root), schema)


def require_report_inputs(spark: SparkSession, root: str,
                          tables: tuple[str, ...] | None = None) -> None:
    """Stop with an error naming every failed column before a report runs."""
    failed = [r for r in input_schema_checks(spark, root)
              if not r[4] and (tables is None or r[0] in tables)]
    if failed:
        detail = "; ".join(
            f"{t}.{c} is {'missing' if f is None else f}, expected {req}"
            for t, c, req, f, _ in failed)
        raise SchemaMismatch(f"report inputs do not match: {detail}")
