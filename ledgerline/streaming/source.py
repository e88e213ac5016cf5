"""The request queue as a stream.

Requests land as Parquet files in a queue folder.  The stream reads them with
the declared request schema (never inferred, so a file with a drifting schema
fails instead of silently changing column types) and at most
``max_files_per_trigger`` new files per micro-batch, so a backlog is worked
off in bounded batches instead of one huge one.  Progress lives in the
query's checkpoint, so a restarted query starts from the first file it has
not committed.

A stored table file (``<root>/report_requests.parquet``) can also be served:
the file source lists folders, so the stream reads the file's folder with a
glob that admits only that file name.
"""

from __future__ import annotations

import posixpath

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import share_store_settings
from ledgerline.sinks import storage
from ledgerline.sources.schemas import REPORT_REQUESTS
from ledgerline.sources.tables import table_path

DEFAULT_MAX_FILES_PER_TRIGGER = 64


def request_stream(spark: SparkSession, location: str,
                   max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming frame of requests from a queue folder or a single Parquet file."""
    return table_stream(spark, location, REPORT_REQUESTS, max_files_per_trigger)


def table_stream(spark: SparkSession, location: str, schema: T.StructType,
                 max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming frame of a growing table: a folder of parts or a single Parquet file."""
    share_store_settings(spark)
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    fs, path = storage.resolve(location)
    if fs.get_file_info(path).type == pafs.FileType.File:
        folder, name = posixpath.split(location.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def stored_request_stream(spark: SparkSession, root: str,
                          max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream of the ``report_requests`` table stored below ``root``."""
    return request_stream(spark, table_path(root, "report_requests"), max_files_per_trigger)
