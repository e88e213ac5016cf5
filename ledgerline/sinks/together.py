"""Publishing several objects together, as a Spark data source.

A row is a chunk of an object: its key below the storage root, and bytes.  Rows of a
key come in order and in one partition.  Tasks write whole objects into the run's
staging folder.  Only when every task is done are they moved onto their keys; if the
run fails before that, or a move fails, every earlier object is as it was.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from ledgerline.session import scratch_dir, ship_package
from ledgerline.sinks import storage

FORMAT = "objects_together"
CHUNKS = "key string, content binary"


@dataclass
class Staged(WriterCommitMessage):
    """Objects that a task has written: their keys and where they lie."""

    objects: list[tuple[str, str]]


class _Writer(DataSourceArrowWriter):
    def __init__(self, root: str, staging: str):
        self.root, self.staging = root, staging

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Staged:
        chunks = (row for batch in iterator for row in zip(
            batch.column("key").to_pylist(), batch.column("content").to_pylist(), strict=True))
        held: list[tuple[str, str]] = []
        following = next(chunks, None)
        while following is not None:
            key = following[0]

            def content() -> Iterable[bytes]:
                nonlocal following
                while following is not None and following[0] == key:
                    yield following[1]
                    following = next(chunks, None)

            # Each attempt has names of its own, so a retried task can't mix with its first try.
            path = storage.join(self.staging, storage.unique_name(key))
            storage.write_chunks(path, content())
            held.append((key, path))
        return Staged(held)

    def commit(self, messages: list[Staged | None]) -> None:
        objects = [staged for message in messages if message for staged in message.objects]
        keys = [key for key, _ in objects]
        if len(set(keys)) < len(keys):
            raise ValueError(f"an object came from more than one partition: {sorted(keys)}")
        before = {}
        for key in keys:
            target = storage.join(self.root, key)
            if storage.exists(target):
                before[key] = storage.join(self.staging, "before", storage.unique_name(key))
                storage.write_chunks(before[key], storage.stream_file(target))
        moved = []
        try:
            for key, path in objects:
                moved.append(key)
                storage.promote(path, storage.join(self.root, key))
        except Exception:
            for key in moved:
                if key in before:
                    storage.promote(before[key], storage.join(self.root, key))
                else:
                    storage.remove_object(storage.join(self.root, key))
            raise
        finally:
            storage.remove_run_folder(self.staging)

    def abort(self, messages: list[Staged | None]) -> None:
        storage.remove_run_folder(self.staging)


class ObjectsTogether(DataSource):
    """Options: ``root`` to publish below, and ``staging``, a new folder of this run."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return CHUNKS

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["root"], self.options["staging"])


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, path in zip(batch.column("key").to_pylist(), batch.column("path").to_pylist(), strict=True):
            for content in storage.stream_file(path):
                yield pa.RecordBatch.from_pydict({"key": [key], "content": pa.array([content], pa.binary())})


def stored_chunks(spark: SparkSession, objects: list[tuple[str, str]]) -> DataFrame:
    """Chunks of finished objects, given as keys and paths; each object is read by one task."""
    ship_package(spark)
    return (spark.createDataFrame(objects, "key string, path string").repartition(max(len(objects), 1), "key")
            .mapInArrow(_chunks, CHUNKS))


def publish(chunks: DataFrame, root: str) -> None:
    """Put all objects in ``chunks`` below ``root``, or none of them."""
    spark = chunks.sparkSession
    ship_package(spark)
    spark.dataSource.register(ObjectsTogether)
    (chunks.write.format(FORMAT).mode("append").option("root", root)
     .option("staging", scratch_dir(spark, "together")).save())
