"""Schema checks of every part, object-store paths, moves between file systems, checkpoints."""

from __future__ import annotations

import gc
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs as pafs

from ledgerline.session import checkpointed, shared_dir
from ledgerline.sinks import storage
from ledgerline.sources import tables


def _lines_folder(root, parts: int, broken: int | None):
    """An ``order_lines`` folder in which one part may lack its discounts."""
    folder = root / "order_lines.parquet"
    folder.mkdir()
    money = pa.decimal128(15, 2)
    for n in range(parts):
        columns = {"l_orderkey": pa.array([n], pa.int64()),
                   "l_discount": pa.array([None], money)}
        if n == broken:
            del columns["l_discount"]
        pq.write_table(pa.table(columns), folder / f"part-{n}.parquet")
    return str(root)


@pytest.mark.parametrize("parts", [3, tables.DRIVER_FOOTERS + 1])
def test_column_missing_from_one_part_is_an_error(spark, tmp_path, parts):
    root = _lines_folder(tmp_path, parts, broken=parts - 1)
    with pytest.raises(tables.SchemaMismatch, match="l_discount is missing"):
        tables.read_table(spark, root, "order_lines", ["l_orderkey", "l_discount"])
    assert tables.read_table(spark, root, "order_lines", ["l_orderkey"]).count() == parts


def test_changed_part_is_checked_again(spark, tmp_path):
    root = _lines_folder(tmp_path, 2, broken=None)
    assert tables.read_table(spark, root, "order_lines", ["l_orderkey", "l_discount"]).count() == 2
    pq.write_table(pa.table({"l_orderkey": pa.array([9], pa.int64())}),
                   tmp_path / "order_lines.parquet" / "part-9.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, root, "order_lines", ["l_orderkey", "l_discount"])


def test_object_store_paths_use_the_session_settings(monkeypatch):
    # Made-up address and keys; no connection is opened.
    monkeypatch.setenv("AWS_ENDPOINT_URL", "http://store.example:9000")
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "made-up-key")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "made-up-secret")
    fs, path = storage.resolve("s3a://bucket/tables/buyers.parquet")
    assert (fs.type_name, path) == ("s3", "bucket/tables/buyers.parquet")
    assert fs == pafs.S3FileSystem(region="us-east-1", endpoint_override="store.example:9000",
                                   scheme="http", access_key="made-up-key",
                                   secret_key="made-up-secret")


def test_object_moves_between_file_systems(monkeypatch, tmp_path):
    other = pafs.SubTreeFileSystem(str(tmp_path / "other"), pafs.LocalFileSystem())
    plain = storage.resolve
    monkeypatch.setattr(storage, "resolve", lambda uri: (other, uri.removeprefix("other://"))
                        if uri.startswith("other://") else plain(uri))
    (tmp_path / "other").mkdir()
    for content in (b"first", b"second"):
        storage.write_chunks("other://csv/3.csv", [content], staging=str(tmp_path / "staging"))
        assert (tmp_path / "other/csv/3.csv").read_bytes() == content
    assert os.listdir(tmp_path / "other/csv") == ["3.csv"]
    assert os.listdir(tmp_path / "staging") == []


def test_checkpoint_files_go_with_the_rows_that_used_them(spark):
    def stored():
        return {d for d in os.listdir(shared_dir(spark)) if d.startswith("rdd-")}

    before = stored()
    rows = checkpointed(spark.range(10).toDF("id"))
    added = stored() - before
    assert rows.count() == 10 and added
    del rows
    for _ in range(30):
        gc.collect()
        spark._jvm.System.gc()
        if not added & stored():
            return
        time.sleep(0.5)
    raise AssertionError("checkpoint files are still there")
