"""Objects published together: all of a run, or none."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.sinks import storage, together


def published(root) -> dict[str, bytes]:
    return {str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()}


def chunks(spark, objects: dict[str, list[bytes]]):
    rows = [(key, content) for key, parts in objects.items() for content in parts]
    return spark.createDataFrame(rows, together.CHUNKS).coalesce(1)


def test_objects_replace_earlier_ones(spark, tmp_path):
    together.publish(chunks(spark, {"a/1.txt": [b"old"], "b.txt": [b"kept"]}), str(tmp_path))
    together.publish(chunks(spark, {"a/1.txt": [b"new ", b"text"], "c.txt": [b""]}), str(tmp_path))
    assert published(tmp_path) == {"a/1.txt": b"new text", "b.txt": b"kept", "c.txt": b""}


def test_failed_run_changes_nothing(spark, tmp_path):
    together.publish(chunks(spark, {"a.txt": [b"old"]}), str(tmp_path))
    # One partition's object is complete when another partition fails.
    rows = chunks(spark, {"a.txt": [b"new"]}).union(chunks(spark, {"b.txt": [b"x"]}).withColumn(
        "content", F.when(F.col("key") == "b.txt", F.raise_error(F.lit("made to fail"))).otherwise(F.col("content"))))
    with pytest.raises(Exception, match="made to fail"):
        together.publish(rows, str(tmp_path))
    assert published(tmp_path) == {"a.txt": b"old"}


def test_failed_move_restores_earlier_objects(tmp_path, monkeypatch):
    root, staging = tmp_path / "root", tmp_path / "staging"
    for path, content in ((root / "a.txt", "old"), (staging / "1", "new"), (staging / "2", "new")):
        path.parent.mkdir(exist_ok=True)
        path.write_text(content)
    move = storage.promote

    def fail_on_second(source, target):
        if source.endswith("/2"):
            raise OSError("made to fail")
        move(source, target)

    monkeypatch.setattr(storage, "promote", fail_on_second)
    writer = together.ObjectsTogether({"root": str(root), "staging": str(staging)}).writer(None, False)
    with pytest.raises(OSError, match="made to fail"):
        writer.commit([together.Staged([("a.txt", str(staging / "1"))]), together.Staged([("b.txt", str(staging / "2"))])])
    assert published(root) == {"a.txt": b"old"}
    assert not staging.exists()
