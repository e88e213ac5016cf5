"""Line-oriented artifacts: one object at a fixed key, or ordered parts.

Both take ``(row_no, line)`` rows that are range-partitioned and sorted by
``row_no`` (as ``number_rows`` leaves them), so every task holds one contiguous
block of lines.  Tasks write their block in parallel; a single object is then
assembled by a byte copy of the blocks in order, after the header.

Every line ends with a newline, the last one included.  An empty result gives
the header alone (object) or one header-only part (parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import scratch_dir
from ledgerline.sinks import parts, storage


def write_object(lines: DataFrame, target: str, header: str | None = None,
                 staging: str | None = None) -> int:
    """Write ``lines`` as one object at ``target``, replacing any earlier one.

    Blocks are written below a fresh staging folder of this run, then copied
    in row order into a temporary object that is moved onto ``target``.  The
    staging folder is removed afterwards.  Returns the object's length.
    """
    spark: SparkSession = lines.sparkSession
    own_staging = staging is None
    staging = staging or scratch_dir(spark, "text-object")
    try:
        written = parts.write_line_parts(lines, storage.join(staging, "blocks"), ".txt",
                                         header=None, staging=storage.join(staging, "tmp"))
        pieces: list[tuple[str, str | bytes]] = []
        if header is not None:
            pieces.append(("bytes", header + "\n"))
        pieces += [("file", part) for part, _first, _rows, _bytes in written]
        return parts.assemble_object(spark, target, pieces, storage.join(staging, "tmp"))
    finally:
        if own_staging:
            storage.remove_run_folder(staging)


def write_parts(lines: DataFrame, folder: str, suffix: str, header: str | None = None,
                staging: str | None = None) -> list[tuple[str, int, int, int]]:
    """Write ``lines`` as ordered parts ``part-<first row><suffix>`` in ``folder``.

    ``folder`` must not hold parts yet: parts of an earlier, larger run would
    otherwise stay beside the new ones and be read as data.  Use a new folder
    per run.  ``header`` starts every part.  Returns ``(part, first_row, rows,
    bytes)`` per part in row order.
    """
    if any(name.rsplit("/", 1)[-1].startswith("part-") for name in storage.list_files(folder)):
        raise FileExistsError(f"{folder} already holds parts; write each run to a new folder")
    written = parts.write_line_parts(lines, folder, suffix, header=header, staging=staging)
    if written:
        return written
    only = storage.join(folder, parts.part_name(1, suffix))
    size = storage.write_chunks(only, [((header + "\n") if header is not None else "").encode()],
                                staging)
    return [(only, 1, 0, size)]
