"""Conversations as training text, put together as whole columns of bytes.

Every turn becomes ``<role>``, its text and ``</turn>``.  A backslash is put before
every backslash and every ``<`` of a text, so a text can hold any control string
and still be read back.  Segment lengths and running offsets give the place of
every header, text and footer in one preallocated buffer, which becomes the
Arrow column of results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import columns
from ledgerline.session import ship_package

FOOTER = b"</turn>\n"
LEARNED_ROLE = "assistant"
_ESCAPED = np.zeros(256, bool)
_ESCAPED[[0x5C, 0x3C]] = True
_SCHEMA = "conv_id long, n_turns long, text string, learned array<struct<start:bigint,end:bigint>>"


def _escape(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column with a backslash before each special byte, and row offsets."""
    data, offsets = columns.text_buffer(column)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    special = _ESCAPED[data]
    shift = np.concatenate([[0], np.cumsum(special)])
    out = np.full(len(data) + shift[-1], 0x5C, np.uint8)
    out[np.arange(len(data)) + shift[1:]] = data
    return out, offsets + shift[offsets]


def _assemble(rows: pa.Table) -> pa.RecordBatch:
    """Whole conversations, sorted by ``conv_id`` and turn, as one text each."""
    ids = rows.column("conv_id").to_numpy()
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    roles = rows.column("role").combine_chunks()
    header = pc.binary_join_element_wise(pa.scalar("<"), _escaped_role(roles), pa.scalar(">"), "")
    parts = [columns.text_buffer(header), _escape(rows.column("text").combine_chunks())]
    lengths = np.stack([*(np.diff(o) for _, o in parts), np.full(len(ids), len(FOOTER))], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(ends[-1, -1], np.uint8)
    for k, (data, offsets) in enumerate(parts):
        shift = np.repeat(starts[:, k] - offsets[:-1], lengths[:, k])
        out[np.arange(offsets[0], offsets[-1]) + shift] = data[offsets[0]:offsets[-1]]
    out[starts[:, 2][:, None] + np.arange(len(FOOTER))] = np.frombuffer(FOOTER, np.uint8)
    bounds = np.append(starts[first, 0], len(out))
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())
    # Code points before each byte turn byte places into places in the text.
    points = np.concatenate([[0], np.cumsum(columns.STARTS_CODE_POINT[out])])
    learned = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(roles, LEARNED_ROLE), False)))
    conversation = np.searchsorted(first, learned, "right") - 1
    base = points[bounds[conversation]]
    spans = pa.StructArray.from_arrays([pa.array(points[starts[learned, 1]] - base),
                                        pa.array(points[ends[learned, 1]] - base)], ["start", "end"])
    at = np.searchsorted(conversation, np.arange(len(first) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(np.diff(np.append(first, len(ids)))), text,
         pa.ListArray.from_arrays(at, spans)], ["conv_id", "n_turns", "text", "learned"])


def _escaped_role(roles: pa.Array) -> pa.Array:
    """Roles with ``\\``, ``<`` and ``>`` escaped; a null role is empty."""
    return pc.replace_substring_regex(pc.fill_null(roles, ""), r"([\\<>])", r"\\\1")


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats complete conversations; the last one of a batch waits for the next batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        cut = int(np.searchsorted(ids, ids[-1]))
        if cut or (held and held[-1].column("conv_id")[-1].as_py() != ids[-1]):
            done = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            if done.num_rows:
                yield _assemble(done)
        held.append(batch.slice(cut))
    if held:
        yield _assemble(pa.Table.from_batches(held))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``n_turns``, ``text`` and ``learned``: the code-point spans of the
    assistant's texts, which a model should learn to write.

    Turns are in order of ``turn``, then of role and text, so repeated turns keep a
    fixed order.  Null roles and texts are empty, null turns come first, and rows
    without a ``conv_id`` are left out.  An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    ordered = (turns.where("conv_id is not null")
               .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, _SCHEMA)


def read_conversation(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, as they were."""
    turns, at = [], 0
    while at < len(text):
        role, at = _until(text, at + 1, ">")
        content, at = _until(text, at, "<")
        turns.append((role, content))
        at += len(FOOTER) - 1
    return turns


def _until(text: str, at: int, mark: str) -> tuple[str, int]:
    """The unescaped text up to the next bare ``mark``, and the place after it."""
    parts = []
    while True:
        stop, escape = text.index(mark, at), text.find("\\", at)
        if escape < 0 or stop < escape:
            return "".join([*parts, text[at:stop]]), stop + 1
        parts += [text[at:escape], text[escape + 1]]
        at = escape + 2


def unescape(text: str) -> str:
    """The original of an escaped text."""
    return _until(text + "<", 0, "<")[0]


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            turns = read_conversation(row["text"])
            learned = "".join(unescape(row["text"][s["start"]:s["end"]]) for s in row["learned"])
            found.append((row["conv_id"], len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                          len(learned), sha256(learned.encode()).hexdigest(), len(row["text"])))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        values = zip(*found, strict=True) if found else [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return checksums of what was read.

    ``turns_sha256`` covers all roles and texts, ``loss_sha256`` the text that a
    model should learn to write.
    """
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")
