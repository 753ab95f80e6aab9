"""Conversations as training text, with a mask of what the model learns to say.

Each turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break. Control strings
inside roles and texts, also those of other common templates, are made harmless by a backslash
after their first character; one more is added where some stand already, so that taking one
away gives back exactly what was there.

Turns are put together by column, not one by one: from the lengths of all segments follow the
places where they go, and whole columns are copied into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>\n"
CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\]"
TURN = re.compile(rb"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)
ESCAPED = re.compile(rb"([<\[]\\*)\\(" + CONTROL.encode() + rb")")
LEARNT = "assistant"


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.fill_null(""), r"([<\[]\\*)(" + CONTROL + ")", r"\1\\\2")


def unescape(part: bytes) -> bytes:
    return ESCAPED.sub(rb"\1\2", part)


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one after the other, and where each value starts."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return content, offsets - offsets[0]


def _assemble(turns: pa.Table) -> pa.RecordBatch:
    """One row for each conversation of a table of turns in order."""
    turns = turns.combine_chunks()
    conv = turns["conv"].chunk(0)
    roles, role_at = _content(_escape(turns["role"].chunk(0)))
    texts, text_at = _content(_escape(turns["text"].chunk(0)))
    sizes = np.stack([np.full(len(conv), len(START)), np.diff(role_at), np.full(len(conv), len(MIDDLE)),
                      np.diff(text_at), np.full(len(conv), len(END))], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    starts = ends - sizes
    buffer = np.empty(int(ends[-1, -1]), np.uint8)
    for column, fixed in ((0, START), (2, MIDDLE), (4, END)):
        buffer[starts[:, column, None] + np.arange(len(fixed))] = np.frombuffer(fixed, np.uint8)
    for column, content, at in ((1, roles, role_at), (3, texts, text_at)):
        buffer[np.repeat(starts[:, column] - at[:-1], np.diff(at)) + np.arange(len(content))] = content

    ids = conv.to_numpy()
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    offsets = np.concatenate([starts[first, 0], ends[-1:, -1]]).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(buffer))
    learnt = np.flatnonzero(pc.equal(turns["role"].chunk(0), LEARNT).fill_null(False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, learnt, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[learnt, 3] - offsets[owner]), pa.array(sizes[learnt, 3])], ["start", "length"])
    bounds = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
    return pa.record_batch({"conv": ids[first], "formatted": formatted,
                            "loss_spans": pa.ListArray.from_arrays(pa.array(bounds), spans)})


def format_conversations(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """One row (conv, formatted, loss_spans) for each conversation.

    Turns are ordered by number; equal numbers by role and text; those without a number come first. Null
    roles and texts are empty. ``loss_spans`` are the bytes of ``formatted`` that hold what the assistant says.
    Rows without a conversation id are left out. A conversation is one value of the
    result, so it must fit in a task; others never need to be in memory with it.
    """
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"),
        F.col(text).cast("string").alias("text"))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv").to_numpy()
            last = int(np.searchsorted(ids, ids[-1]))  # the last conversation may go on
            if held and (last or held[-1].column("conv")[0].as_py() != ids[0]):
                yield _assemble(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif last:
                yield _assemble(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield _assemble(pa.Table.from_batches(held))

    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
    return ordered.mapInArrow(whole, "conv long, formatted string, loss_spans array<struct<start: long, length: long>>"
                              ).withColumnRenamed("conv", conv)
