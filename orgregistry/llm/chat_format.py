"""Conversations as single training strings with a loss mask.

Template: an assistant turn is its text and ``</s>``; any other turn is
``[INST] role``, a line break, the text and `` [/INST]``. Control strings inside roles and
texts get one more backslash after their first character, which reading takes away again,
so every conversation can be read back exactly.

Formatting is columnar: the escaped texts of a batch stay one byte buffer, numpy computes
the length of every segment and its place in the output, and headers, texts and footers
are scattered into one preallocated buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_OPEN, _CLOSE, _END = "[INST] ", " [/INST]", "</s>"
_ESCAPE = (r"([<\[])(\\*(?:/s>|/?INST\]))", r"\1\\\2")
_UNESCAPE = (r"([<\[])\\(\\*(?:/s>|/?INST\]))", r"\1\2")

FORMATTED_SCHEMA = "formatted string, loss array<struct<start:bigint,end:bigint>>"


def _buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and the ends of its elements."""
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def _scatter(target: np.ndarray, places: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy element ``i`` of ``data`` to ``places[i]``."""
    lengths = np.diff(offsets)
    target[np.repeat(places - offsets[:-1], lengths) + np.arange(len(data))] = data


def _escaped(strings: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(strings, ""), *_ESCAPE)


def _assemble(roles: pa.Array, texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Format turns in order; ``groups`` holds the index of the first turn of each
    conversation. Loss spans count UTF-8 bytes of the formatted string."""
    speaks = np.array(pc.equal(pc.fill_null(roles, ""), ASSISTANT), dtype=bool)
    role = pc.replace_substring(pc.replace_substring(_escaped(roles), "%", "%25"), "\n", "%0A")
    header = pc.if_else(pa.array(speaks), "", pc.binary_join_element_wise(_OPEN, role, "\n", ""))
    footer = pc.if_else(pa.array(speaks), _END, _CLOSE)
    segments = [_buffer(part) for part in (header, _escaped(texts), footer)]
    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    ends = np.cumsum(lengths).reshape(-1, 3)
    places = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for i, (data, offsets) in enumerate(segments):
        _scatter(out, places[:, i], data, offsets)
    first = places[groups, 0]
    string_offsets = np.append(first, len(out)).astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), len(groups), [None, pa.py_buffer(string_offsets), pa.py_buffer(out)])
    base = np.repeat(first, np.diff(np.append(groups, len(speaks))))
    spans = pa.StructArray.from_arrays([pa.array((places[:, 1] - base)[speaks]), pa.array((ends[:, 1] - base)[speaks])],
                                       ["start", "end"])
    before = np.append(0, np.cumsum(speaks))
    loss = pa.ListArray.from_arrays(pa.array(before[np.append(groups, len(speaks))], pa.int32()), spans)
    return formatted.cast(pa.string()), loss


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns in, one row per conversation out; the last conversation of a batch
    waits for the next batch, which may continue it."""
    waiting: list[pa.RecordBatch] = []

    def finish(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        conv = table.column(0).combine_chunks() if table.num_rows else None
        groups = _firsts(conv)
        formatted, loss = _assemble(table["role"].combine_chunks(), table["text"].combine_chunks(), groups)
        return pa.RecordBatch.from_arrays([conv.take(pa.array(groups)), formatted, loss],
                                          [table.schema.names[0], "formatted", "loss"])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(_firsts(batch.column(0))[-1])
        if last or (waiting and waiting[-1].column(0)[-1] != batch.column(0)[0]):
            done = [*waiting, batch.slice(0, last)]
            yield finish(pa.Table.from_batches([b for b in done if b.num_rows]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield finish(pa.Table.from_batches(waiting))


def _firsts(keys: pa.Array) -> np.ndarray:
    """Indexes where a new key begins in a sorted array; nulls are one key."""
    codes = np.asarray(keys.dictionary_encode(null_encoding="encode").indices)
    return np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``.

    ``loss`` lists the byte ranges of the assistant's (escaped) texts. Turns are ordered by
    their number, equal numbers by role and text, nulls first; null roles and texts are
    empty, repeated rows are repeated turns, and rows with a null id form one
    conversation. A conversation must fit in one string, so it is formatted by one task.
    """
    rows = turns.select(id_column, F.col(turn_column).alias("turn"), F.col(role_column).alias("role"),
                        F.col(text_column).alias("text"))
    kind = turns.schema[id_column].dataType.simpleString()
    ordered = rows.repartition(id_column).sortWithinPartitions(id_column, "turn", "role", "text")
    return ordered.select(id_column, "role", "text").mapInArrow(_format_batches, f"`{id_column}` {kind}, {FORMATTED_SCHEMA}")


def _plain(text: str) -> str:
    return re.sub(*_UNESCAPE, text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith(_OPEN, at):
            line, end = formatted.index("\n", at), formatted.index(_CLOSE, at)
            role = _plain(formatted[at + len(_OPEN):line].replace("%0A", "\n").replace("%25", "%"))
            turns.append((role, _plain(formatted[line + 1:end])))
            at = end + len(_CLOSE)
        else:
            end = formatted.index(_END, at)
            turns.append((ASSISTANT, _plain(formatted[at:end])))
            at = end + len(_END)
    return turns


def read_loss_texts(formatted: str, loss: list[dict[str, int]]) -> list[str]:
    """The unescaped texts under the loss mask, in order."""
    data = formatted.encode()
    return [_plain(data[span["start"]:span["end"]].decode()) for span in loss]
