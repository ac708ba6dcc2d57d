"""Conversations as single training texts, with the spans to learn from.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings
inside roles and texts get a backslash after their first character (one more
where there are some already), so no text can open or close a turn, and
reading back restores every text exactly.  A batch is put together at once:
the lengths of headers and texts give each byte its place in one buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hostelry.llm.words import text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of the control strings of common chat templates.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
SCHEMA = "conv_id long, n_turns long, formatted string, loss array<struct<start: long, end: long>>"


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, formatted, loss)`` per conversation of ``turns``
    (``conv_id, turn, role, text``); ``loss`` holds the byte ranges of
    ``formatted`` with the assistant's texts.  NULL roles and texts are empty,
    turns with equal numbers go by role and text, repeated rows stay."""
    order = ["conv_id", "turn", "role", "text"]
    return turns.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_format, SCHEMA)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    parts = [part.removeprefix(START).split("\n", 1) for part in formatted.split(END)[:-1]]
    roles, texts = (unescape(pa.array([p[i] for p in parts], pa.string())).to_pylist() for i in (0, 1))
    return [(r.replace("\\n", "\n").replace("\\-", "\\"), t) for r, t in zip(roles, texts)]


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string is left."""
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")


def unescape(texts: pa.Array) -> pa.Array:
    """The texts that ``escape`` was given."""
    return pc.replace_substring_regex(texts, r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("conv_id")
        if not batch.num_rows:
            continue
        if waiting and ids[0] != waiting[0].column("conv_id")[0]:
            yield _assemble(waiting)
            waiting = []
        # The last conversation may go on in the next batch.
        same = pc.equal(ids, ids[-1]) if ids[-1].is_valid else pc.is_null(ids)
        last = pc.index(same, True).as_py()
        if last > 0:
            yield _assemble([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _assemble(waiting)


def _assemble(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Whole conversations, whose rows follow each other, as one text each."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    ids, role, text = (rows[c].chunk(0) for c in ("conv_id", "role", "text"))
    role = pc.replace_substring(pc.replace_substring(pc.fill_null(role, ""), "\\", "\\-"), "\n", "\\n")
    n = len(ids)
    segments = [_constant(START, n), text_bytes(escape(role)), _constant("\n", n),
                text_bytes(escape(pc.fill_null(text, ""))), _constant(END, n)]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for k, (data, offsets) in enumerate(segments):
        shift = np.repeat(starts[:, k] - offsets[:-1], lengths[:, k])
        out[np.arange(len(data)) + shift] = data
    code = pc.rank(ids, "ascending", tiebreaker="dense").to_numpy()
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    bounds = np.append(starts[first, 0], len(out))
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)])
    learn = pc.fill_null(pc.equal(role, "assistant"), False).to_numpy(zero_copy_only=False)
    base = np.repeat(bounds[:-1], np.diff(np.append(first, n)))
    spans = pa.StructArray.from_arrays([pa.array((starts[:, 3] - base)[learn]), pa.array((ends[:, 3] - base)[learn])], ["start", "end"])
    held = np.concatenate([[0], np.cumsum(learn)])[np.append(first, n)]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), pa.array(np.diff(np.append(first, n))), formatted.cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(held, pa.int32()), spans)],
        ["conv_id", "n_turns", "formatted", "loss"])


def _constant(text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.tile(data, n), np.arange(n + 1) * len(data)
