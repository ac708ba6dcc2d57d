"""Byte strings of a set length that occur more than once, cut out everywhere.

Every window of that length is filed under its anchor: the run of bytes
inside it with the smallest hash.  Equal windows have equal anchors, so only
stretches of text whose anchor occurs again can hold a repeat.  Stretches of
equal content are repeats as a whole and count as one from there on; those
that share an anchor but differ meet in one task, where a suffix array and
its common prefixes show which of their windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.suffix_array import common_prefixes, suffix_array
from hostelry.llm.words import power_table, mix, slices, text_bytes
from hostelry.session import saved

ANCHOR = 50
SHARD_BYTES = 4 << 20
_STRETCH = "doc_id long, anchor long, content long, begin long, last long"
_SEPARATOR = 0xFF  # in no UTF-8 text


def drop_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of
    ``documents``: the text's UTF-8 bytes, those covered by a string of
    ``length`` bytes that starts anywhere else too, the runs they form, and
    the bytes that are left.  Strings are judged on the whole input; NULL and
    empty texts have no bytes.  Other columns play no part."""
    texts = documents.select("doc_id", "text")
    stretches = saved(texts.mapInArrow(_stretches(length), _STRETCH), "stretches")
    contents = saved(stretches.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "begin", "last")).alias("at"))
        .select("*", "at.*").drop("at"), "contents")
    several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = (contents.join(several, "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "content", "begin", "last")).alias("wanted")))
    pieces = texts.join(wanted, "doc_id").mapInArrow(_pieces(length), "anchor long, content long, piece binary")
    partly = pieces.repartition("anchor").mapInArrow(_repeats(length), "anchor long, content long, start long, stop long")
    whole = contents.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("start"),
                                               (F.col("last") - F.col("begin") + length).alias("stop"))
    repeats = saved(partly.union(whole), "repeats")
    spans = (stretches.join(repeats, ["anchor", "content"])
             .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("begin") + F.col("start")).alias("start"),
                                                           (F.col("begin") + F.col("stop")).alias("stop"))).alias("spans")))
    return (texts.join(spans, "doc_id", "left")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` consecutive values stands, the first if several."""
    n = len(values)
    packed = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    packed[:n] = (values >> np.uint64(32) << np.uint64(32)) + np.arange(n, dtype=np.uint64)
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:n - width + 1], ahead[width - 1:n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(length: int):
    """Runs of window starts that have the same anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                if len(data) < length:
                    continue
                up, down = power_table(len(data))
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
                hashed = lambda begin, end: mix((total[end] - total[begin]) * down[begin])
                at = np.arange(len(data) - ANCHOR + 1)
                hashes = hashed(at, at + ANCHOR)
                place = _least_places(hashes, length - ANCHOR + 1)
                windows = np.maximum(np.diff(offsets) - length + 1, 0)
                doc = np.repeat(np.arange(part.num_rows), windows)
                start = np.arange(len(doc)) + np.repeat(offsets[:-1] - np.cumsum(windows) + windows, windows)
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (place[start[1:]] != place[start[:-1]])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(doc)) - 1
                of, begin, end = doc[first], start[first], start[last[:len(first)]]
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[of]), pa.array(hashes[place[begin]].view(np.int64)),
                     pa.array(hashed(begin, end + length).view(np.int64)),
                     pa.array(begin - offsets[of]), pa.array(end - offsets[of])],
                    ["doc_id", "anchor", "content", "begin", "last"])
    return run


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                data = text.as_py().encode()
                rows = wanted.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["anchor"] for w in rows], pa.int64()), pa.array([w["content"] for w in rows], pa.int64()),
                     pa.array([data[w["begin"]:w["last"] + length] for w in rows], pa.binary())],
                    ["anchor", "content", "piece"])
    return run


def _repeats(length: int):
    """Byte ranges of pieces that consist of windows found in another piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("piece", pa.binary())]))
        rows = rows.sort_by("anchor")
        anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        pieces = rows["piece"]
        sizes = np.array([len(p.as_buffer()) + 1 for p in pieces], np.int64)
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(rows):
            # Whole anchors, of about SHARD_BYTES together.
            end = int(np.searchsorted(ends, ends[begin] + SHARD_BYTES, "right"))
            end = int(np.searchsorted(anchor, anchor[min(end, len(rows)) - 1], "right"))
            joined = bytes([_SEPARATOR]).join(p.as_py() for p in pieces[begin:end])
            text = np.frombuffer(joined, np.uint8)
            shared, before = common_prefixes(text, suffix_array(text))
            found = np.flatnonzero(shared >= length)
            starts = np.unique(np.concatenate([found, before[found]]))
            offset = ends[begin:end] - sizes[begin:end] - (ends[begin] - sizes[begin])
            owner = np.searchsorted(offset, starts, "right") - 1
            inside = starts + length < offset[owner] + sizes[begin:end][owner]
            starts, owner = starts[inside], owner[inside]
            new = np.ones(len(starts), bool)
            new[1:] = (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(starts))[:len(first)] - 1
            of = owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[begin:end][of]), pa.array(content[begin:end][of]),
                 pa.array(starts[first] - offset[of]), pa.array(starts[last] - offset[of] + length)],
                ["anchor", "content", "start", "stop"])
            begin = end
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for text, spans in zip(part.column("text"), part.column("spans")):
                data = (text.as_py() or "").encode()
                kept, at, removed, runs = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    runs += start > at or runs == 0
                    if start > at:
                        kept.append(data[at:start])
                    removed += max(0, stop - max(start, at))
                    at = max(at, stop)
                kept.append(data[at:])
                rows.append((len(data), removed, runs, b"".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(),) * 3 + (pa.binary(),)))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
