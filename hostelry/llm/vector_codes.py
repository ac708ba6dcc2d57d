"""Vectors compressed to one codebook entry for each of their parts.

Codebooks are refined in rounds: every part is assigned to its nearest entry,
then every entry moves to the mean of its parts.  An assignment keeps how far
the second nearest entry was and the round in which that was measured.  All
earlier codebooks are kept too, so a later round knows how far each entry has
really moved since then, which is less than its steps add up to.  Only parts
for which an entry may have come nearer than their own are compared with the
whole codebook again.  Components are whole numbers, so distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import saved

GRID = 256
LARGEST = 1 << 20
_CHUNK = 1024
_ROUNDING = 1e-9
_USABLE = f"size(embedding) > 0 AND forall(embedding, x -> abs(x) <= {LARGEST}D)"


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64,
                   rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """The columns of ``vectors`` with ``code``, the entry of each part as one
    byte, and ``error``, the squared distance to those entries; and the
    codebooks, indexed by part, entry and component.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components count in
    steps of 1/256, rounded down.  Codebooks start as the first ``entries``
    vectors by id; an entry without parts stays as it is, and ties go to the
    lower entry.  Left out are vectors that are NULL, empty, of another length
    than the first one, or hold a component that is NULL, not finite or beyond
    ``LARGEST``.  Repeated rows count as often as they occur.  Columns named
    ``code`` or ``error`` are replaced; no other column plays a part.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * GRID).cast("int"))
    rest = [F.col(c) for c in vectors.columns if c not in ("code", "error")]
    rows = vectors.where(_USABLE).select(F.struct(*rest).alias("row"), whole.alias("x"))
    first = rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "x").limit(entries).select("x").toArrow()["x"].to_pylist()
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.array([x for x in first if len(x) == width], np.int64).reshape(-1, parts, width // parts)
    history = [start.transpose(1, 0, 2)]
    state = rows.where(F.size("x") == width)
    for _ in range(rounds):
        state = saved(_assigned(state, history), "assigned")
        history.append(_means(state, history[-1]))
    state = _assigned(state, history)
    coded = state.select("row.*", "code", "error")
    return coded, history[-1]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Every row's nearest entries in the newest codebooks of ``history``."""
    parts, _, width = history[-1].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _CHUNK):
                batch = whole.slice(at, _CHUNK)
                x = _matrix(batch.column("x"), np.int64).reshape(-1, parts, width)
                known = None
                if "code" in batch.schema.names:
                    entry = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
                    known = entry.astype(np.int64), _matrix(batch.column("bound"), float), _matrix(batch.column("stamp"), np.int64)
                entry, bound, stamp, square = nearest_entries(x, history, known)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("x"), pa.array([row.tobytes() for row in entry.astype(np.uint8)], pa.binary()),
                     pa.array(square.sum(axis=1)), _lists(bound, pa.float64()), _lists(stamp, pa.int32())],
                    ["row", "x", "code", "error", "bound", "stamp"])

    row = state.schema["row"].dataType.simpleString()
    return state.mapInArrow(run, f"row {row}, x array<int>, code binary, error long, bound array<double>, stamp array<int>")


def nearest_entries(x: np.ndarray, history: list[np.ndarray],
                    known: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """The nearest entry of every part, the distance of the second nearest when
    it was last measured, the round of that, and the squared distance to the
    nearest.  ``known`` has the first three of an earlier round."""
    now, book = len(history) - 1, history[-1]
    part = np.arange(len(book))
    if known is None:
        entry, stamp = np.zeros(x.shape[:2], np.int64), np.full(x.shape[:2], now)
        bound = np.zeros(x.shape[:2])
    else:
        entry, bound, stamp = (k.copy() for k in known)
    square = ((x - book[part, entry]) ** 2).sum(axis=2)
    least = bound - _moved(history)[stamp, part, entry]
    row, of = np.nonzero(np.sqrt(square) * (1 + _ROUNDING) >= least - _ROUNDING * bound)
    for at in range(0, len(row), _CHUNK * 4):
        r, p = row[at:at + _CHUNK * 4], of[at:at + _CHUNK * 4]
        apart = ((x[r, p][:, None, :] - book[p]) ** 2).sum(axis=2)
        best = apart.argmin(axis=1)
        every = np.arange(len(r))
        entry[r, p], square[r, p], stamp[r, p] = best, apart[every, best], now
        apart[every, best] = np.iinfo(np.int64).max
        bound[r, p] = np.sqrt(apart.min(axis=1))
    return entry, bound, stamp, square


def _moved(history: list[np.ndarray]) -> np.ndarray:
    """How far any entry but one has moved from each round's codebooks to the
    newest ones, by round, part and the entry that is left out."""
    steps = np.sqrt(np.array([((history[-1] - book) ** 2).sum(axis=2) for book in history]))
    others = np.repeat(steps[:, :, None, :], steps.shape[2], axis=2)
    same = np.arange(steps.shape[2])
    others[:, :, same, same] = 0
    return others.max(axis=3, initial=0)


def _means(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts, rounded
    down.  Tasks send sums, as many as the codebooks have numbers."""
    parts, entries, width = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, parts * entries), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, _CHUNK):
                batch = whole.slice(at, _CHUNK)
                x = _matrix(batch.column("x"), np.int64).reshape(-1, width)
                entry = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
                slot = (entry + np.arange(parts) * entries).ravel()
                total[width] += np.bincount(slot, minlength=parts * entries)
                for i in range(width):
                    total[i] += np.bincount(slot, x[:, i], parts * entries).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = state.select("x", "code").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((width + 1) * parts * entries, np.int64)
    total[sums["place"].to_numpy()] = sums["total"].to_numpy()
    total = total.reshape(width + 1, parts, entries)
    means = total[:width] // np.maximum(total[width], 1)
    return np.where(total[width][:, :, None] > 0, means.transpose(1, 2, 0), book)
