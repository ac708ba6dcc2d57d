"""Words and word hashes of Arrow text columns, computed for whole batches.

The bytes of a batch lie in one buffer, so words, their documents and their
64-bit hashes come from a few numpy passes instead of a loop over texts.  A
word's hash is a polynomial in its bytes taken from running sums, then mixed;
equal words hash alike in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Words between white space, and words of letters and digits; bytes of
# characters beyond ASCII always belong to words.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Words:
    """Words in text order: row of the text, byte range in ``data``, hash.
    ``first[i]:first[i + 1]`` are the words of row ``i``."""
    data: np.ndarray
    offsets: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; NULL is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[off[0]:off[-1]] if data is not None and off[-1] > off[0] else np.empty(0, np.uint8)
    return raw, off - off[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold about ``limit`` bytes; a
    longer text is a part of its own."""
    _, off = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(off, off[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, fold: np.ndarray = LOWER) -> Words:
    """The words of each text; bytes are hashed as ``fold`` has them, by default
    with A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = word_bytes[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before[filled] = False
    after[filled[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    up, down = power_table(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((fold[data].astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    hashed = mix((total[end] - total[start]) * down[start])
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, doc, start, end, hashed, first)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive hashes."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    n = len(hashes) - length + 1
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)


def range_hashes(hashes: np.ndarray):
    """A function of begins and ends that hashes these runs of ``hashes``."""
    up, down = power_table(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])])
    return lambda begin, end: mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` consecutive values stands, by its
    upper 32 bits, the first if several."""
    least = (values >> np.uint64(32) << np.uint64(32)) + np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next batch."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]
