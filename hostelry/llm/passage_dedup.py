"""Passages that occur more than once, cut out everywhere, by relative
Lempel-Ziv parsing.

The corpus is its own reference.  It is cut into blocks where the content says
so: consecutive windows of ``words`` words that have the same anchor, the run
of a few words inside them with the smallest hash, make a block.  Equal
passages are therefore cut alike, and an index of block hashes holds the whole
reference without its text.  A document is parsed greedily from block to
block: a factor goes on as long as the blocks it meets are indexed elsewhere.
Where it ends, the next block is new, but some of its windows may not be; if
its anchor occurs elsewhere, the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.words import SPACED, least_places, range_hashes, slices, split_words
from hostelry.session import saved

ANCHOR = 8
_AS_IS = np.arange(256, dtype=np.uint8)
_BLOCK = "doc long, anchor long, content long, start int, n int"


def drop_repeated_passages(documents: DataFrame, words: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``documents``:
    its words between white space, those covered by a run of ``words`` words
    that also starts anywhere else, and the other words joined by spaces.

    Runs are judged on the whole input and compared exactly, case included.
    NULL and empty texts have no words.  A repeated row is one more place where
    its text occurs, so both lose what they have in common.  Other columns
    play no part.
    """
    if words < ANCHOR:
        raise ValueError(f"passages have at least {ANCHOR} words")
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    blocks = texts.mapInArrow(_blocks(words), _BLOCK)
    index = saved(_index(blocks), "index")
    met = saved(blocks.join(index, ["anchor", "content"]), "met")
    spans = met.where("copied").select("doc", "start", "n").union(_boundaries(texts, met, words)).groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    return texts.join(spans, "doc", "left").mapInArrow(_cut(words), "doc_id long, n_words long, n_removed long, kept string")


def _index(blocks: DataFrame) -> DataFrame:
    """Blocks that can hold repeats: whether they are ``copied`` as a whole, and
    whether other blocks have the same anchor (``varied``).  ``one`` tells one
    of the copies from the others."""
    known = blocks.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.xxhash64("doc", "start")).alias("one"))
    known = saved(known, "known")
    varied = known.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").select("anchor", F.lit(True).alias("varied"))
    return (known.join(varied, "anchor", "left").where("copies > 1 OR varied")
            .select("anchor", "content", (F.col("copies") > 1).alias("copied"), F.coalesce("varied", F.lit(False)).alias("varied"), "one"))


def _boundaries(texts: DataFrame, met: DataFrame, words: int) -> DataFrame:
    """Single windows of new blocks that another block with the same anchor holds."""
    known = F.xxhash64("doc", "start") == F.col("one")
    wanted = (met.where("varied").where(known | ~F.col("copied")).groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "start", "n", known.alias("known"), "copied")).alias("blocks")))
    windows = saved(texts.join(wanted, "doc").mapInArrow(
        _windows(words), "anchor long, window long, doc long, start int, known boolean, copied boolean"), "windows")
    common = (windows.where("known").groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("blocks"))
              .where("blocks > 1").select("anchor", "window"))
    return windows.where("NOT copied").join(common, ["anchor", "window"]).select("doc", "start", F.lit(1).alias("n"))


def _blocks(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part.column("text"), SPACED, _AS_IS)
                if len(found.hash) < words:
                    continue
                hashed = range_hashes(found.hash)
                at = np.arange(len(found.hash) - ANCHOR + 1)
                anchors = hashed(at, at + ANCHOR)
                place = least_places(anchors, words - ANCHOR + 1)
                start = np.flatnonzero(found.doc[:len(place)] == found.doc[words - 1:])
                if not len(start):
                    continue
                doc, place = found.doc[start], place[start]
                head = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])]))
                held = np.diff(head, append=len(start))
                begin, of = start[head], doc[head]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(of)), pa.array(anchors[place[head]].view(np.int64)),
                     pa.array(hashed(begin, begin + held + words - 1).view(np.int64)),
                     pa.array((begin - found.first[of]).astype(np.int32)), pa.array(held.astype(np.int32))],
                    ["doc", "anchor", "content", "start", "n"])
    return run


def _windows(words: int):
    """One row for each window of the wanted blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part.column("text"), SPACED, _AS_IS)
                hashed = range_hashes(found.hash)
                owner = pc.list_parent_indices(part.column("blocks"))
                block = pa.RecordBatch.from_struct_array(part.column("blocks").flatten())
                size = block["n"].to_numpy()
                row = np.repeat(np.arange(len(size)), size)
                start = block["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                begin = found.first[owner.to_numpy()[row]] + start
                again = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [block["anchor"].take(again), pa.array(hashed(begin, begin + words).view(np.int64)),
                     part.column("doc").take(owner.take(again)), pa.array(start.astype(np.int32)),
                     block["known"].take(again), block["copied"].take(again)],
                    ["anchor", "window", "doc", "start", "known", "copied"])
    return run


def _cut(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part.column("text"), SPACED, _AS_IS)
                count = np.diff(found.first)
                edge = np.zeros(len(found.hash) + 1, np.int64)
                for first, spans in zip(found.first, part.column("spans")):
                    for span in spans.as_py() or ():
                        edge[first + span["start"]] += 1
                        edge[first + span["start"] + span["n"] + words - 1] -= 1
                keep = np.cumsum(edge[:-1]) == 0
                removed = np.bincount(found.doc[~keep], minlength=len(count))
                kept = []
                for row in range(len(count)):
                    own = np.flatnonzero(keep[found.first[row]:found.first[row + 1]]) + found.first[row]
                    kept.append(b" ".join(found.data[a:b].tobytes() for a, b in zip(found.start[own], found.end[own])).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), pa.array(removed), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return run
