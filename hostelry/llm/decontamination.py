"""Benchmark passages inside documents, found by their rarest shingle.

A benchmark item is cut into windows of consecutive words.  A document holds
a window only if it holds all of the window's shingles, so it is enough to
look for one, and the one that the documents hold least often costs least.
Documents are read once: a bit table of fixed size, filled from the benchmark,
picks the few word positions whose shingle may belong to it, and only those
are shuffled.  Matches are confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.words import ALPHANUMERIC, LOWER, Words, sequence_hashes, slices, split_words
from hostelry.session import saved

TABLE_BITS = 24
_SHIFT = np.uint64(64 - TABLE_BITS)
_WINDOWS = "item_id string, window string, length int, keys array<long>"
_HITS = "doc_id long, n_words long, position long, key long, context array<string>, lead int"


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 4) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``documents``: its
    words, how many of them lie in a window of some item, and those items'
    ids as sorted strings.  Words are runs of letters, digits and non-ASCII
    characters with A-Z lower-cased.  An item shorter than ``window`` is one
    window; NULL and empty texts have none.  Other columns play no part."""
    windows = saved(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
                    .mapInArrow(_windows(window, shingle), _WINDOWS)
                    .groupBy("window", "length", "keys").agg(F.collect_set("item_id").alias("items")), "windows")
    places = windows.select(F.explode("keys").alias("key"), F.least("length", F.lit(shingle)).alias("width"))
    # At most one row for each bit of the table.
    marked = places.select(F.shiftrightunsigned("key", 64 - TABLE_BITS).alias("bit")).distinct().toPandas()["bit"]
    widths = [r["width"] for r in places.select("width").distinct().collect()]
    table = np.zeros(1 << TABLE_BITS, bool)
    table[marked.to_numpy(np.int64)] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(table))

    found = saved(documents.select("doc_id", "text").mapInArrow(_hits(shared, sorted(widths), window), _HITS), "hits")
    hits = found.where("key is not null")
    counts = hits.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = (windows.select("*", F.posexplode("keys").alias("offset", "key")).join(counts, "key")
              .groupBy("window", "length", "items").agg(F.min(F.struct("n", "key", "offset")).alias("rarest"))
              .select("window", "length", "items", "rarest.key", "rarest.offset"))
    begin = F.col("lead") - F.col("offset")
    matched = (hits.join(rarest, "key").where(begin >= 0)
               .where(F.concat_ws(" ", F.slice("context", begin + 1, F.col("length"))) == F.col("window"))
               .select("doc_id", (F.col("position") - F.col("offset")).alias("start"), "length", "items"))
    matched = saved(matched, "matches")
    words = (matched.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
             .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    items = (matched.select("doc_id", F.explode("items").alias("item")).distinct()
             .groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (found.where("key is null").select("doc_id", "n_words").join(words, "doc_id", "left").join(items, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _texts(w: Words, begin: int, end: int) -> list[str]:
    return [LOWER[w.data[a:b]].tobytes().decode() for a, b in zip(w.start[begin:end], w.end[begin:end])]


def _windows(window: int, shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            w = split_words(batch.column("text"), ALPHANUMERIC)
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                first, last = int(w.first[i]), int(w.first[i + 1])
                length = min(window, last - first)
                for at in range(first, last - length + 1) if length else ():
                    keys = sequence_hashes(w.hash[at:at + length], min(shingle, length))
                    rows.append((item, " ".join(_texts(w, at, at + length)), length, keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())))],
                ["item_id", "window", "length", "keys"])
    return run


def _hits(shared, widths: list[int], window: int):
    """One row with the number of words for each document, and one for each
    word at which a shingle may belong to the benchmark, with its surroundings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for part in slices(batch, "text"):
                w = split_words(part.column("text"), ALPHANUMERIC)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                count = np.diff(w.first)
                doc, position, key = [np.arange(len(count))], [np.zeros(len(count), np.int64)], [np.zeros(len(count), np.int64)]
                for width in widths:
                    hashes = sequence_hashes(w.hash, width)
                    at = np.flatnonzero(table[(hashes >> _SHIFT).astype(np.int64)])
                    at = at[w.doc[at] == w.doc[at + width - 1]]
                    doc.append(w.doc[at])
                    position.append(at - w.first[w.doc[at]])
                    key.append(hashes[at].view(np.int64))
                doc, position, key = map(np.concatenate, (doc, position, key))
                context, lead = [None] * len(count), np.zeros(len(doc), np.int32)
                for i in range(len(count), len(doc)):
                    first, last = w.first[doc[i]], w.first[doc[i] + 1]
                    at = first + position[i]
                    begin = max(first, at - window + 1)
                    lead[i] = at - begin
                    context.append(_texts(w, begin, min(last, at + window)))
                empty = np.arange(len(doc)) < len(count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[doc]), pa.array(count[doc]), pa.array(position), pa.array(key, mask=empty),
                     pa.array(context, pa.list_(pa.string())), pa.array(lead)],
                    ["doc_id", "n_words", "position", "key", "context", "lead"])
    return run
