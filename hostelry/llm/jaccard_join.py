"""Documents whose sets of word shingles overlap almost entirely.

Two sets whose Jaccard similarity reaches the threshold differ in few
elements.  The universe of shingles is cut into one segment more than that
number, so at least one segment of the two sets is equal, and equal segments
have equal keys.  The number of segments depends on the sizes of the sets:
each set is indexed for its own size band and for the band below.

Segments that are empty in both sets are equal as well but say nothing.  A
set with empty segments therefore also indexes its first few segments with
each one element deleted; how many is worked out from its empty and
one-element segments, so that no pair is lost and few keys are spent.

Equal sets are one class and are indexed once per task.  The sets under a
common key are first compared with one of them only, by the exact sizes of
intersection and union.  Where the sets under a key are still in different
components, up to ``PAIRED`` sets are compared with each other by short sketches,
which tell how many elements two sets differ in at least.  Texts that only have a
passage in common are told apart by these, so that few pairs of whole sets are
moved.  Where more sets have a key, all sets linked by such keys form a group.  They are compared with one set of the group and described by
their differences from it, each set once: two similar sets of which one is far
from that set have about half of these differences in common, so one of the
rarer half is enough to find the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions.graph import edge_components, link_components
from hostelry.llm.words import SPACED, mix, sequence_hashes, slices, split_words
from hostelry.session import saved

PAIRED = 4096
_KEY = np.uint64(0xC2B2AE3D27D4EB4F)
_HIGH = np.uint64(32)


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    A document's set holds its distinct shingles of ``words`` words, A-Z
    lower-cased; a text with fewer words is one shingle, and an empty or NULL
    text has none and is linked with nothing.  Documents are linked when
    ``100 * intersection >= percent * union``; ``component_id`` is the
    smallest ``doc_id`` reachable by links.  Other columns play no part.
    """
    texts = documents.select("doc_id", "text")
    sizes = saved(texts.mapInArrow(_sizes(words), "doc_id long, n_shingles long, set_id long"), "sizes")
    classes = sizes.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))

    keys = texts.mapInArrow(_keys(words, percent), "key long, set_id long")
    shared = keys.repartition("key").mapInArrow(_shared, "key long, set_id long")
    members = saved(shared.join(classes, "set_id").select("key", "node"), "keys")
    sets = saved(texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
                 .mapInArrow(_sets(words), "node long, size int, sketch binary, elements binary"), "sets")

    hubs = saved(_hubs(members), "hubs")
    links = saved(_linked(_stars(members, hubs), sets, percent), "links")
    parts = edge_components(links)
    placed = members.join(parts, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    split = (placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                       F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("all"))
             .where("low < high").groupBy("n", "all").agg(F.min("key").alias("key")))
    apart = saved(placed.join(split.select("key", "n"), "key").join(sets.select("node", "size"), "node"), "apart")
    few = apart.where(F.col("n") <= PAIRED).join(sets.select("node", "sketch"), "node")
    pairs = (few.select("key", "node", "part", "size", "sketch").repartition("key")
             .mapInArrow(_sketched_pairs(percent), "a long, b long"))
    around = saved(_around(apart.where(F.col("n") > PAIRED), percent), "around")
    rest = around.where("a != b").select("a", "b").union(_sharing_differences(around, sets, percent))
    rest = saved(rest.union(pairs).distinct(), "pairs")
    final = edge_components(links.union(_linked(rest, sets, percent)))

    ends = classes.join(final, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (sizes.join(ends, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each band, and the number of segments for sets of
    which the smaller lies in that band.  Similar sets lie in the same or in
    neighbouring bands."""
    lows, segments = [1], []
    while lows[-1] <= largest:
        lows.append(lows[-1] * 100 // percent + 1)
        small = lows[-1] - 1
        segments.append((small + small * 100 // percent) * (100 - percent) // (100 + percent) + 1)
    return np.array(lows), np.array(segments)


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's begin."""
    w = split_words(texts, SPACED)
    count = np.diff(w.first)
    hashes = np.zeros(len(w.hash), np.uint64)
    whole = sequence_hashes(w.hash, words)
    hashes[:len(whole)] = whole
    for length in range(1, words):
        at = w.first[:-1][count == length]
        hashes[at] = sequence_hashes(w.hash, length)[at]
    place = np.arange(len(w.hash)) - w.first[w.doc]
    hashes = hashes[place <= np.maximum(count - words, 0)[w.doc]]
    first = np.concatenate([[0], np.cumsum(np.where(count, np.maximum(count - words, 0) + 1, 0))])
    fresh = np.ones(len(hashes), bool)
    for begin, end in zip(first[:-1], first[1:]):
        hashes[begin:end].sort()
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[first[:-1][first[:-1] < first[1:]]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def _sizes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = _shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.array(_set_ids(hashes, first).view(np.int64))],
                    ["doc_id", "n_shingles", "set_id"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = _shingle_sets(part.column("text"), words)
                sets = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first).astype(np.int32)),
                     pa.array([sketch(x).tobytes() for x in sets], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())],
                    ["node", "size", "sketch", "elements"])
    return run


def sketch_bits(size: np.ndarray | int) -> np.ndarray:
    """Bits in the sketch of a set: the next power of two, 64 at least."""
    return 1 << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64)


def sketch(elements: np.ndarray) -> np.ndarray:
    """One bit for each of some classes of elements: whether their number is odd.

    An element that only one of two sets has changes one bit, so sketches of
    one width differ in no more bits than their sets do in elements."""
    bits = int(sketch_bits(len(elements)))
    held = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(held.astype(np.uint8), bitorder="little").view(np.uint64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has in fewer ``words`` of 64 bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _sketched_pairs(percent: int):
    """Pairs of sets under a common key and in different parts whose sketches
    leave it possible that they are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        rows = pa.Table.from_batches(got).sort_by([("key", "ascending"), ("size", "ascending")])
        bits = sketch_bits(rows["size"].to_numpy())
        for width in np.unique(bits):
            # Sets with sketches of this width, and larger ones that can be similar to them.
            near = rows.filter(pa.array((bits >= width) & (rows["size"].to_numpy() * percent <= 100 * width)))
            key, node, part, size = (near[c].to_numpy() for c in ("key", "node", "part", "size"))
            size = size.astype(np.int64)
            short = np.stack([folded(np.frombuffer(x.as_buffer(), np.uint64), int(width) // 64) for x in near["sketch"]])
            left, step = np.flatnonzero(sketch_bits(size) == width), 0
            while len(left):
                # Each set with the one that is so many steps larger under its key.
                step += 1
                left = left[left + step < len(key)]
                left = left[(key[left] == key[left + step]) & (size[left + step] * percent <= 100 * size[left])]
                a = left[part[left] != part[left + step]]
                b = a + step
                differ = np.bitwise_count(short[a] ^ short[b]).sum(axis=1, dtype=np.int64)
                close = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
                if close.any():
                    a, b = node[a[close]], node[b[close]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return run


def _keys(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.empty(0, np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = _shingle_sets(part.column("text"), words)
                ids = _set_ids(hashes, first)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= (np.diff(first) > 0) & ~np.isin(ids, done)
                done = np.concatenate([done, ids[new]])
                for key, owner in segment_keys(hashes, first, new, percent):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(ids[owner].view(np.int64))], ["key", "set_id"])
    return run


def segment_keys(hashes: np.ndarray, first: np.ndarray, wanted: np.ndarray,
                 percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the ``wanted`` sets and the set that each key belongs to, for
    the band of a set's size and for the band below."""
    size = np.diff(first)
    lows, segments = size_bands(percent, int(size.max(initial=1)))
    own = np.searchsorted(lows, size, "right") - 1
    owner_of = np.repeat(np.arange(len(size)), size)
    for below in (0, 1):
        scheme = own - below
        use = wanted & (scheme >= 0)
        taken = use[owner_of]
        x, owner = hashes[taken], owner_of[taken]
        if not len(x):
            continue
        count = segments[np.maximum(scheme, 0)]
        # Sets are sorted, and so the elements of a segment lie together.
        segment = (((x >> _HIGH) * count[owner].astype(np.uint64)) >> _HIGH).astype(np.int64)
        begin = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])]))
        held = np.diff(np.append(begin, len(x)))
        mixed = mix(x)
        total = np.add.reduceat(mixed, begin)
        place = mix((scheme[owner[begin]].astype(np.uint64) << _HIGH) + segment[begin].astype(np.uint64))
        yield mix(total * _KEY + place), owner[begin]
        # Segments to index with one element deleted.
        filled = np.bincount(owner[begin], minlength=len(size))
        single = np.bincount(owner[begin], held == 1, minlength=len(size)).astype(np.int64)
        empty = count - filled
        reach = np.where(empty > 0, 2 * empty + single, 0)
        delete = np.repeat((held > 1) & (segment[begin] < reach[owner[begin]]), held)
        of = np.repeat(np.arange(len(begin)), held)[delete]
        yield mix((total[of] - mixed[delete]) * _KEY + place[of]), owner[delete]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition whose key belongs to more than one set, once each."""
    got = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if not got:
        return
    key, owner = (np.concatenate(x) for x in zip(*got))
    del got
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    same = key[1:] == key[:-1]
    near = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    key, owner = key[near], owner[near]
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner = key[fresh], owner[fresh]
    same = key[1:] == key[:-1]
    near = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(key) else np.empty(0, bool)
    yield pa.RecordBatch.from_arrays([pa.array(key[near]), pa.array(owner[near])], ["key", "set_id"])


def _hubs(members: DataFrame) -> DataFrame:
    """``(key, a, n, all)``: the set ``a`` of each key that the others are
    compared with, the number of sets and a hash of them."""
    # The text that others were copied from meets more sets than its copies
    # do, and is the best one to compare them with.
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("all"))
    met = members.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("met"))
    rank = F.struct("met", (-F.col("node")).alias("node"))
    return members.join(met, "node").groupBy("key").agg((-F.max(rank)["node"]).alias("a")).join(sizes, "key")


def _stars(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """The hub ``a`` of each key with every other set ``b`` of that key, each pair once."""
    # Keys with the same members lead to the same comparisons.
    once = hubs.groupBy("n", "a", "all").agg(F.min("key").alias("key"))
    return members.join(once, "key").where("node != a").select("a", F.col("node").alias("b")).distinct()


def _around(apart: DataFrame, percent: int) -> DataFrame:
    """``(a, b, part)``: every set ``b`` under a key whose sets are not all in one
    ``part`` yet, with the one set ``a`` that all sets are compared with which
    are linked by such keys, directly or in a chain.

    Chains are followed among keys of about one size only, so that ``a`` is never
    much larger than the sets around it.  Each set has two such sizes at most."""
    band = F.floor(F.log("size") / log(100 / percent)).cast("long")
    sized = apart.join(apart.groupBy("key").agg(F.min(band).alias("band")), "key")
    place = F.struct("band", "part").alias("place")
    groups = link_components(sized.select(place, "key").distinct(), node="place", link="key")
    rows = sized.select(place, "node", "part").groupBy("place", "node", "part").agg(F.count(F.lit(1)).alias("met"))
    rows = saved(rows.join(groups, "place").groupBy("component", "node", "part").agg(F.sum("met").alias("met")), "groups")
    # Counted over all groups, so that those that hold the same sets choose the same one.
    met = rows.groupBy("node").agg(F.sum("met").alias("all"))
    centres = rows.select("component", "node").join(met, "node").groupBy("component").agg(
        (-F.max(F.struct("all", (-F.col("node")).alias("node")))["node"]).alias("a"))
    return rows.join(centres, "component").select("a", F.col("node").alias("b"), "part").distinct()


def _sharing_differences(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different parts among the sets around each hub that
    can be similar.  ``around`` has hubs ``a``, sets ``b`` and their ``part``.

    Sets similar to the hub are in its part, so one of a pair is far from it.
    With ``d`` differences between hub and ``b``, a set that is far from the
    hub and similar to ``b`` has more than ``spare`` of the ``d`` too; it is
    found by any ``d - spare`` of them, and the rarest make the fewest pairs.
    A pair stays if enough common differences can follow its first one.
    """
    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hub, own = (np.frombuffer(batch.column(c)[row].as_buffer(), np.uint64) for c in ("left", "right"))
                found = np.setxor1d(hub, own, assume_unique=True)
                d, both = len(found), len(hub) + len(own)
                spare = (d * (100 + percent) + (len(hub) - len(own)) * (100 - percent)) // (2 * (100 + percent))
                far = d * (100 + percent) > both * (100 - percent)
                same = batch.select(["a", "b", "part"]).take(pa.array(np.full(d, row)))
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(found.view(np.int64)), pa.array(np.full(d, d - spare)), pa.array(np.full(d, far)),
                     pa.array(np.full(d, d)), pa.array(np.full(d, len(own)))],
                    ["a", "b", "part", "element", "enough", "far", "d", "size"])

    rows = saved(_with_sets(around, sets, "part").mapInArrow(
        differences, "a long, b long, part long, element long, enough long, far boolean, d long, size long"), "differences")
    # Only elements that a far set and a set of another part have can be common to a pair.
    # The others come first in the order, so counting from its end needs none of them.
    common = (rows.groupBy("a", "element").agg(F.count_if("far").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
              .where("n > 0 AND low < high").select("a", "element", "n"))
    commonest = Window.partitionBy("a", "b").orderBy(F.desc("n"), F.desc("element"))
    ranked = saved(rows.join(common, ["a", "element"]).withColumn("left", F.row_number().over(commonest) - 1), "ranked")
    telling = ranked.where("left >= d - enough").select("a", "element", "b", "part", "left", "d", "size")
    far = ranked.where("far").select("a", "element", *(F.col(c).alias(f"other_{c}") for c in ("b", "part", "left", "d", "size")))
    most = 2 * (100 + percent) * (1 + F.least("left", "other_left"))
    needed = (F.col("d") + F.col("other_d")) * (100 + percent) - (F.col("size") + F.col("other_size")) * (100 - percent)
    return (telling.join(far, ["a", "element"]).where((F.col("part") != F.col("other_part")) & (most >= needed))
            .select(F.least("b", "other_b").alias("a"), F.greatest("b", "other_b").alias("b")).distinct())


def _with_sets(pairs: DataFrame, sets: DataFrame, *more: str) -> DataFrame:
    """The pairs ``(a, b)`` with the elements of both sets."""
    left = sets.select(F.col("node").alias("a"), F.col("elements").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("elements").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", *more, "left", "right")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose sets are similar enough."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = []
            for left, right in zip(batch.column("sketch_a"), batch.column("sketch_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                words = min(len(x), len(y))
                differ.append(int(np.bitwise_count(folded(x, words) ^ folded(y, words)).sum()))
            both = batch.column("size_a").to_numpy().astype(np.int64) + batch.column("size_b").to_numpy()
            keep = np.array(differ, np.int64) * (100 + percent) <= both * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                small, large = (x, y) if len(x) < len(y) else (y, x)
                both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Whole sets are moved only for pairs that their sketches don't rule out.
    left, right = (sets.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"))
                   for c in ("a", "b"))
    close = pairs.join(left, "a").join(right, "b").mapInArrow(possible, "a long, b long")
    return _with_sets(close, sets).mapInArrow(run, "a long, b long")
