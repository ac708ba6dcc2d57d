"""Spelling variants: words one edit apart, grouped under the commonest.

Words one edit apart agree before and after the place of the edit.  Each word
is therefore filed under what is left of it without one of its two or three
zones, and lies next to all words that differ from it in that zone.  There
the words are sorted, and neighbours share prefixes: the rows of the edit
matrix for a shared prefix are worked out once for all words that have it, and
words are passed over together once their prefix is more than one edit away.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
_LONG = 9  # words from this length on have three zones
_CHUNK_LETTERS = 1 << 20
_QUERIES = 1 << 14
_FAR = 2


def word_counts(runs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each ``word`` of ``runs`` occurs; short and rare ones are left out."""
    return (runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def letter_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every longest run of Latin letters in every text, A-Z lower-cased."""
    run = F.col("run")
    plain = F.octet_length(run) == F.length(run)
    word = F.when(plain, F.lower(run)).otherwise(F.translate(run, string.ascii_uppercase, string.ascii_lowercase))
    return (documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
            .select("doc_id", word.alias("word")))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words``
    (distinct ``word`` of Latin letters, count ``n``).

    Near words differ by one letter inserted, deleted or replaced.  ``form``
    is the commonest near word, ties to the first in code point order, if it
    is at least ``ratio`` (2 or more) times as common, and NULL otherwise;
    ``root`` is reached by following forms to the last.  Words that are NULL
    or shorter than two letters take no part; other columns play none.
    """
    words = saved(words.where(F.length("word") > 1).select("word", "n"), "words")
    near = (_filed(words).repartition("shorter", "rest").sortWithinPartitions("shorter", "rest", "word")
            .mapInArrow(_near, "word string, n_near long, form string, form_n long"))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    common = -F.col("best.less") >= F.col("n") * ratio
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "variants")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(steps: DataFrame) -> DataFrame:
    """The last word that each word leads to.  Every turn doubles the steps
    taken, and counts grow with each step, so few turns are needed."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(further, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps


def _filed(words: DataFrame) -> DataFrame:
    """Every word under each of its zones, as one of the shorter or of the
    longer words of a pair.  In words of which the shorter has ``shorter`` letters
    the zone lies between ``opens`` and ``closes``; ``rest`` is a hash of all outside."""
    length = F.length("word")
    zones = F.when(F.col("shorter") < _LONG, F.array(F.lit(0), F.lit(1))).otherwise(F.array(*map(F.lit, range(3))))
    filed = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
             .select("*", F.size(zones).alias("zones"), F.explode(zones).alias("zone"))
             .withColumn("opens", F.expr("int(shorter * zone div zones)"))
             .withColumn("closes", F.expr("int(shorter * (zone + 1) div zones)")))
    tail = F.col("shorter") - F.col("closes")
    rest = F.xxhash64("zone", F.substring("word", F.lit(1), F.col("opens")), F.substring("word", length - tail + 1, tail))
    return filed.select("shorter", rest.alias("rest"), "opens", "closes", "word", "n")


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(batches):
        words, count = rows["word"].to_numpy(), rows["n"].to_numpy()
        shorter, rest, opens, closes = (rows[c].to_numpy() for c in ("shorter", "rest", "opens", "closes"))
        first = np.ones(len(words), bool)
        first[1:] = (rest[1:] != rest[:-1]) | (shorter[1:] != shorter[:-1])
        letters = np.array(words.tolist()).view(np.uint32).reshape(len(words), -1)
        for a, b in near_words(letters, first, shorter, opens, closes):
            # The commonest near word of each word comes first; ties keep the order of the words.
            order = np.lexsort((b, -count[b], a))
            a, b = a[order], b[order]
            head = np.flatnonzero(np.diff(a, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[a[head]], pa.string()), pa.array(np.diff(head, append=len(a))),
                 pa.array(words[b[head]], pa.string()), pa.array(count[b[head]])], ["word", "n_near", "form", "form_n"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows of a partition in parts that split no group and hold
    about ``_CHUNK_LETTERS``, with room for the longest word in each row."""
    held = None
    for batch in batches:
        held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        while held.num_rows:
            shorter, rest = held["shorter"].to_numpy().astype(np.int64), held["rest"].to_numpy()
            ends = np.flatnonzero((rest[1:] != rest[:-1]) | (shorter[1:] != shorter[:-1])) + 1
            size = ends * (shorter[ends - 1] + 1)
            full = np.flatnonzero(size > _CHUNK_LETTERS)
            if not len(full):
                break
            cut = int(ends[max(full[0] - 1, 0)])
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


def near_words(letters: np.ndarray, first: np.ndarray, shorter: np.ndarray, opens: np.ndarray,
               closes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows ``(a, b)`` of words one edit apart, in both directions.

    Words are rows of ``letters``, filled up with 0, sorted within groups that
    begin where ``first`` holds.  Of each group, only pairs count whose shorter
    word has ``shorter`` letters and that first differ between ``opens`` and
    ``closes``, so that each pair is found in one group.
    """
    n, longest = letters.shape
    letters = np.pad(letters, ((0, 0), (1, 3)))  # a column before and after, for the edges of the band
    length = (letters > 0).sum(axis=1)
    differ = letters[1:] != letters[:-1]
    shared = np.concatenate([[-1], np.where(differ.any(axis=1), differ.argmax(axis=1) - 1, longest + 1)])
    shared[first] = -1
    begin = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    for at in range(0, n, _QUERIES):
        query = np.arange(at, min(at + _QUERIES, n))
        low, high = begin[group[query]], np.append(begin[1:], n)[group[query]]
        # The band of the matrix: a prefix of the listed words against as many
        # letters of the query, one less and one more.
        less, same, more = (np.full(len(query), v) for v in (_FAR, 0, 1))
        found = []
        for depth in range(longest + 1):
            # Each state is a range of words with a common prefix; those that
            # share one more letter go on together.
            heads = np.flatnonzero(shared <= depth)
            place = np.cumsum(shared <= depth) - 1
            many = place[high - 1] - place[low] + 1
            state = np.repeat(np.arange(len(query)), many)
            child = np.arange(len(state)) - np.repeat(np.cumsum(many) - many - place[low], many)
            query, less, same, more = query[state], less[state], same[state], more[state]
            low, high = heads[child], np.append(heads[1:], n)[child]
            letter = letters[low, depth + 1]
            over = length[query] - depth
            apart = np.select([over == -1, over == 0, over == 1], [less, same, more], _FAR)
            hit = (letter == 0) & (apart == 1) & (np.minimum(length[query], depth) == shorter[query])
            found.append((query[hit], low[hit]))
            less = np.minimum(less + (letter != letters[query, depth]), same + 1)
            same = np.minimum(np.minimum(same + (letter != letters[query, depth + 1]), more + 1), less + 1)
            more = np.minimum(more + (letter != letters[query, depth + 2]), same + 1)
            inside = np.where(same > 0, depth + 1 > opens[query], (depth + 1 < closes[query]) | (closes[query] == shorter[query]))
            alive = np.flatnonzero((letter > 0) & inside & (np.minimum(np.minimum(less, same), more) <= 1))
            query, low, high, less, same, more = (v[alive] for v in (query, low, high, less, same, more))
        a, b = (np.concatenate(side) for side in zip(*found))
        if len(a):
            yield a, b
