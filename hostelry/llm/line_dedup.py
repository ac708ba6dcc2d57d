"""Lines that repeat an earlier line, exactly or but for one word.

Two lines are within one edit when one word can be replaced, added or left
out to turn one into the other.  Then both become the same line by deleting a
word, so every line is indexed under the keys of itself and of its variants
with one word deleted, and lines meet under equal keys.  Only lines that have
their first or their second half in common with another line are given
variants, without words of the other half: one edit leaves one half as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.session import saved

# Splitting at single characters needs no regular expression.
_SPACED = r"array_join(split(array_join(split(text, '\t'), ' '), '\r'), ' ')"
_WORDS = "array_remove(split(line, ' '), '')"
_LINES = f"transform(split({_SPACED}, '\\n'), line -> {_WORDS})"
# How many words count as half of a line that is the shorter or the longer one of two.  Long halves are
# rounded down, so that both numbers are mostly equal.
_HALF = "CAST({0} div 2 - ({0} div 2) % greatest(1, {0} div 8) AS int)"
_ENDS = "xxhash64('first', {0}, slice(words, 1, {0})), xxhash64('last', {0}, slice(words, -{0}, {0}))"
_HALVES = (f"if(shorter = longer, array({_ENDS.format('longer')}),"
           f" array({_ENDS.format('longer')}, {_ENDS.format('shorter')}))")
# A line's hash joins those of its words with their places, so it depends on their order.  Words after a
# deleted one move up a place.  Hashes of all lines with a word less come from running totals.
_AT = "transform(hashes, (h, i) -> xxhash64(h, i))"
_MOVED = "transform(hashes, (h, i) -> xxhash64(h, i - 1))"
_TOTAL = "aggregate({0}, 0L, (s, h) -> s ^ h)"
# With one half in common, the word that differs is one of the others.
_SKIPPED = f"if(ends = 'first', {_HALF.format('(n - 1)')}, 0)"
_VARIED = f"if(ends = 'both', n, n - {_HALF.format('(n - 1)')})"
_RUNNING = """aggregate(sequence(0, CAST(ceil(log2(varied)) AS int)), slice(steps, skipped + 1, varied),
    (t, s) -> transform(t, (x, i) -> x ^ coalesce(get(t, i - shiftleft(1, s)), 0L)))"""
_VARIANTS = """concat(array(struct(xxhash64(chain, n) AS key, true AS whole)),
    flatten(transform(zip_with(running, slice(at, skipped + 1, varied), (r, a) -> r ^ a), (h, i) -> array(
        struct(xxhash64(h ^ rest, n - 1) AS key, false AS whole),
        struct(xxhash64(h ^ rest, n, i + skipped, 'replaced') AS key, CAST(null AS boolean) AS whole)))))"""


def drop_repeated_lines(documents: DataFrame, least_words: int = 5) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one.

    Of lines of ``least_words`` words or more that are equal in their words,
    or one word apart, the earliest by ``doc_id`` and place stays; a line goes
    when any earlier line is that close.  Shorter lines stay, and so do all
    rows: a text of repeats becomes empty, NULL stays NULL.  ``n_chars``, if
    there, counts the new text.  Other columns are kept as they are.
    """
    gone = repeated_lines(documents, least_words)
    places = gone["places"]

    def without(lines: Column) -> Column:
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "\n")

    text = F.when(places.isNull(), documents["text"]).otherwise(_with_lines(documents["text"], without))
    out = (documents.join(gone, documents["doc_id"] == gone["doc_id"], "left")
           .select(*((text if c == "text" else documents[c]).alias(c) for c in documents.columns)))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out


def _with_lines(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the text's lines, which are split once however often it reads them."""
    return F.get(F.transform(F.array(F.split(text, "\n")), use), F.lit(0))


def repeated_lines(documents: DataFrame, least_words: int = 5) -> DataFrame:
    """``(doc_id, places)``: the 0-based lines of each document to leave out."""
    lines = documents.select("doc_id", F.posexplode(F.expr(_LINES)).alias("place", "words"))
    held = (lines.withColumn("n", F.size("words")).where(F.col("n") >= least_words)
            .withColumn("shorter", F.expr(_HALF.format("n"))).withColumn("longer", F.expr(_HALF.format("(n - 1)")))
            .select("doc_id", "place", F.xxhash64("words").alias("id"), F.expr(_HALVES).alias("halves")))
    held = saved(held, "lines")
    first = saved(held.groupBy("id").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                         F.count(F.lit(1)).alias("copies"), F.any_value("halves").alias("halves")), "distinct")
    near = _near_earlier(documents, first)
    outcome = (first.where("copies > 1").select("id", "first").join(near, "id", "full")
               .select("id", F.when(F.col("near").isNull(), F.col("first")).alias("stays")))
    at = F.struct("doc_id", "place")
    return (held.select("id", "doc_id", "place").join(outcome, "id")
            .where(F.col("stays").isNull() | (at != F.col("stays")))
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def _near_earlier(documents: DataFrame, first: DataFrame) -> DataFrame:
    """``(id, near)`` of distinct lines that are one word from an earlier line."""
    halves = first.select("id", "first", F.posexplode("halves").alias("end", "half"))
    common = (halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low != high").select("half"))
    ends = F.expr("if(min(end % 2) != max(end % 2), 'both', if(min(end % 2) = 0, 'first', 'last'))")
    wanted = (halves.join(common, "half", "left_semi").groupBy("id", "first").agg(ends.alias("ends"))
              .groupBy("first.doc_id").agg(F.collect_list(F.struct("first.place", "id", "ends")).alias("wanted")))
    found = _with_lines(F.expr(_SPACED), lambda lines: F.transform("wanted", lambda w: F.struct(
        w["place"].alias("place"), w["id"].alias("id"), w["ends"].alias("ends"), F.get(lines, w["place"]).alias("line"))))
    lines = (documents.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", F.explode(found).alias("w"))
             .select("doc_id", "w.*").select("doc_id", "place", "id", "ends", F.expr(_WORDS).alias("words")))
    # Numbers in the order of the lines take less room and time than document and place.
    lines = saved(saved(lines, "candidates").sort("doc_id", "place")
                  .select(F.monotonically_increasing_id().alias("first"), "id", "ends", "words"), "ordered")
    variants = (lines.withColumn("n", F.size("words")).withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
                .withColumn("skipped", F.expr(_SKIPPED).cast("int")).withColumn("varied", F.expr(_VARIED).cast("int"))
                .withColumn("at", F.expr(_AT)).withColumn("moved", F.expr(_MOVED))
                .withColumn("steps", F.expr("zip_with(at, moved, (a, b) -> a ^ b)"))
                .withColumn("chain", F.expr(_TOTAL.format("at")))
                .withColumn("rest", F.expr(_TOTAL.format("concat(moved, slice(steps, 1, skipped))")))
                .withColumn("running", F.expr(_RUNNING)).select("first", F.explode(F.expr(_VARIANTS)).alias("v"))
                .select("first", "v.key", "v.whole"))
    variants = saved(variants, "variants")
    own = F.col("first")  # tells distinct lines apart
    # A whole line meets lines with a word more; a replaced word meets another in its place.
    earliest = (variants.groupBy("key").agg(
        F.min(F.when(F.col("whole"), own)).alias("same"), F.min(F.when(~F.col("whole"), own)).alias("longer"),
        F.min(F.when(F.col("whole").isNull(), own)).alias("replaced"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = F.when(F.col("whole"), F.col("longer")).when(~F.col("whole"), F.col("same")).otherwise(F.col("replaced"))
    pairs = (variants.join(earliest, "key").withColumn("met", met).where(F.col("met") < F.col("first"))
             .groupBy("first").agg(F.min("met").alias("met")))
    other = lines.select(F.col("first").alias("met"), F.col("id").alias("near"), F.col("words").alias("others"))
    return (pairs.join(lines, "first").join(other, "met")
            .where((F.col("id") != F.col("near")) & within_one_word("words", "others")).select("id", "near"))


def within_one_word(a: str, b: str) -> Column:
    """Whether one word replaced, added or left out turns array ``a`` into ``b``."""
    same = F.expr(f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false)").cast("int")
    rest = lambda words, skip: F.slice(words, same + skip, F.greatest(F.size(words), F.lit(1)))
    return ((same == 0) | ((F.size(a) == F.size(b)) & (rest(a, 1) == rest(b, 1)))
            | ((F.size(a) == F.size(b) + 1) & (rest(a, 1) == rest(b, 0)))
            | ((F.size(b) == F.size(a) + 1) & (rest(b, 1) == rest(a, 0))))
