"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

from hostelry.llm.spelling import group_variants, letter_runs, word_counts
from tests.table_rows import rows


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(count):
    form, out = {}, []
    for word, n in count.items():
        near = [other for other in count if _near(word, other)]
        best = min(near, key=lambda w: (-count[w], w), default=None)
        form[word] = best if best and count[best] >= 5 * n else None
        out.append([word, form[word], word, n, len(near), count[form[word]] if form[word] else None])
    for row in out:
        while form[row[2]]:
            row[2] = form[row[2]]
    return sorted(map(tuple, out))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abñ", k=rng.randint(2, 12))) for _ in range(900)}
    words |= {"a" * n for n in range(2, 30)} | {"x" * 3000, "x" * 2999 + "y"}
    count = {w: rng.choice([5, 6, 30, 31, 200, 1000, 9000]) for w in words}
    given = spark.createDataFrame([(w, n, "?") for w, n in count.items()] + [(None, 9, "?"), ("a", 9, "?")],
                                  "word string, n long, form string")
    assert sorted(rows(group_variants(given))) == _expected(count)


def test_no_words_give_no_variants(spark):
    assert rows(group_variants(spark.createDataFrame([], "word string, n long"))) == []


def test_letter_runs_are_counted_over_all_texts(spark):
    texts = [None, "", "Élan élan ÉLAN-straße Straße", "straße, STRASSE " * 3, "straße straße"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows(word_counts(letter_runs(docs))) == [("straße", 7)]
