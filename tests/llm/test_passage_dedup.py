"""Repeated passages against a count of every run of words."""

from __future__ import annotations

import random
from collections import Counter

from hostelry.llm.passage_dedup import drop_repeated_passages

W = 12


def _expected(texts):
    split = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i:i + W]) for w in split for i in range(len(w) - W + 1))
    out = []
    for doc, w in enumerate(split):
        gone = set()
        for i in range(len(w) - W + 1):
            if count[tuple(w[i:i + W])] > 1:
                gone.update(range(i, i + W))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def _texts():
    rng = random.Random(8)
    prose = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    common = prose(40)
    texts = [None, "", " \n ", " ".join(prose(W - 1)), " ".join(["la"] * 50), " ".join(["la"] * 31), " ".join(common)]
    for _ in range(60):  # the same passage, more or less of it, in many surroundings
        a, b = sorted(rng.sample(range(41), 2))
        texts.append("\t".join(prose(rng.randint(0, 30)) + common[a:b] + prose(rng.randint(0, 30))))
    long = prose(30_000)
    return texts + [" ".join(long), " ".join(long[9_000:9_020] + ["NEW"] + long[200:230]), texts[-1], texts[-1].upper()]


def test_passages_equal_a_count_of_all_runs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(7)
    found = drop_repeated_passages(docs, words=W).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == _expected(texts)


def test_repeated_rows_lose_what_they_share(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " end"), (None, "short")], "doc_id long, text string")
    found = [tuple(r) for r in drop_repeated_passages(docs, words=W).collect()]
    assert sorted(found, key=str) == [(1, 20, 20, ""), (1, 20, 20, ""), (None, 1, 0, "short"), (None, 21, 20, "end")]


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
