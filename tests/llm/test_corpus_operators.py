"""Corpus operators on small made-up texts, against plain restatements."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hostelry.llm.chat_format import format_conversations, read_turns
from hostelry.llm.decontamination import contamination
from hostelry.llm import jaccard_join, line_dedup
from hostelry.llm.jaccard_join import jaccard_components
from hostelry.llm.labelled import labelled_sample
from hostelry.llm.license_scan import NOTICES, scan_licenses
from hostelry.llm.line_dedup import drop_repeated_lines
from hostelry.llm.mixing import mix_sources
from hostelry.llm.neighbours import nearest
from hostelry.llm.quality import _dictionary, score_quality, train_quality
from hostelry.llm.substring_dedup import drop_repeated_strings
from hostelry.llm.suffix_array import common_prefixes, suffix_array
from hostelry.llm.toxicity import score_toxicity, train_toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, score double, places string"


def _docs(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], DOCS)


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def _texts():
    rng = random.Random(5)
    base = [_prose(rng, n) for n in (1, 3, 4, 30, 80, 200, 2000)]
    out = [None, "", " \n", *base, *base]
    for text in base[3:]:
        words = text.split()
        for k in range(1, 8):
            changed = list(words)
            for at in rng.sample(range(len(words)), k):
                changed[at] = "new" + str(rng.random())
            out.append(" ".join(changed))
    return out


def _components(texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return [(i, len(s), part[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, words, percent):
    texts = _texts()
    got = sorted(map(tuple, jaccard_components(_docs(spark, texts), words, percent).collect()))
    assert got == _components(texts, words, percent)


@pytest.mark.parametrize("with_original", [True, False])
@pytest.mark.parametrize("paired", [1, jaccard_join.PAIRED])
def test_large_families_of_near_duplicates_match_all_pairs(spark, monkeypatch, with_original, paired):
    """Copies of one text with more and more words changed, some of them alike."""
    monkeypatch.setattr(jaccard_join, "PAIRED", paired)
    rng = random.Random(5)
    original = _prose(rng, 60).split()
    texts = [" ".join(original)] * with_original
    for changes in (0, 1, 2, 2, 3, 3, 3, 4, 4, 5) * 3:
        copy = list(original)
        for place in rng.sample(range(60), changes):
            copy[place] = "new"
        texts += [" ".join(copy)] * with_original + [" ".join(copy[:-1] + [f"end{changes}"]), " ".join(["start", *copy])]
    got = sorted(map(tuple, jaccard_components(_docs(spark, texts), 4, 85).collect()))
    assert got == _components(texts, 4, 85)


def test_texts_that_share_only_a_passage_are_not_compared_whole(spark, monkeypatch):
    """Half of each text is common to all: they meet under common keys, but none are similar."""
    compared, save = [], jaccard_join.saved

    def counted(rows, purpose):
        out = save(rows, purpose)
        if purpose in ("differences", "pairs"):
            compared.append(out.count())
        return out

    monkeypatch.setattr(jaccard_join, "saved", counted)
    rng = random.Random(3)
    passage = _prose(rng, 60)
    texts = [f"{passage} " + " ".join(f"w{i}x{k}" for k in range(50)) for i in range(40)]
    assert all(doc == group for doc, _, group in jaccard_components(_docs(spark, texts), 4, 85).collect())
    assert compared == [0, 0]


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(2)
    for size, other in ((1, 1), (60, 70), (120, 135), (900, 1100), (3000, 3000)):
        common = rng.integers(0, 2**63, size // 2 + 1).astype(np.uint64)
        x, y = (np.union1d(common, rng.integers(0, 2**63, n).astype(np.uint64)) for n in (size, other))
        a, b = jaccard_join.sketch(x), jaccard_join.sketch(y)
        words = min(len(a), len(b))
        differ = np.bitwise_count(jaccard_join.folded(a, words) ^ jaccard_join.folded(b, words)).sum()
        assert 0 < differ <= len(np.setxor1d(x, y))


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        x = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(1, 40)).astype(np.uint8)
        b = bytes(x)
        order = sorted(range(len(b)), key=lambda i: b[i:])
        assert suffix_array(x).tolist() == order
        lengths, _ = common_prefixes(x, np.array(order))
        for one, two in zip(order, order[1:]):
            shared = next((k for k in range(len(b)) if b[one + k:one + k + 1] != b[two + k:two + k + 1] or two + k >= len(b)), 0)
            assert lengths[two] == shared


def test_repeated_strings_are_cut_everywhere(spark):
    rng = random.Random(2)
    passage = _prose(rng, 60)
    texts = [None, "", "é" * 150, passage, f"{_prose(rng, 40)} {passage} {_prose(rng, 40)}", "ab" * 200, _prose(rng, 100)]
    data = [(t or "").encode() for t in texts]
    length = 100
    seen = {}
    for d in data:
        for p in range(len(d) - length + 1):
            seen[d[p:p + length]] = seen.get(d[p:p + length], 0) + 1
    for row in drop_repeated_strings(_docs(spark, texts), length).collect():
        d = data[row.doc_id]
        gone = {q for p in range(len(d) - length + 1) if seen[d[p:p + length]] > 1 for q in range(p, p + length)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(d) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(d), len(gone))
        assert row.n_spans == sum(p - 1 not in gone for p in gone)


def _first_lines(lines):
    """Each line's text, or none if an earlier line is equal or one word apart."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    words = [line.split() for line in lines]
    return {i: "" if any(near(words[i], w) for w in words[:i]) else line for i, line in enumerate(lines)}


def test_lines_one_word_apart_go_but_the_earliest(spark):
    one, two = "a line of seven words stands here", "another line that nothing else is like"
    texts = [one, f"short line\n{one}\n{two}", one.replace("seven", "eight"), one + " too", one.replace(" of", ""),
             one.replace("seven", "two").replace("stands", "lies"), None, "", "short line"]
    got = dict(drop_repeated_lines(_docs(spark, texts)).select("doc_id", "text").collect())
    assert got == {0: one, 1: f"short line\n{two}", 2: "", 3: "", 4: "", 5: texts[5], 6: None, 7: "", 8: "short line"}


def test_lines_of_few_different_words_match_all_pairs(spark):
    """Rows of a table repeat their words, in one order or another."""
    rng = random.Random(7)
    lines = ["| 1 | 1 | 7 |", "| 0 | 0 | 6 |", "| 0 | 0 | 7 |"]
    lines += [" ".join(rng.choices("|01", k=rng.randint(5, 12))) for _ in range(400)]
    assert dict(drop_repeated_lines(_docs(spark, lines)).select("doc_id", "text").collect()) == _first_lines(lines)


def test_long_lines_vary_only_where_they_may_differ(spark, monkeypatch):
    """One changed word leaves half a line as it is: only words of the other half are left out in turn."""
    counts, save = {}, line_dedup.saved

    def counted(rows, purpose):
        out = save(rows, purpose)
        counts[purpose] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "saved", counted)
    rng = random.Random(9)
    lines = []
    for n in range(13, 90):
        words = _prose(rng, n).split()
        at = rng.randrange(n // 4) + (n - n // 4) * (n % 2)
        lines += [" ".join(words)] + [" ".join(words[:at] + new + words[at + 1:]) for new in (["x"], [], ["x", "y"], ["x", words[at]])]
    assert dict(drop_repeated_lines(_docs(spark, lines)).select("doc_id", "text").collect()) == _first_lines(lines)
    assert counts["variants"] < 1.5 * sum(len(line.split()) for line in lines)


def test_benchmark_windows(spark):
    rng = random.Random(3)
    item = _prose(rng, 14)
    words = item.split()
    texts = [f"x {item.upper()}! y", " ".join(words[:9]), " ".join(words[2:12]), None, "", "so hello-there so"]
    bench = spark.createDataFrame([(7, item), (10, "Hello there"), (11, None), (12, "")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(_docs(spark, texts), bench).collect()}
    assert got == {0: (16, 14, ["7"]), 1: (9, 0, []), 2: (10, 10, ["7"]), 3: (0, 0, []), 4: (0, 0, []), 5: (4, 2, ["10"])}


def test_conversations_read_back(spark):
    # Made-up turns, some of which try to end a turn early.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "", None, "é\n", "\\-\\n"]
    rows = [(c, t, role, text) for c in (1, 2) for t, (role, text) in enumerate(zip(["user", "assistant", None, "a\nb"] * 2, said))]
    for row in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        assert read_turns(row.formatted) == [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert len(row.loss) == 2


def test_notices_are_found_and_others_are_not(spark):
    rng = random.Random(4)
    texts = [f"{_prose(rng, 50)} {notice} {_prose(rng, 50)}" for notice in NOTICES.values()] + [_prose(rng, 500), None, ""]
    got = {(r.doc_id, r.license) for r in scan_licenses(_docs(spark, texts)).collect()}
    assert got == set(enumerate(NOTICES))


def test_standard_licence_headers_are_found(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
           "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    texts = {
        gnu.format("General Public License", 3): "GPL-3.0", gnu.format("General Public License", 2): "GPL-2.0",
        gnu.format("Lesser General Public License", 3): "LGPL-3.0", gnu.format("Lesser General Public License", 2.1): "LGPL-2.1",
        gnu.format("Affero General Public License", 3): "AGPL-3.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
        "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication": "CC0-1.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "https://creativecommons.org/licenses/by/4.0/": "CC-BY-4.0",
    }
    got = {(r.doc_id, r.license) for r in scan_licenses(_docs(spark, [f"Some words before. {t} And after." for t in texts])).collect()}
    assert got == set(enumerate(texts.values()))


def test_mix_gives_shortages_to_siblings(spark):
    rows = [(i, "a b c d", "web", "small" if i < 10 else "large") for i in range(100)] + [(100 + i, "a b", "books", "one") for i in range(50)]
    docs = spark.createDataFrame([*rows, (999, None, None, None)], "doc_id long, text string, domain string, source string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    got = mix_sources(docs, levels, {}, budget=1.0, epochs=2).toPandas()
    used = (got.tokens * got.copies).groupby([got.domain, got.source]).sum()
    # 500 tokens: books can give 200 at most, the small source 80, the rest is the large one's.
    assert len(got) == 151 and used["books", "one"] == 200
    assert used["web", "small"] == 80 and used.sum() <= 500


def test_neighbours_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 8)).astype(np.float32)
    x[10:40] = x[10]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", k=5).toPandas()
    exact = x.astype(float) @ x.T.astype(float)
    for q in (0, 20, 40):
        best = sorted((j for j in range(60) if j != q), key=lambda j: (-round(exact[q, j], 9), j))[:5]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == best


def test_neighbours_are_found_among_vectors_without_structure(spark):
    """In many random directions no vector's neighbours lead to its others."""
    x = np.random.default_rng(1).normal(size=(12_000, 256)).astype(np.float32)
    rows = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))})
    got = nearest(spark.createDataFrame(rows), "vec_id % 400 = 0").toPandas().groupby("query_id").vec_id.agg(set)
    hits = 0
    for q, found in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(found & set(np.argsort(-scores)[:20].tolist()))
    assert len(got) == 30 and hits >= 0.97 * 20 * 30


def test_classifiers_learn_and_score_odd_texts(spark):
    rng = random.Random(6)
    # Made-up texts: bad ones shout, toxic ones hold a made-up insult.
    texts = [_prose(rng, 60) for _ in range(600)]
    texts = [t.upper().replace(" ", "!! ") if i % 3 == 0 else t + " grobnik" if i % 3 == 1 else t for i, t in enumerate(texts)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 1)) for i in range(600)], "doc_id long, quality int, toxic int")
    for label, train, score in (("quality", train_quality, score_quality), ("toxic", train_toxicity, score_toxicity)):
        sample = labelled_sample(docs, labels, label, 1000)
        got = score(docs, train(sample)).join(labels, "doc_id", "left").toPandas()
        assert len(got) == 602 and got.score.between(0, 1).all()
        known = got.dropna()
        assert (known.predicted == known[label]).mean() > 0.95
        assert score(docs, train(sample.limit(0))).where("score != 0.5").count() == 0


def test_dictionaries_learn_from_whole_texts():
    rng = random.Random(8)
    late = b"wording that comes late in every text"
    texts = [_prose(rng, 600).encode()[:2500] + b" " + late + b" " + _prose(rng, 100).encode() for _ in range(300)]
    assert late in _dictionary(texts)


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for got in (jaccard_components(none), drop_repeated_strings(none), drop_repeated_lines(none), contamination(none, bench), scan_licenses(none)):
        assert got.count() == 0
