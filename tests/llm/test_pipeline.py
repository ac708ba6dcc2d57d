"""The stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tokens string, copies string, _doc int, places int, part int"


def _write(spark, texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, None if i % 5 == 0 else "en", f"src{i % 3}", len(t or ""), "t", "c", 7, 8, 9) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not t.startswith("$")), 0) for i, t in enumerate(texts) if t]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, item


def test_each_stage_takes_what_the_one_before_left(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))
    clean = [prose(60) for _ in range(40)]
    near = " ".join(clean[0].split()[:-1] + ["changed"])
    leak = prose(20) + " " + " ".join(f"item{i}" for i in range(12)) + " " + prose(20)
    junk = ["$ " + " ".join(rng.choices(["$$$", "BUY", "now!!!", "click", ">>>"], k=60)) for _ in range(40)]
    folder, _ = _write(spark, clean + [near, clean[1], leak, None, ""] + junk)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        kept[name] = {r.doc_id for r in docs.collect()}
        if name != "source mix":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert set(range(40)) <= kept["quality"] and len(kept["quality"] & set(range(45, 85))) < 4
    assert not {40, 41} & kept["near duplicates"]  # one word from document 0, and document 1 again
    assert 42 in kept["near duplicates"] and 42 not in kept["benchmark leaks"]
    assert set(range(40)) <= kept["benchmark leaks"]
    mix = docs.collect()
    assert mix and all(r.copies >= 1 and r.tokens == 60 for r in mix)


def test_empty_tables_go_through_all_stages(spark):
    folder, _ = _write(spark, [])
    assert corpus_pipeline.run(spark, folder).collect() == []
