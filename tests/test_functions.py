"""Distributed helpers against their single-task or brute-force forms."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from hostelry.functions.exact import ratio2
from hostelry.functions.graph import link_components
from hostelry.functions.numbering import tile_of, with_position
from hostelry.functions.parse import parse_date, parse_int
from hostelry.functions.sequence import next_in_group


def test_ratio2_cases(spark):
    cases = [(2300, 160, "14.38"), (61300, 11315, "5.42"), (1, 3, "0.33"), (-1, 3, "-0.33"), (5, -2, "-2.50"),
             (201, 200, "1.01"), (0, 7, "0.00"), (1, 0, None), (None, 1, None), (6001300, 6700, "895.72"),
             (-3244, 10000, "-0.32")]
    df = spark.createDataFrame([(n, dd) for n, dd, _ in cases], "n long, d long")
    got = [r[0] for r in df.select(ratio2(F.col("n"), F.col("d"))).collect()]
    assert [None if g is None else str(g) for g in got] == [c[2] for c in cases]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=20))
def test_ratio2_matches_exact_fractions(spark, pairs):
    from fractions import Fraction
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio2(F.col("n"), F.col("d"))).collect()]
    for (n, dd), g in zip(pairs, got):
        q = Fraction(100 * abs(n), dd)
        h = int(q + Fraction(1, 2))
        want = (-h if n < 0 else h)
        assert int(g * 100) == want


def test_global_numbering_matches_ntile(spark):
    rnd = random.Random(7)
    data = [(i, rnd.choice([None, 5, 10, 10, 20, 30])) for i in range(997)]
    df = spark.createDataFrame(data, "k long, v long").repartition(5)
    pos = with_position(df, [F.desc_nulls_first("v"), F.asc("k")], partitions=6)
    mine = {r.k: (r._pos, tile_of(F.lit(r._pos), F.lit(r._total), 4)) for r in pos.collect()}
    w = Window.orderBy(F.desc_nulls_first("v"), F.asc("k"))
    ref = df.select("k", (F.row_number().over(w) - 1).alias("p"), F.ntile(4).over(w).alias("t"))
    tiles = with_position(df, [F.desc_nulls_first("v"), F.asc("k")], partitions=6).select(
        "k", tile_of(F.col("_pos"), F.col("_total"), 4).alias("t"))
    assert {r.k: r.p for r in ref.collect()} == {k: v[0] for k, v in mine.items()}
    assert {r.k: r.t for r in ref.collect()} == {r.k: r.t for r in tiles.collect()}


def test_next_in_group_matches_lead_with_a_hot_group(spark):
    rnd = random.Random(3)
    data = [(0 if rnd.random() < 0.5 else rnd.randint(1, 30), rnd.randint(0, 50), i) for i in range(1500)]
    df = spark.createDataFrame(data, "g long, o long, id long")
    got = next_in_group(df, ["g"], ["o", "id"], ["id"], partitions=7)
    w = Window.partitionBy("g").orderBy("o", "id")
    ref = df.withColumn("next_id", F.lead("id").over(w))
    assert {r.id: r.next_id for r in got.collect()} == {r.id: r.next_id for r in ref.collect()}


def test_link_components_chain(spark):
    members = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None)],
                                    "node long, link string")
    got = {r.node: r.component for r in link_components(members).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_text_parsers(spark):
    vals = ["0125", " 3", "-1", "+7", "2.0", "two", "G-5", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_int(F.col("v"))).collect()]
    assert got == [125, 3, -1, 7, None, None, None, None, None, None]
    small = [r[0] for r in spark.createDataFrame([("40000",), ("-32768",)], "v string")
             .select(parse_int(F.col("v"), "smallint")).collect()]
    assert small == [None, -32768]
    dates = ["2026-02-28", "2026-02-30", "03/07/2026", " 2024-02-29 ", "2025-02-29", "06-31-2026", "N/A"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in dates], "v string").select(parse_date(F.col("v"))).collect()]
    assert got == [dt.date(2026, 2, 28), None, dt.date(2026, 3, 7), dt.date(2024, 2, 29), None, None, None]


def test_grouped_numbering_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(5)
    data = [(0 if rnd.random() < 0.6 else rnd.randint(1, 20), i) for i in range(2000)]
    df = spark.createDataFrame(data, "g long, k long").repartition(3)
    got = with_position(df, [F.col("k")], partitions=9, by=["g"])
    w = Window.partitionBy("g").orderBy("k")
    ref = df.select("k", (F.row_number().over(w) - 1).alias("p"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    assert {r.k: (r._pos, r._total) for r in got.collect()} == {r.k: (r.p, r.n) for r in ref.collect()}


def test_running_max_matches_window_with_a_hot_group(spark):
    from hostelry.functions.sequence import running_max
    rnd = random.Random(9)
    data = [(0 if rnd.random() < 0.5 else rnd.randint(1, 10), rnd.randint(0, 100), i, rnd.choice([None, rnd.randint(0, 500)]))
            for i in range(1200)]
    df = spark.createDataFrame(data, "g long, o long, id long, v long")
    for current in (True, False):
        got = running_max(df, ["g"], ["o", "id"], "v", "m", include_current=current, partitions=7)
        last = Window.currentRow if current else -1
        w = Window.partitionBy("g").orderBy("o", "id").rowsBetween(Window.unboundedPreceding, last)
        ref = df.withColumn("m", F.max("v").over(w))
        assert {r.id: r.m for r in got.collect()} == {r.id: r.m for r in ref.collect()}
