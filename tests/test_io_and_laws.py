"""CSV round trips, snapshots, feed import and the laws of the sampling,
drawing, approximate and learned operators."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from hostelry.operators import analytics, derive, identity
from hostelry.plans import loading
from hostelry.sources.csv import read_csv, write_csv
from hostelry.sources.snapshot import latest_snapshot, write_snapshot
from hostelry.tables import read_feed, read_tables

from builders import booking, tables


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_text(spark):
    # Made-up text values chosen to stress quoting, padding and NULL handling.
    texts = ['a,b', 'say "hi"', '  padded  ', 'two\nlines', '', None, 'café ☕']
    df = spark.createDataFrame([(i, s, dt.date(2025, 1, i + 1)) for i, s in enumerate(texts)],
                               "id long, text string, day date")
    path = os.path.join(_tmp(), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_snapshot_commits_only_after_all_tables(spark):
    root = _tmp()
    df = spark.range(3)
    first = write_snapshot(spark, root, [("a", df), ("b", df)])
    assert latest_snapshot(spark, root).endswith(os.path.basename(first))
    partial = os.path.join(root, "99999999T999999999999-partial")
    df.write.parquet(os.path.join(partial, "a"))
    assert latest_snapshot(spark, root).endswith(os.path.basename(first))


def test_save_tables_snapshot_reads_back_every_row(spark, odd):
    got = {r.table_name: r.rows_written for r in loading.save_tables_snapshot(spark, odd).collect()}
    want = {n: duckdb.sql(f"select count(*) from '{odd}/{n}.parquet'").fetchall()[0][0] for n in got}
    assert got == want and len(got) == 9


def test_feed_import_is_idempotent(spark, odd):
    target = _tmp()
    feed = read_feed(spark, odd)
    kept = loading.import_feed(spark, feed, target).count()
    loading.import_feed(spark, feed, target)
    assert spark.read.parquet(f"{target}/bookings").count() == kept
    total = spark.read.parquet(f"{target}/quarantine").count() + kept
    assert total == feed.count()


def test_load_tables_strict_fails_on_violations(spark, odd):
    import pytest
    with pytest.raises(loading.ValidationError):
        loading.load_tables(spark, odd, _tmp(), strict=True)


def test_sample_exact_laws(spark):
    bks = [booking(i, status="completed" if i % 3 else "cancelled") for i in range(300)]
    t = tables(spark, bookings=bks + bks[:10])
    n = sum(1 for i in range(300) if i % 3)
    a = {r.booking_id for r in derive.sample_completed_stays(t, "0.45", 1).collect()}
    b = {r.booking_id for r in derive.sample_completed_stays(t.replace(bookings=t.bookings.repartition(7)), "0.45", 1).collect()}
    c = {r.booking_id for r in derive.sample_completed_stays(t, "0.45", 2).collect()}
    assert len(a) == int(0.45 * n) and a == b and a != c
    assert all(i % 3 for i in a)
    eleven = tables(spark, bookings=[booking(i) for i in range(11)])
    assert derive.sample_completed_stays(eleven, "0.45", 5).count() == 4


def test_weighted_and_within_group_draws(spark, sf001):
    t = read_tables(spark, sf001)
    labels = derive.assign_payment_status(t, 42)
    allowed = {"completed": {"paid"}, "confirmed": {"paid", "pending"}, "cancelled": {"refunded", "pending"}}
    counts = Counter((r.booking_status, r.payment_status) for r in labels.collect())
    assert all(p in allowed[s] for s, p in counts)
    conf = counts[("confirmed", "paid")] + counts[("confirmed", "pending")]
    assert abs(counts[("confirmed", "paid")] / conf - 0.7) < 0.05
    rooms = derive.assign_rooms(t, 42).join(t.rooms.select(F.col("room_id").alias("assigned_room_id"),
                                                           F.col("hotel_id").alias("rh")), "assigned_room_id")
    assert rooms.where(F.col("rh") != F.col("hotel_id")).count() == 0


def test_approximations_within_allowed_error(spark, sf001):
    t = read_tables(spark, sf001)
    approx = {(r.hotel_id, r.stay_month): r.approx_guests for r in analytics.approx_distinct_guests(t).collect()}
    exact = dict(((h, m), n) for h, m, n in duckdb.sql(
        f"select hotel_id, cast(date_trunc('month', check_in_date) as date), count(distinct guest_id) "
        f"from '{sf001}/bookings.parquet' group by 1, 2").fetchall())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= max(0.1 * v, 2) for k, v in exact.items())
    q = analytics.approx_spend_quantiles(t).first()
    spends = sorted(x for (x,) in duckdb.sql(
        f"select sum(p.amount) from (select distinct * from '{sf001}/payments.parquet') p "
        f"join (select distinct * from '{sf001}/bookings.parquet') b using (booking_id) "
        f"where p.payment_status = 'paid' and p.amount is not null group by b.guest_id").fetchall())
    n = len(spends)
    assert q.guests == n
    for frac, value in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
        positions = [i + 1 for i, s in enumerate(spends) if s == value]
        assert any(abs(r - frac * n) <= 0.01 * n + 1 for r in positions)


def test_identity_clusters_follow_chains(spark):
    from builders import guest
    # Made-up contact details: 1-2 share an email up to case and spaces,
    # 2-3 share the last nine phone digits, 4 has a short phone.
    gs = [guest(1, email=" A@x.com"), guest(2, email="a@x.com", phone="+1 (555) 123-4567"),
          guest(3, phone="5551234567"), guest(4, phone="1234")]
    t = tables(spark, guests=gs)
    got = {r.guest_id: (r.cluster_id, r.cluster_size) for r in identity.guest_identity_clusters(t.guests).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_sample_per_group_takes_k_of_each(spark):
    df = spark.createDataFrame([(i, i % 3 if i < 90 else 9) for i in range(92)], "id long, g long")
    got = derive.sample_per_group(df, "id", "g", 5, seed=3).groupBy("g").count().collect()
    assert sorted((r.g, r["count"]) for r in got) == [(0, 5), (1, 5), (2, 5), (9, 2)]


def test_stay_quantiles_within_allowed_error(spark, odd):
    t = read_tables(spark, odd)
    got = {r.hotel_id: r for r in analytics.approx_stay_quantiles(t).collect()}
    rows = duckdb.sql(
        f"select hotel_id, check_out_date - check_in_date from (select distinct * from '{odd}/bookings.parquet') "
        f"where booking_status is not null and booking_status <> 'cancelled'").fetchall()
    per_hotel = {}
    for h, n in rows:
        per_hotel.setdefault(h, []).append(n)
    assert got.keys() == per_hotel.keys()
    for h, values in per_hotel.items():
        values.sort()
        n = len(values)
        assert got[h].stays == n
        for frac, value in ((0.5, got[h].median_nights), (0.9, got[h].p90_nights)):
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(r - frac * n) <= 0.01 * n + 1 for r in positions)


def test_within_group_draws_are_uniform(spark):
    from builders import hotel, room
    rooms = [room(r, hotel_id=1) for r in range(5)]
    bks = [booking(i, hotel_id=1) for i in range(5000)] + [booking(9000, hotel_id=2)]
    t = tables(spark, hotels=[hotel(1), hotel(2)], rooms=rooms, bookings=bks)
    got = derive.assign_rooms(t, 7).collect()
    counts = Counter(r.assigned_room_id for r in got if r.hotel_id == 1)
    assert set(counts) == set(range(5))
    assert all(abs(c / 5000 - 0.2) <= 0.2 / 5 for c in counts.values())
    assert [r.assigned_room_id for r in got if r.hotel_id == 2] == [None]


def test_csv_load_fails_on_a_value_that_does_not_fit(spark):
    import pytest
    from hostelry.sources.csv import load_csv
    folder = _tmp()
    # Made-up hotel rows; the second has a star rating that is not a number.
    with open(os.path.join(folder, "hotels.csv"), "w", encoding="utf-8") as f:
        f.write("hotel_id,name,city,state,country,star_rating,total_rooms\r\n")
        f.write("1,Inn,Town,ST,USA,3,10\r\n")
        f.write("2,Lodge,Town,ST,USA,five,12\r\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, "hotels").collect()
