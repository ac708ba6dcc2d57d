"""Guest records merged by email."""

from __future__ import annotations

import tempfile

from hostelry.plans import loading
from hostelry.sources.snapshot import latest_snapshot, open_tables

from builders import booking, d, guest, tables


def test_records_of_one_email_become_one_guest(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables(
        spark,
        guests=[guest(3, "Ana", "Ä@x.test", None, None, "2021-01-01"), guest(1, None, " ä@X.test ", None, None, "2022-01-01"),
                guest(2, "Ann", "ä@x.test", "555", "ES", "2020-01-01"), guest(4, "Bo", "  "), guest(5, "Cy", None), guest(6, "Di", "")],
        bookings=[booking(1, guest=3), booking(1, guest=3), booking(2, guest=1), booking(3, guest=77), booking(4, guest=5)],
        reviews=[(1, 1, 2, 5, d("2025-01-01"), None), (2, 3, 77, 5, d("2025-01-01"), None)])
    got = sorted(map(tuple, loading.merge_guest_tables(spark, t, root).collect()))
    assert got == [
        (1, "Ann", "ä@x.test", "555", None, None, "ES", d("2020-01-01"), 3, 2, 1),
        (4, "Bo", None, None, None, None, "USA", d("2020-01-01"), 1, 0, 0),
        (5, "Cy", None, None, None, None, "USA", d("2020-01-01"), 1, 1, 0),
        (6, "Di", None, None, None, None, "USA", d("2020-01-01"), 1, 0, 0)]
    merged = open_tables(spark, root)
    assert sorted((r.booking_id, r.guest_id) for r in merged.bookings.collect()) == [(1, 1), (2, 1), (3, 77), (4, 5)]
    assert sorted((r.review_id, r.guest_id) for r in merged.reviews.collect()) == [(1, 1), (2, 77)]
    went = spark.read.parquet(f"{latest_snapshot(spark, root)}/merges").collect()
    assert sorted(map(tuple, went)) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6)]


def test_a_second_merge_changes_nothing(spark, odd):
    from hostelry.tables import read_tables
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = read_tables(spark, odd)
    first = loading.merge_guest_tables(spark, t, root)
    assert first.groupBy().sum("records").first()[0] == t.guests.count()
    again = loading.merge_guest_tables(spark, open_tables(spark, root), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert again.where("records > 1").count() == 0
    assert sorted(map(tuple, again.drop("records").collect())) == sorted(map(tuple, first.drop("records").collect()))
