"""Valid rows against cases that each break one constraint."""

from __future__ import annotations

import tempfile

from hostelry.plans import loading
from hostelry.sources.snapshot import open_tables
from hostelry.tables import read_tables

from builders import booking, d, guest, hotel, m, payment, room, room_type, tables


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_every_kind_of_violation_is_refused_and_passed_down(spark):
    t = tables(
        spark,
        hotels=[hotel(1), hotel(2, stars=6), hotel(3, name=None), hotel(4, stars=None), hotel(5, city="c" * 51), hotel(6, city="c" * 50 + "  ")],
        guests=[guest(1, email="a@x.test"), guest(2, email="a@x.test"), guest(3, email="A@x.test"), guest(4, name=None, email="b@x.test"),
                guest(5, email="b@x.test"), guest(6), guest(7)],
        room_types=[room_type(1), room_type(2, hotel_id=2), room_type(3, price="-1.00"), room_type(4, hotel_id=99)],
        rooms=[room(1), room(2, rtype=2), room(3, hotel_id=4, rtype=3), room(4, status="Available"), room(5, rtype=None)],
        staff=[(1, 1, "S", "manager", d("2020-01-01")), (2, 1, "S", "cook", d("2020-01-01")), (3, 3, "S", "manager", d("2020-01-01"))],
        seasonal_pricing=[(1, 1, "Peak", d("2025-01-02"), d("2025-01-01"), m("1.00")), (2, 1, "Peak", d("2025-01-01"), d("2025-01-01"), m("0.00")),
                          (3, 1, "Peak", d("2025-01-01"), d("2025-01-01"), m("1.10")), (4, 2, "Peak", d("2025-01-01"), d("2025-01-01"), m("1.10"))],
        bookings=[booking(1), booking(1), booking(2, guest=2), booking(3, room=2), booking(4, cout="2025-02-01"), booking(5, status=None),
                  booking(6, guest=5, hotel_id=4)],
        payments=[payment(1, 1, "5.00"), payment(2, 4, "5.00"), payment(3, 1, "-5.00"), payment(4, 1, None), payment(5, 1, "5.00", method="coins"),
                  payment(6, 6, "5.00")],
        reviews=[(1, 1, 1, 5, d("2025-03-01"), None), (2, 1, 1, 0, d("2025-03-01"), None), (3, 1, 2, 5, d("2025-03-01"), None),
                 (4, 3, 1, 5, d("2025-03-01"), None), (5, 1, 1, 5, d("2025-03-01"), "x" * 501)])
    root = _root()
    snapshot, refused = loading.load_valid_tables(spark, t, root)
    assert {tuple(r) for r in refused.collect()} == {
        ("hotels", 2, "rule"), ("hotels", 3, "rule"), ("hotels", 5, "rule"), ("guests", 2, "rule"), ("guests", 4, "rule"),
        ("room_types", 2, "parent"), ("room_types", 3, "rule"), ("room_types", 4, "parent"),
        ("rooms", 2, "parent"), ("rooms", 3, "parent"), ("rooms", 4, "rule"), ("rooms", 5, "rule"),
        ("staff", 2, "rule"), ("staff", 3, "parent"),
        ("seasonal_pricing", 1, "rule"), ("seasonal_pricing", 2, "rule"), ("seasonal_pricing", 4, "parent"),
        ("bookings", 2, "parent"), ("bookings", 3, "parent"), ("bookings", 4, "rule"), ("bookings", 5, "rule"),
        ("payments", 2, "parent"), ("payments", 3, "rule"), ("payments", 4, "rule"), ("payments", 5, "rule"),
        ("reviews", 2, "rule"), ("reviews", 3, "parent"), ("reviews", 4, "parent"), ("reviews", 5, "rule")}
    valid = open_tables(spark, root)
    assert sorted(r.booking_id for r in valid.bookings.collect()) == [1, 6]
    whole = spark.read.parquet(f"{snapshot}/quarantine/staff").where("staff_id = 2").first()
    assert whole.role == "cook" and whole.cause == "rule"


def test_valid_rows_break_no_declared_rule(spark, sf001):
    root, t = _root(), read_tables(spark, sf001)
    refused = loading.load_valid_tables(spark, t, root)[1]
    valid = open_tables(spark, root)
    assert loading.violations(valid).count() == 0
    kept = sum(df.count() for _, df in valid.items())
    assert kept + refused.count() == sum(df.distinct().count() for _, df in t.items())
    assert loading.load_valid_tables(spark, valid, _root())[1].count() == 0
