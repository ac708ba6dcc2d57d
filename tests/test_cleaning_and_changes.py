"""Cleaned tables and the rows in which two states differ."""

from __future__ import annotations

import os
import tempfile

from hostelry.plans import loading
from hostelry.sources.snapshot import open_tables
from hostelry.tables import read_tables

from builders import booking, guest, hotel, payment, room, room_type, tables


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_values_are_repaired_before_rows_are_refused(spark):
    root = _root()
    t = tables(spark, hotels=[hotel(1)], room_types=[room_type(1)], rooms=[room(1, status=" Occupied"), room(2, status="shut")],
               guests=[guest(1, email="A@x.test"), guest(2, email="a@X.test ")],
               bookings=[booking(1, guest=2), booking(1, guest=2), booking(2, room=2)],
               payments=[payment(1, 1, "5.00", method="Credit Card", status="PAID"), payment(2, 2, "5.00")])
    got = {r.table_name: tuple(r)[1:] for r in loading.clean_and_publish(spark, t, root).collect()}
    assert got == {"hotels": (1, 0, 0, 0, 1), "guests": (2, 0, 1, 0, 1), "room_types": (1, 0, 0, 0, 1), "rooms": (2, 1, 0, 1, 1),
                   "staff": (0,) * 5, "seasonal_pricing": (0,) * 5, "bookings": (2, 0, 0, 1, 1), "payments": (2, 1, 0, 1, 1),
                   "reviews": (0,) * 5}
    clean = open_tables(spark, root)
    assert clean.payments.select("payment_method", "payment_status").first() == ("credit_card", "paid")
    assert clean.bookings.first().guest_id == 1
    repairs = spark.read.parquet(f"{root}/repairs/*").collect()
    assert sorted(tuple(r) for r in repairs) == [
        ("payments", 1, "payment_method", "Credit Card", "credit_card"), ("payments", 1, "payment_status", "PAID", "paid"),
        ("rooms", 1, "status", " Occupied", "occupied")]


def test_clean_tables_need_no_more_cleaning(spark, odd):
    root = _root()
    first = loading.clean_and_publish(spark, read_tables(spark, odd), root).collect()
    assert all(r.rows_read == r.rows_merged + r.rows_rejected + r.rows_written for r in first)
    clean = open_tables(spark, root)
    assert loading.violations(clean).isEmpty()
    again = loading.clean_and_publish(spark, clean, _root()).collect()
    assert all(r.rows_repaired == r.rows_merged == r.rows_rejected == 0 for r in again)
