"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hostelry.schemas import BOOKING_REQUESTS, CANCELLATIONS, TABLES
from hostelry.tables import Tables


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def m(s: str) -> Decimal:
    return Decimal(s)


def tables(spark, **rows) -> Tables:
    """Tables with the given rows (lists of tuples in declared column order);
    tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), TABLES[name].struct()) for name in TABLES}
    return Tables(**frames)


def requests(spark, rows):
    return spark.createDataFrame(rows, BOOKING_REQUESTS)


def cancellations(spark, rows):
    return spark.createDataFrame(rows, CANCELLATIONS)


def hotel(hid, name="H", total_rooms=10, stars=3, city="C", state="S"):
    return (hid, name, city, state, "USA", stars, total_rooms)


def booking(bid, guest=1, hotel_id=1, room=1, booked="2025-01-01", cin="2025-02-01", cout="2025-02-03",
            party=1, status="completed"):
    return (bid, guest, hotel_id, room, d(booked), d(cin), d(cout), party, status)


def payment(pid, bid, amount, status="paid", paid_on="2025-01-02", method="cash"):
    return (pid, bid, d(paid_on), m(amount) if amount is not None else None, method, status)


def guest(gid, name="G", email=None, phone=None, country="USA", signup="2020-01-01"):
    return (gid, name, email, phone, None, None, country, d(signup))


def room(rid, hotel_id=1, rtype=1, status="available"):
    return (rid, hotel_id, rtype, str(rid), 1, status)


def room_type(tid, hotel_id=1, name="Double", price="100.00"):
    return (tid, hotel_id, name, m(price), 2)
