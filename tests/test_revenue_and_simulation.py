"""Earned revenue by hand, and the laws of simulated bookings."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from hostelry.operators.quality import check_foreign_keys, check_rules
from hostelry.operators.revenue import earned_revenue_by_month, rate_parity, stays_off_quote
from hostelry.operators.simulation import LATER_STATUS, NIGHTS, PAST_STATUS, RATINGS, simulate_bookings, simulated_tables

from builders import booking, d, guest, hotel, payment, room, room_type, tables


def test_cents_are_spread_over_the_nights_of_a_stay(spark):
    t = tables(spark, bookings=[
        booking(1, cin="2025-01-30", cout="2025-02-03"), booking(1, cin="2025-01-30", cout="2025-02-03"),
        booking(2, cin="2025-01-31", cout="2025-02-02"), booking(3, hotel_id=2, cin="2025-03-31", cout="2025-04-01"),
        booking(4, status="cancelled"), booking(5, cin="2025-02-05", cout="2025-02-05")],
        payments=[payment(1, 1, "10.02"), payment(2, 1, "0.01"), payment(2, 1, "0.01"), payment(3, 1, None),
                  payment(4, 2, "-0.03"), payment(5, 4, "9.00"), payment(6, 5, "9.00"), payment(7, 1, "5.00", status="pending")])
    got = sorted((r.hotel_id, str(r.earned_month), r.nights, str(r.earned_revenue)) for r in earned_revenue_by_month(t).collect())
    # 1003 cents over 4 nights: 251, 251 | 251, 250; -3 cents over 2 nights: -2 | -1.
    assert got == [(1, "2025-01-01", 3, "5.00"), (1, "2025-02-01", 3, "5.00"), (2, "2025-03-01", 1, "0.00")]


def test_stays_are_off_beyond_the_tolerance_only(spark):
    ids = range(1, 8)
    t = tables(spark, rooms=[room(1)], room_types=[room_type(1, price="100.00")],
               bookings=[booking(i, cin="2025-02-01", cout="2025-02-02", status="cancelled" if i == 7 else "completed") for i in ids],
               payments=[payment(1, 1, "115.00"), payment(2, 2, "115.01"), payment(3, 3, "84.99"), payment(4, 4, "85.00"),
                         payment(5, 5, "300.00"), payment(55, 5, "1.00", status="pending"), payment(6, 6, None), payment(7, 7, "900.00")])
    assert [tuple(map(str, r)) for r in rate_parity(stays_off_quote(t)).collect()] == [("1", "2025-02-01", "4", "1", "1", "0.00")]


def test_simulated_bookings_keep_their_weights_and_rules(spark):
    t = tables(spark, hotels=[hotel(1), hotel(2), hotel(3)], guests=[guest(i) for i in range(4001)],
               room_types=[room_type(1), room_type(2, hotel_id=2, price="80.50"), room_type(3, hotel_id=3, price="-1.00")],
               rooms=[room(1), room(2), room(3, hotel_id=2, rtype=2), room(4, hotel_id=3, rtype=3), room(5, rtype=9)])
    made = simulate_bookings(t, 7).cache()
    rows = made.collect()
    n = len(rows)
    assert sorted(r.booking_id for r in rows) == list(range(1, int(5.5 * 4001) + 1))
    share = lambda values: {k: 100 * v / sum(values.values()) for k, v in values.items()}

    def close(values, weights):
        got = share(Counter(values))
        assert set(got) == set(weights) and all(abs(got[k] - w) < 2 for k, w in share(weights).items()), got

    close([(r.check_out_date - r.check_in_date).days for r in rows], NIGHTS)
    close([r.booking_status for r in rows if r.check_out_date <= d("2025-12-31")], PAST_STATUS)
    close([r.hotel_id for r in rows], {1: 50, 2: 50})
    close([r.room_id for r in rows], {1: 25, 2: 25, 3: 50})
    close([r.rating for r in rows if r.rating], RATINGS)
    assert {r.booking_status for r in rows if r.check_out_date > d("2025-12-31")} == set(LATER_STATUS)
    done = [r for r in rows if r.booking_status == "completed"]
    assert sum(r.rating is not None for r in done) == sum(r.rating is not None for r in rows) == int(len(done) * 45 // 100)
    for r in rows:
        price = (100 if r.hotel_id == 1 else 80.5) * (r.check_out_date - r.check_in_date).days
        assert 0.95 * price - 0.01 <= float(r.amount) <= 1.15 * price + 0.01
        assert 0 <= (r.check_in_date - r.booking_date).days <= 60 and r.booking_date >= d("2021-01-01")
    again = simulate_bookings(t.replace(guests=t.guests.repartition(13)), 7)
    assert again.exceptAll(made).isEmpty() and simulate_bookings(t, 8).exceptAll(made).count() > n / 2
    new = simulated_tables(t, made)
    assert check_rules(new).where(F.col("table_name").isin("bookings", "payments", "reviews")).isEmpty()
    assert check_foreign_keys(new).where(F.col("table_name").isin("bookings", "payments", "reviews")).isEmpty()


def test_nothing_to_simulate_from(spark):
    assert simulate_bookings(tables(spark, guests=[guest(1)])).collect() == []
