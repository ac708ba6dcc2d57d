"""Jobs over whole tables move each row between tasks no more often than they need to."""

from __future__ import annotations

import tempfile
from hostelry.operators.analytics import compare_hotels
from hostelry.plans.loading import clean_and_publish, csv_round_trip
from hostelry.schemas import TABLES
from hostelry.tables import unique_bookings, without_repeats
from builders import booking, hotel, payment, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def test_csv_round_trip_shuffles_each_table_once(spark):
    t = tables(spark, bookings=[booking(1), booking(1), booking(2)])
    out = csv_round_trip(spark, t, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _shuffles(out) == len(TABLES)
    assert tuple(out.where("table_name = 'bookings'").first()) == ("bookings", 3, 3, True)


def test_cleaning_looks_for_repeated_rows_once(spark):
    t = tables(spark, bookings=[booking(1), booking(1), booking(2)])
    out = clean_and_publish(spark, t, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert "hashpartitioning(booking_id" not in _plan(out)
    assert out.where("table_name = 'bookings'").first().rows_read == 2


def test_only_copies_count_as_repeats(spark):
    t = without_repeats(tables(spark, bookings=[booking(1), booking(1), booking(2)]), "bookings")
    assert t.once == {"bookings"} and t.bookings.count() == 2
    assert _shuffles(unique_bookings(t, "room_id")) == 0
    differing = tables(spark, bookings=[booking(1), booking(1, party=2), booking(1, party=3)])
    t = without_repeats(differing, "bookings")
    assert not t.once and t.bookings.count() == 3 and unique_bookings(t, "room_id").count() == 1


def test_hotels_are_compared_without_another_search_for_repeats(spark):
    t = tables(spark, hotels=[hotel(1)], bookings=[booking(1), booking(1)], payments=[payment(1, 1, "5.00"), payment(1, 1, "5.00")])
    t = without_repeats(t, "bookings", "payments")
    compared = compare_hotels(t, t)
    assert "first(" not in _plan(compared)
    row = compared.first()
    assert (row.bookings_before, row.bookings_after, str(row.paid_revenue_after)) == (1, 1, "5.00")
