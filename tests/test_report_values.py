"""Reports, checks and derived tables on small tables, with results worked out by hand."""

from __future__ import annotations

from hostelry.operators import derive, quality
from hostelry.schemas import TABLES
from hostelry.tables import conform

from builders import booking, d, guest, hotel, m, room, room_type, tables
from table_rows import rows


def _stays(spark):
    """Two hotels in one city, one booking delivered twice, one of an unknown room and guest."""
    return tables(
        spark,
        hotels=[hotel(1, "A", city="X"), hotel(2, "B", city="X"), hotel(3, "C", city="Y")],
        guests=[guest(1, "Ana"), guest(2, "Bo")],
        room_types=[room_type(1, name="Double"), room_type(2, hotel_id=2, name="Double", price="50.55"), room_type(3, name="Suite")],
        rooms=[room(1), room(2, hotel_id=2, rtype=2), room(3, rtype=3)],
        bookings=[
            booking(1, cin="2025-01-31", cout="2025-02-02"), booking(1, cin="2025-01-31", cout="2025-02-02"),
            booking(2, room=2, hotel_id=2, cin="2025-02-01", cout="2025-02-02", status="cancelled"),
            booking(3, room=3, hotel_id=2, cin="2026-02-01", cout="2026-02-04"), booking(4, cin="2025-02-27", cout="2025-02-27", status="confirmed"),
            booking(5, guest=2, room=2, cin="2025-02-10", cout="2025-02-15", status=None), booking(6, guest=9, room=99, hotel_id=99)],
        reviews=[(i, b, 1, r, d("2025-03-01"), None) for i, (b, r) in enumerate([(1, 1), (1, 2), (2, 2), (3, 5), (4, 4), (77, 1)], 1)])


def test_prices_rooms_and_nights(spark):
    t = _stays(spark)
    assert sorted(rows(derive.price_stays(t, "1.1"))) == [
        (1, 2, m("220.00")), (2, 1, m("55.61")), (3, 3, m("330.00")), (4, 0, m("0.00")), (5, 5, m("278.03"))]
    assert {r.hotel_id: r.total_rooms for r in derive.refresh_room_counts(t).collect()} == {1: 2, 2: 1, 3: 0}
    nights = sorted((r.booking_id, str(r.night), r.night_number) for r in derive.expand_stay_nights(t).where("booking_id < 4").collect())
    assert nights == [(1, "2025-01-31", 1), (1, "2025-02-01", 2), (2, "2025-02-01", 1),
                      (3, "2026-02-01", 1), (3, "2026-02-02", 2), (3, "2026-02-03", 3)]


def test_season_windows_move_to_a_year_without_a_leap_day(spark):
    seasons = tables(spark, seasonal_pricing=[
        (1, 1, "Peak", d("2024-02-29"), d("2024-06-30"), m("1.20")), (2, 1, "Holiday", d("2024-12-20"), d("2025-01-05"), m("1.50"))]).seasonal_pricing
    assert [tuple(map(str, r[3:5])) for r in derive.season_calendar(seasons, 2027).orderBy("pricing_id").collect()] == [
        ("2027-02-28", "2027-06-30"), ("2027-12-20", "2028-01-19")]


def test_each_check_reports_its_own_violations(spark):
    t = tables(
        spark, hotels=[hotel(1), hotel(1, "again"), hotel(2, name=None, stars=0), hotel(3, name="n" * 101, total_rooms=0)],
        guests=[guest(1, email="a@x.test"), guest(2, email="a@x.test"), guest(3, email="A@x.test"), guest(4)],
        room_types=[room_type(1), room_type(2, hotel_id=8)], rooms=[room(1), room(2, hotel_id=2, status="busy")],
        bookings=[booking(1, guest=1), booking(2, guest=5, cout="2025-02-01"), booking(3, hotel_id=2, status="confirmed")],
        reviews=[(1, 1, 1, 5, d("2025-03-01"), None), (2, 3, 2, 9, d("2025-03-01"), None)])
    found = lambda df: sorted(rows(df.select("table_name", "rule", "row_key")))
    assert found(quality.check_not_null(t)) == [("hotels", "not_null:name", 2)]
    assert rows(quality.check_primary_keys(t)) == [("hotels", "duplicate_key", 1, 2)]
    assert sorted(rows(quality.check_unique_email(t))) == [(1, "a@x.test", 2), (2, "a@x.test", 2)]
    assert found(quality.check_foreign_keys(t)) == [("bookings", "fk:guest_id", 2), ("room_types", "fk:hotel_id", 2)]
    assert found(quality.check_rules(t)) == [("bookings", "stay_dates", 2), ("hotels", "star_rating", 2), ("reviews", "rating", 2),
                                             ("rooms", "status", 2)]
    assert found(quality.check_text_lengths(t)) == [("hotels", "length:name", 3)]
    assert found(quality.check_consistency(t)) == [
        ("bookings", "room_hotel", 3), ("hotels", "total_rooms", 1), ("hotels", "total_rooms", 2),
        ("reviews", "review_completed", 2), ("reviews", "review_guest", 2), ("rooms", "type_hotel", 2)]


def test_row_counts_against_expected(spark):
    t = tables(spark, hotels=[hotel(1), hotel(2)], guests=[guest(1)])
    got = {r.table_name: tuple(r)[1:] for r in quality.reconcile_row_counts(t, {**dict.fromkeys(TABLES, 0), "hotels": 2, "guests": 3}).collect()}
    assert got["hotels"] == (2, 2, True) and got["guests"] == (1, 3, False) and got["staff"] == (0, 0, True)
    assert got["total"] == (3, 5, False)


def test_defaults_fill_absent_columns_only(spark):
    given = spark.createDataFrame([(1, None)], "booking_id long, booking_status string")
    r = conform(given, TABLES["bookings"]).first()
    assert (r.booking_id, r.booking_status, r.num_guests, r.guest_id) == (1, None, 1, None)
