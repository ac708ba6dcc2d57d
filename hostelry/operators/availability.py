"""Free rooms by hotel, room type and night.

For requests, the rooms of a hotel and type are numbered, and each night has one bit for each
room, set when a stay occupies it.  The rooms taken on any night of a
request are the union of its nights' masks, so requests never meet single stays.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.functions.exact import is_active, ratio2, round_money
from hostelry.functions.intervals import ordered
from hostelry.functions.numbering import with_position
from hostelry.functions.sqltext import ACTIVE, B, r2
from hostelry.operators.derive import season_segments
from hostelry.session import saved
from hostelry.tables import Tables, unique_bookings

ROOMS_PER_MASK = 32
GROUP = ["hotel_id", "room_type_id"]
EARLIEST, LATEST = dt.date(1000, 1, 1), dt.date(9999, 12, 30)


def numbered_rooms(rooms: DataFrame) -> DataFrame:
    """``(room_id, hotel_id, room_type_id, mask_no, bit, of_type)``: where each
    room stands in the masks of its hotel and type, and how many rooms those have."""
    known = rooms.select("room_id", *GROUP).where(F.col("hotel_id").isNotNull() & F.col("room_type_id").isNotNull())
    place = with_position(known, [F.col("room_id")], by=GROUP)
    return place.select("room_id", *GROUP, F.floor(F.col("_pos") / ROOMS_PER_MASK).cast("int").alias("mask_no"),
                        (F.col("_pos") % ROOMS_PER_MASK).cast("int").alias("bit"), F.col("_total").alias("of_type"))


def _nights(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, F.greatest(start, F.date_sub(end, 1))))


def occupied_masks(stays: DataFrame, numbered: DataFrame, first: dt.date = EARLIEST,
                   last: dt.date = LATEST) -> DataFrame:
    """``(hotel_id, room_type_id, night, mask_no, taken)`` for the nights from
    ``first`` to ``last`` on which a stay takes any room.  A stay whose dates are
    swapped counts as if they weren't, and one without nights takes its day."""
    start, end = ordered("check_in_date", "check_out_date")
    stop = F.greatest(end, F.date_add(start, 1))
    near = stays.where((start <= F.lit(last)) & (stop > F.lit(first)))
    nights = near.select("room_id", _nights(F.greatest(start, F.lit(first)), F.when(stop > F.lit(last), F.date_add(F.lit(last), 1)).otherwise(stop)).alias("night"))
    return (nights.join(numbered, "room_id").groupBy(*GROUP, "night", "mask_no")
            .agg(F.bit_or(_bit(F.col("bit"))).alias("taken")))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def suggest_free_rooms(t: Tables, requests: DataFrame) -> DataFrame:
    """``(seq, room_id, free_rooms, suggested_room_id)`` for every request whose
    room clashes with an active stored stay: how many rooms of the same hotel
    and type are free on all its nights, and one of them.  Requests are
    answered each on its own; those without nights or of unknown rooms are left out."""
    numbered = saved(numbered_rooms(t.rooms), "rooms")
    asked = (requests.where("check_out_date > check_in_date").select("seq", "room_id", "check_in_date", "check_out_date")
             .join(numbered, "room_id"))
    first, last = asked.agg(F.min("check_in_date"), F.date_sub(F.max("check_out_date"), 1)).first()
    if first is None:  # nobody asked: no night matters
        first = last = EARLIEST
    stays = unique_bookings(t.bookings, "room_id", "check_in_date", "check_out_date", where=is_active())
    taken = occupied_masks(stays, numbered, first, last)

    # Requests for the same type and dates share one answer.
    period = [*GROUP, "check_in_date", "check_out_date"]
    periods = asked.select(*period, "of_type").distinct()
    nights = periods.select("*", _nights(F.col("check_in_date"), F.col("check_out_date")).alias("night"))
    union = nights.join(taken, [*GROUP, "night"]).groupBy(*period, "mask_no").agg(F.bit_or("taken").alias("taken"))
    masks = periods.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("of_type") - 1) / ROOMS_PER_MASK).cast("int"))).alias("mask_no"))
    masks = saved(masks.join(union, [*period, "mask_no"], "left").withColumn("taken", F.coalesce("taken", F.lit(0))), "taken")

    # The lowest bit that isn't set follows all the set ones below it.
    free_bit = F.bit_count(F.col("taken").bitwiseAND(F.bitwise_not(F.col("taken") + 1)))
    held = F.least(F.col("of_type") - F.col("mask_no") * ROOMS_PER_MASK, F.lit(ROOMS_PER_MASK))
    free = masks.groupBy(*period).agg(F.sum(held - F.bit_count("taken")).alias("free_rooms"),
                                      F.min(F.when(free_bit < held, F.struct("mask_no", free_bit.alias("bit")))).alias("at"))
    offers = (free.join(numbered.select(*GROUP, F.struct("mask_no", "bit").alias("at"), F.col("room_id").alias("suggested_room_id")),
                        [*GROUP, "at"], "left").select(*period, "free_rooms", "suggested_room_id"))
    clashing = asked.join(masks.select(*period, "mask_no", "taken"), [*period, "mask_no"]).where(
        F.col("taken").bitwiseAND(_bit(F.col("bit"))) != 0)
    return clashing.join(offers, period).select("seq", "room_id", "free_rooms", "suggested_room_id")


# ---------------------------------------------------------------------------
def occupancy_by_room_type(t: Tables) -> DataFrame:
    """Occupied rooms per hotel, room type and night, their share of all rooms
    of that kind, and whether those are sold out."""
    numbered = saved(numbered_rooms(t.rooms), "rooms")
    stays = unique_bookings(t.bookings, "room_id", "check_in_date", "check_out_date",
                            where=is_active() & (F.col("check_out_date") > F.col("check_in_date")))
    kinds = (numbered.select(*GROUP, "of_type").distinct()
             .join(t.room_types.select("room_type_id", "type_name"), "room_type_id", "left"))
    taken = occupied_masks(stays, numbered).groupBy(*GROUP, "night").agg(F.sum(F.bit_count("taken")).alias("occupied_rooms"))
    return taken.join(kinds, GROUP).select(
        *GROUP, "night", "type_name", "occupied_rooms", F.col("of_type").alias("rooms_of_type"),
        ratio2(F.col("occupied_rooms") * 100, F.col("of_type")).alias("occupancy_pct"),
        (F.col("occupied_rooms") == F.col("of_type")).alias("sold_out"))


OCCUPANCY_BY_ROOM_TYPE_SQL = f"""
WITH n AS (SELECT DISTINCT b.room_id, CAST(b.check_in_date + CAST(i AS INTEGER) AS DATE) AS night
           FROM {B} b, generate_series(0, b.check_out_date - b.check_in_date - 1) g(i)
           WHERE {ACTIVE} AND b.check_out_date > b.check_in_date),
o AS (SELECT r.hotel_id, r.room_type_id, n.night, COUNT(*)::BIGINT AS occupied_rooms
      FROM n JOIN rooms r ON r.room_id = n.room_id GROUP BY ALL),
k AS (SELECT hotel_id, room_type_id, COUNT(*)::BIGINT AS rooms_of_type FROM rooms GROUP BY ALL)
SELECT o.hotel_id, o.room_type_id, o.night, t.type_name, o.occupied_rooms, k.rooms_of_type,
       {r2('100 * o.occupied_rooms', 'k.rooms_of_type')} AS occupancy_pct, o.occupied_rooms = k.rooms_of_type AS sold_out
FROM o JOIN k USING (hotel_id, room_type_id) LEFT JOIN room_types t ON t.room_type_id = o.room_type_id
"""


# ---------------------------------------------------------------------------
def rates_and_availability(t: Tables, first_night: str = "2026-04-01", nights: int = 90) -> DataFrame:
    """Rooms, free rooms and the price of every room type on each of ``nights``
    nights.  A night costs the base price times the multiplier of its season, as
    in ``price_stays_by_season``."""
    first = dt.date.fromisoformat(first_night)
    last = first + dt.timedelta(nights - 1)
    stays = unique_bookings(t.bookings, "room_id", "check_in_date", "check_out_date",
                            where=is_active() & (F.col("check_out_date") > F.col("check_in_date"))
                            & (F.col("check_in_date") <= F.lit(last)) & (F.col("check_out_date") > F.lit(first)))
    held = F.sequence(F.greatest("check_in_date", F.lit(first)), F.least(F.date_sub("check_out_date", 1), F.lit(last)))
    taken = (stays.select("room_id", F.explode(held).alias("night")).distinct()
             .join(t.rooms.select("room_id", "room_type_id"), "room_id")
             .groupBy("room_type_id", "night").agg(F.count(F.lit(1)).alias("_taken")))
    rooms = t.rooms.groupBy("room_type_id").agg(F.count(F.lit(1)).alias("_rooms"))
    seasons = season_segments(t.seasonal_pricing).where((F.col("seg_start") <= F.lit(last)) & (F.col("seg_end") > F.lit(first)))
    seasons = seasons.select("room_type_id", "price_multiplier", F.explode(F.sequence(
        F.greatest("seg_start", F.lit(first)), F.least(F.date_sub("seg_end", 1), F.lit(last)))).alias("night"))
    night = ["room_type_id", "night"]
    calendar = t.room_types.join(rooms, "room_type_id", "left").select(
        "room_type_id", "hotel_id", "base_price", F.coalesce("_rooms", F.lit(0)).cast("long").alias("rooms"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night"))
    return calendar.join(taken, night, "left").join(seasons, night, "left").select(
        *night, "hotel_id", "rooms", (F.col("rooms") - F.coalesce("_taken", F.lit(0))).alias("free_rooms"),
        round_money(F.col("base_price") * F.coalesce("price_multiplier", F.lit(Decimal("1.00")))).alias("price"))


RATES_AND_AVAILABILITY_SQL = f"""
WITH n AS (SELECT CAST(DATE '2026-04-01' + CAST(i AS INTEGER) AS DATE) AS night FROM range(90) r(i)),
o AS (SELECT r.room_type_id, n.night, COUNT(DISTINCT b.room_id) AS taken
      FROM {B} b JOIN n ON b.check_in_date <= n.night AND n.night < b.check_out_date JOIN rooms r ON r.room_id = b.room_id
      WHERE {ACTIVE} GROUP BY ALL),
k AS (SELECT room_type_id, COUNT(*) AS rooms FROM rooms GROUP BY room_type_id),
s AS (SELECT p.room_type_id, n.night, arg_min(coalesce(p.price_multiplier, 1), p.pricing_id) AS multiplier
      FROM seasonal_pricing p JOIN n ON n.night BETWEEN p.start_date AND p.end_date GROUP BY ALL)
SELECT t.room_type_id, n.night, t.hotel_id, coalesce(k.rooms, 0)::BIGINT AS rooms,
       (coalesce(k.rooms, 0) - coalesce(o.taken, 0))::BIGINT AS free_rooms,
       CAST(round(t.base_price * coalesce(s.multiplier, CAST(1 AS DECIMAL(4,2))), 2) AS DECIMAL(20,2)) AS price
FROM room_types t CROSS JOIN n LEFT JOIN k ON k.room_type_id = t.room_type_id
LEFT JOIN o ON o.room_type_id = t.room_type_id AND o.night = n.night
LEFT JOIN s ON s.room_type_id = t.room_type_id AND s.night = n.night
"""
