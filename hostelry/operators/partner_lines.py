"""Which lines of a booking partner's feed can be booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.operators import reservations as rv
from hostelry.session import saved
from hostelry.tables import Tables

BOOKED, KNOWN, UNKNOWN, CLASH, INVALID = "booked", "known", "unknown reference", "clash", "invalid"


def judge_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """``(line_id, booking_id, outcome)`` of typed feed lines, each with a booking
    id of its own, judged one by one in ``line_id`` order: a line is refused if its
    booking is stored, its guest, hotel or room isn't, or its room is taken by an
    active stored stay or an earlier booked line.  Cancelled lines take no room."""
    lines = lines.withColumn("seq", F.col("line_id"))
    found = (lines.join(rv.present(lines, t.bookings, "booking_id", "_stored"), "booking_id", "left")
             .join(rv.present(lines, t.guests, "guest_id", "_guest"), "guest_id", "left")
             .join(rv.present(lines, t.hotels, "hotel_id", "_hotel"), "hotel_id", "left")
             .join(rv.present(lines, t.rooms, "room_id", "_room"), "room_id", "left")
             .join(rv.stored_clashes(lines, t), "seq", "left"))
    takes_room = F.col("booking_status") != "cancelled"
    outcome = (F.when(F.col("_stored"), F.lit(KNOWN))
               .when(F.col("_guest").isNull() | F.col("_hotel").isNull() | F.col("_room").isNull(), F.lit(UNKNOWN))
               .when(~takes_room, F.lit(BOOKED))
               .when(F.col("conflict_count") > 0, F.lit(CLASH)))
    judged = saved(found.select(*lines.columns, outcome.alias("outcome")), "judged")
    free = rv.decide_in_order(judged.where("outcome IS NULL")).select("seq", F.lit(BOOKED).alias("_free"))
    return judged.join(free, "seq", "left").select(
        "line_id", "booking_id", F.coalesce("outcome", "_free", F.lit(CLASH)).alias("outcome"))


def book_lines(t: Tables, lines: DataFrame) -> Tables:
    """The tables with ``lines`` added as bookings and the rooms of confirmed ones occupied."""
    occupied = lines.where("booking_status = 'confirmed'").select(
        F.col("line_id").alias("seq"), "room_id", F.lit("occupied").alias("new_status"))
    return t.replace(bookings=t.bookings.distinct().unionByName(lines.select(*t.bookings.columns)),
                     rooms=rv.apply_room_changes(t.rooms, occupied))
