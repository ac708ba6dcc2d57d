"""Simulated stays, payments and ratings for stored hotels, rooms and guests.

Every value of a simulated booking is drawn from a hash of the seed, the name of
the column and the booking's number.  Columns are therefore independent of each
other, and the same seed gives the same rows on any number of machines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.schemas import MONEY
from hostelry.functions.numbering import with_position
from hostelry.operators.derive import PAYMENT_STATUS_WEIGHTS, sample_exact
from hostelry.schemas import PAYMENT_METHODS, TABLES
from hostelry.session import saved
from hostelry.tables import Tables, conform

FIRST_DAY, LAST_DAY = dt.date(2021, 1, 1), dt.date(2025, 12, 30)
BOOKINGS_PER_GUEST = Decimal("5.5")
REVIEWED_SHARE = Decimal("0.45")
# Values and their weights: nights of a stay, states of past and later ones, ratings.
NIGHTS = {1: 15, 2: 25, 3: 20, 4: 15, 5: 10, 7: 8, 10: 4, 14: 3}
PAST_STATUS = {"confirmed": 15, "cancelled": 10, "completed": 75}
LATER_STATUS = {"confirmed": 85, "cancelled": 15}
RATINGS = {1: 5, 2: 8, 3: 17, 4: 35, 5: 35}


def _below(seed: int, stream: str, limit: Column | int) -> Column:
    """A whole number from 0, less than ``limit``, each equally likely."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("long"), F.lit(stream), "booking_id"), F.lit(limit) if isinstance(limit, int) else limit)


def _weighted(seed: int, stream: str, weights: dict) -> Column:
    """One of the keys of ``weights``, as likely as its weight."""
    values = [value for value, weight in weights.items() for _ in range(weight)]
    return F.get(F.array(*map(F.lit, values)), _below(seed, stream, len(values)).cast("int"))


def simulate_bookings(t: Tables, seed: int = 42) -> DataFrame:
    """Simulated bookings with what was asked for them, the state of the
    payment, and a ``rating`` for an exact share of the completed ones.

    There are five and a half bookings for each guest.  Guests, hotels, the
    rooms of a hotel and days are all equally likely.  Rooms need a known type
    with a price that isn't negative; hotels without such rooms get no
    bookings, and without guests or rooms there are none."""
    guests = saved(with_position(t.guests.select("guest_id").distinct(), [F.col("guest_id")]).select("guest_id", F.col("_pos").alias("guest_no")), "guests")
    priced = t.room_types.where("base_price >= 0").select("room_type_id", "base_price")
    usable = (t.rooms.select("room_id", "hotel_id", "room_type_id").join(priced, "room_type_id")
              .join(t.hotels.select("hotel_id"), "hotel_id", "left_semi"))
    rooms = with_position(usable, [F.col("room_id")], by=["hotel_id"])
    rooms = saved(rooms.select("hotel_id", "room_id", "base_price", F.col("_pos").alias("room_no"), F.col("_total").alias("rooms")), "rooms")
    hotels = with_position(rooms.select("hotel_id", "rooms").distinct(), [F.col("hotel_id")])
    hotels = saved(hotels.select("hotel_id", "rooms", F.col("_pos").alias("hotel_no")), "hotels")
    n_guests, n_hotels = guests.count(), hotels.count()
    wanted = int(BOOKINGS_PER_GUEST * n_guests) if n_hotels else 0

    drawn = (t.guests.sparkSession.range(1, wanted + 1).withColumnRenamed("id", "booking_id")
             .withColumn("guest_no", _below(seed, "guest", max(1, n_guests)))
             .withColumn("hotel_no", _below(seed, "hotel", max(1, n_hotels)))
             .join(hotels, "hotel_no").withColumn("room_no", _below(seed, "room", F.col("rooms")))
             .join(rooms.drop("rooms"), ["hotel_id", "room_no"]).join(guests, "guest_no"))
    check_in = F.date_add(F.lit(FIRST_DAY), _below(seed, "check_in", (LAST_DAY - FIRST_DAY).days + 1).cast("int"))
    stays = (drawn.withColumn("check_in_date", check_in).withColumn("_nights", _weighted(seed, "nights", NIGHTS))
             .withColumn("check_out_date", F.date_add("check_in_date", F.col("_nights"))))
    later = F.col("check_out_date") > F.lit(dt.date(2025, 12, 31))
    status = F.when(later, _weighted(seed, "later", LATER_STATUS)).otherwise(_weighted(seed, "past", PAST_STATUS))
    asked = F.col("base_price") * F.col("_nights") * (9500 + _below(seed, "amount", 2001)).cast("decimal(5,0)") / 10000
    paid = F.lit(None).cast("string")
    for state, weights in PAYMENT_STATUS_WEIGHTS.items():
        paid = F.when(F.col("booking_status") == state, _weighted(seed, "payment", weights)).otherwise(paid)
    bookings = saved(stays.select(
        "booking_id", "guest_id", "hotel_id", "room_id",
        F.greatest(F.date_sub("check_in_date", _below(seed, "lead", 61).cast("int")), F.lit(FIRST_DAY)).alias("booking_date"),
        "check_in_date", "check_out_date", (1 + _below(seed, "party", 4)).cast("short").alias("num_guests"),
        status.alias("booking_status"), F.round(asked, 2).cast(MONEY).alias("amount"))
        .withColumn("payment_status", paid), "simulated")
    reviewed = sample_exact(bookings.where("booking_status = 'completed'").select("booking_id"), "booking_id", REVIEWED_SHARE, seed)
    rating = reviewed.select("booking_id", _weighted(seed, "rating", RATINGS).cast("short").alias("rating"))
    return bookings.join(rating, "booking_id", "left")


def simulated_tables(t: Tables, simulated: DataFrame, seed: int = 42) -> Tables:
    """``t`` with its bookings, payments and reviews replaced by simulated ones:
    one payment for each booking on its booking date, and a review on the day
    of check-out for each rating."""
    method = _weighted(seed, "method", dict.fromkeys(PAYMENT_METHODS, 1))
    payments = simulated.select(F.col("booking_id").alias("payment_id"), "booking_id", F.col("booking_date").alias("payment_date"),
                                "amount", method.alias("payment_method"), "payment_status")
    reviews = simulated.where("rating IS NOT NULL").select(
        F.col("booking_id").alias("review_id"), "booking_id", "guest_id", "rating", F.col("check_out_date").alias("review_date"),
        F.lit(None).cast("string").alias("comment"))
    return t.replace(bookings=conform(simulated, TABLES["bookings"]), payments=payments, reviews=reviews)
