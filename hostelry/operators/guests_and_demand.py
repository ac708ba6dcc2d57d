"""What bookings and comments tell about demand and guests: booking pace,
hotels that share guests, and the words of complaints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions.exact import is_active, month_start, nights, ratio2
from hostelry.functions.sqltext import ACTIVE, B, r2
from hostelry.tables import Tables, unique_bookings


def booking_pace(t: Tables, as_of: str = "2026-03-31", months: int = 3) -> DataFrame:
    """Per hotel and each of the ``months`` after that of ``as_of`` (at most 12):
    the nights booked so far, those booked a year earlier for the same month at the
    same point, and what that month came to.  A stay counts whole in the month
    of its check-in."""
    today = F.lit(dt.date.fromisoformat(as_of))
    first = F.add_months(month_start(today), 1)
    coming = F.sequence(first, F.add_months(first, months - 1), F.expr("interval 1 month"))
    stays = unique_bookings(t.bookings, "hotel_id", "check_in_date", "check_out_date", "booking_date",
                            where=is_active() & (F.col("check_out_date") > F.col("check_in_date")))
    stays = stays.select("hotel_id", "booking_date", nights().cast("long").alias("n"), month_start("check_in_date").alias("month"))
    now = F.col("month") >= first
    stays = stays.withColumn("stay_month", F.when(now, F.col("month")).otherwise(F.add_months("month", 12)))
    stays = stays.where((F.col("stay_month") >= first) & (F.col("stay_month") < F.add_months(first, months)))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    booked = stays.groupBy("hotel_id", "stay_month").agg(
        total(now & (F.col("booking_date") <= today)).alias("nights_booked"),
        total(~now & (F.col("booking_date") <= F.add_months(today, -12))).alias("nights_last_year"),
        total(~now).alias("final_last_year"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nights_booked", "nights_last_year", "final_last_year")]
    pace = t.hotels.select("hotel_id", F.explode(coming).alias("stay_month")).join(booked, ["hotel_id", "stay_month"], "left")
    return pace.select("hotel_id", "stay_month", *counts).withColumn(
        "pace_pct", ratio2((F.col("nights_booked") - F.col("nights_last_year")) * 100, F.col("nights_last_year")))


BOOKING_PACE_SQL = f"""
WITH m AS (SELECT CAST(DATE '2026-04-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS stay_month FROM range(3) r(i)),
s AS (SELECT hotel_id, booking_date, date_trunc('month', check_in_date)::DATE AS month, check_out_date - check_in_date AS n
      FROM {B} WHERE {ACTIVE} AND check_out_date > check_in_date),
g AS (SELECT h.hotel_id, m.stay_month,
             CAST(coalesce(SUM(n) FILTER (WHERE month = stay_month AND booking_date <= DATE '2026-03-31'), 0) AS BIGINT) AS nights_booked,
             CAST(coalesce(SUM(n) FILTER (WHERE month < stay_month AND booking_date <= DATE '2025-03-31'), 0) AS BIGINT) AS nights_last_year,
             CAST(coalesce(SUM(n) FILTER (WHERE month < stay_month), 0) AS BIGINT) AS final_last_year
      FROM hotels h CROSS JOIN m LEFT JOIN s
        ON s.hotel_id = h.hotel_id AND s.month IN (m.stay_month, CAST(m.stay_month - INTERVAL 12 MONTH AS DATE))
      GROUP BY ALL)
SELECT *, {r2('100 * (nights_booked - nights_last_year)', 'nights_last_year')} AS pace_pct FROM g
"""


# ---------------------------------------------------------------------------
def similar_hotels(t: Tables, most: int = 5) -> DataFrame:
    """Each hotel's ``most`` similar others by the guests they share, as a part
    of the guests that either has; hotels that share none are left out.

    Guests who stayed at the same set of hotels are counted together first, so
    pairs of hotels are formed once for each such set and not for each guest."""
    sets = (t.bookings.where(is_active()).groupBy("guest_id").agg(F.sort_array(F.collect_set("hotel_id")).alias("hotels"))
            .groupBy("hotels").agg(F.count(F.lit(1)).alias("guests")))
    pairs = (sets.select(F.explode("hotels").alias("hotel_id"), "hotels", "guests")
             .select("hotel_id", F.explode("hotels").alias("similar_hotel_id"), "guests")
             .groupBy("hotel_id", "similar_hotel_id").agg(F.sum("guests").alias("shared_guests")))
    # A hotel shares all its guests with itself.
    own = sets.select(F.explode("hotels").alias("hotel_id"), "guests").groupBy("hotel_id").agg(F.sum("guests").alias("_own"))
    other = own.select(F.col("hotel_id").alias("similar_hotel_id"), F.col("_own").alias("_other"))
    scored = pairs.where("hotel_id != similar_hotel_id").join(own, "hotel_id").join(other, "similar_hotel_id").withColumn(
        "similarity", F.col("shared_guests") / (F.col("_own") + F.col("_other") - F.col("shared_guests")))
    nearest = Window.partitionBy("hotel_id").orderBy(F.desc("similarity"), "similar_hotel_id")
    return (scored.withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= most)
            .select("hotel_id", "position", "similar_hotel_id", "shared_guests", "similarity"))


SIMILAR_HOTELS_SQL = f"""
WITH v AS (SELECT DISTINCT guest_id, hotel_id FROM bookings WHERE {ACTIVE}),
n AS (SELECT hotel_id, COUNT(*) AS guests FROM v GROUP BY hotel_id),
p AS (SELECT a.hotel_id, b.hotel_id AS similar_hotel_id, COUNT(*)::BIGINT AS shared_guests
      FROM v a JOIN v b ON a.guest_id = b.guest_id AND a.hotel_id <> b.hotel_id GROUP BY ALL),
s AS (SELECT p.*, shared_guests / CAST(x.guests + y.guests - shared_guests AS DOUBLE) AS similarity
      FROM p JOIN n x ON x.hotel_id = p.hotel_id JOIN n y ON y.hotel_id = p.similar_hotel_id)
SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY similarity DESC, similar_hotel_id) AS INTEGER) AS position,
       similar_hotel_id, shared_guests, similarity
FROM s QUALIFY position <= 5
"""


# ---------------------------------------------------------------------------
def complaint_words(t: Tables, most: int = 10, low_below: int = 3) -> DataFrame:
    """The ``most`` words per hotel that mark comments of ratings under
    ``low_below``: those with the largest share of its low reviews less their
    share of its other ones.  A review counts a word once, in lower case."""
    reviews = t.reviews.where("comment IS NOT NULL").join(unique_bookings(t.bookings, "hotel_id"), "booking_id")
    found = F.array_distinct(F.regexp_extract_all(F.lower("comment"), F.lit(r"(\p{L}+)"), F.lit(1)))
    # The empty word stands for the review itself, so that one pass counts both.
    words = reviews.select("hotel_id", (F.col("rating") < low_below).alias("low"), F.explode(F.array_append(found, F.lit(""))).alias("word"))
    counts = words.groupBy("hotel_id", "word").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews"))
    hotel = Window.partitionBy("hotel_id")

    def of_hotel(c: str) -> Column:
        return F.greatest(F.max(F.when(F.col("word") == "", F.col(c))).over(hotel), F.lit(1)).cast("decimal(19,0)")

    # Both shares over one denominator, which is the same for all words of a hotel.
    weight = F.col("low_reviews") * of_hotel("other_reviews") - F.col("other_reviews") * of_hotel("low_reviews")
    marked = counts.withColumn("_weight", weight).where("word != '' AND _weight > 0")
    place = F.row_number().over(hotel.orderBy(F.desc("_weight"), "word"))
    return marked.withColumn("position", place).where(F.col("position") <= most).select(
        "hotel_id", "position", "word", "low_reviews", "other_reviews")


COMPLAINT_WORDS_SQL = f"""
WITH r AS (SELECT b.hotel_id, v.rating < 3 AS low, list_distinct(regexp_extract_all(lower(v.comment), '\\p{{L}}+')) AS words
           FROM reviews v JOIN {B} b ON b.booking_id = v.booking_id WHERE v.comment IS NOT NULL),
n AS (SELECT hotel_id, COUNT(*) FILTER (WHERE low) AS l, COUNT(*) FILTER (WHERE NOT low) AS o FROM r GROUP BY hotel_id),
w AS (SELECT hotel_id, low, unnest(words) AS word FROM r),
c AS (SELECT hotel_id, word, COUNT(*) FILTER (WHERE low)::BIGINT AS low_reviews, COUNT(*) FILTER (WHERE NOT low)::BIGINT AS other_reviews
      FROM w GROUP BY ALL),
k AS (SELECT c.*, low_reviews * greatest(o, 1) - other_reviews * greatest(l, 1) AS weight FROM c JOIN n USING (hotel_id))
SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY weight DESC, word) AS INTEGER) AS position,
       word, low_reviews, other_reviews
FROM k WHERE weight > 0 QUALIFY position <= 10
"""
