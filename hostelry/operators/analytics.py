"""Further reports over the reservation tables: rates per room-night,
scorecards, occupancy by night, guest value, audits, cohorts and trends.

They follow the same rules as ``hostelry.operators.reports``: repeats of
bookings and payments count once, payments are summed per booking before a
booking-level join, and ids are aggregated before names are attached.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions.exact import TOTAL, cents, is_active, month_start, nights, ratio2
from hostelry.functions.intervals import overlap_pairs
from hostelry.functions.sequence import next_in_group
from hostelry.functions.sqltext import ACTIVE, B, P, cents as sql_cents, r2
from hostelry.operators.derive import expand_children, season_segments, typed_rooms
from hostelry.tables import Tables, unique_bookings, unique_payments


def _zero() -> Column:
    return F.lit(Decimal("0.00")).cast(TOTAL)


def payments_per_booking(t: Tables) -> DataFrame:
    """Per booking: paid and refunded totals and counts of its payments.

    Payments are partitioned by booking id once; removing repeats, this
    aggregate and the next join to bookings reuse that partitioning.
    """
    pay = unique_payments(t, "amount", "payment_status")
    paid = F.col("payment_status") == "paid"
    refunded = F.col("payment_status") == "refunded"
    return pay.groupBy("booking_id").agg(
        F.sum(F.when(paid, F.col("amount"))).cast(TOTAL).alias("paid_sum"),
        F.count_if(paid).alias("paid_count"),
        F.sum(F.when(refunded, F.col("amount"))).cast(TOTAL).alias("refunded_sum"),
    )


def _rooms_per_hotel(t: Tables) -> DataFrame:
    return t.rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms_in_hotel"))


# ---------------------------------------------------------------------------
def adr_revpar_by_month(t: Tables) -> DataFrame:
    """Average paid rate per room-night and paid revenue per available
    room-night, per hotel and check-in month."""
    stays = unique_bookings(t, "hotel_id", "check_in_date", "check_out_date",
                            where=is_active() & (F.col("check_out_date") > F.col("check_in_date")))
    paid = payments_per_booking(t).select("booking_id", "paid_sum")
    monthly = (stays.join(paid, "booking_id", "left")
               .groupBy("hotel_id", month_start("check_in_date").alias("stay_month"))
               .agg(F.sum(nights()).cast("long").alias("room_nights"),
                    F.coalesce(F.sum("paid_sum"), _zero()).cast(TOTAL).alias("paid_revenue")))
    days = F.dayofmonth(F.last_day("stay_month"))
    return (monthly.join(_rooms_per_hotel(t), "hotel_id", "left")
            .select("hotel_id", "stay_month", "room_nights", "paid_revenue",
                    ratio2(cents(F.col("paid_revenue")), F.col("room_nights") * 100).alias("adr"),
                    ratio2(cents(F.col("paid_revenue")), F.col("rooms_in_hotel") * days * 100).alias("revpar")))


ADR_REVPAR_BY_MONTH_SQL = f"""
WITH pb AS (SELECT booking_id, SUM(amount) FILTER (WHERE payment_status = 'paid') AS paid FROM {P} GROUP BY booking_id),
m AS (SELECT b.hotel_id, CAST(date_trunc('month', b.check_in_date) AS DATE) AS stay_month,
             SUM(b.check_out_date - b.check_in_date)::BIGINT AS room_nights,
             CAST(coalesce(SUM(pb.paid), 0) AS DECIMAL(20,2)) AS paid_revenue
      FROM {B} b LEFT JOIN pb ON pb.booking_id = b.booking_id
      WHERE b.{ACTIVE} AND b.check_out_date > b.check_in_date GROUP BY 1, 2),
r AS (SELECT hotel_id, COUNT(*) AS n FROM rooms GROUP BY hotel_id)
SELECT m.hotel_id, m.stay_month, m.room_nights, m.paid_revenue,
       {r2(sql_cents('m.paid_revenue'), 'm.room_nights * 100')} AS adr,
       {r2(sql_cents('m.paid_revenue'), 'r.n * day(last_day(m.stay_month)) * 100')} AS revpar
FROM m LEFT JOIN r ON r.hotel_id = m.hotel_id
"""


# ---------------------------------------------------------------------------
def hotel_scorecard(t: Tables) -> DataFrame:
    """One row per hotel: bookings, cancellations, paid revenue, reviews,
    rating and stay length side by side."""
    bk = unique_bookings(t, "hotel_id", "booking_status", "check_in_date", "check_out_date")
    paid = payments_per_booking(t).select("booking_id", "paid_sum")
    per_booking = bk.join(paid, "booking_id", "left")
    b = per_booking.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("booking_status") == "cancelled").alias("cancelled"),
        F.sum("paid_sum").alias("paid_revenue"),
        F.sum(F.when(is_active(), nights())).alias("_nights"),
        F.count_if(is_active()).alias("_active"))
    r = (t.reviews.select("booking_id", "rating").join(bk.select("booking_id", "hotel_id"), "booking_id")
         .groupBy("hotel_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_rsum")))
    out = t.hotels.select("hotel_id", "name").join(b, "hotel_id", "left").join(r, "hotel_id", "left")
    n_bookings = F.coalesce(F.col("bookings"), F.lit(0)).cast("long")
    return out.select(
        "hotel_id", "name", n_bookings.alias("bookings"),
        F.coalesce(F.col("cancelled"), F.lit(0)).cast("long").alias("cancelled"),
        ratio2(F.col("cancelled") * 100, F.col("bookings")).alias("cancellation_rate_pct"),
        F.coalesce(F.col("paid_revenue"), _zero()).cast(TOTAL).alias("paid_revenue"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
        ratio2(F.col("_rsum"), F.col("reviews")).alias("avg_rating"),
        ratio2(F.col("_nights"), F.col("_active")).alias("avg_nights"))


HOTEL_SCORECARD_SQL = f"""
WITH pb AS (SELECT booking_id, SUM(amount) FILTER (WHERE payment_status = 'paid') AS paid FROM {P} GROUP BY booking_id),
b AS (SELECT b.hotel_id, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE booking_status = 'cancelled') AS cancelled,
             SUM(pb.paid) AS paid, SUM(check_out_date - check_in_date) FILTER (WHERE {ACTIVE}) AS nights,
             COUNT(*) FILTER (WHERE {ACTIVE}) AS active
      FROM {B} b LEFT JOIN pb ON pb.booking_id = b.booking_id GROUP BY b.hotel_id),
r AS (SELECT b.hotel_id, COUNT(*) AS reviews, SUM(v.rating) AS rsum FROM reviews v JOIN {B} b ON b.booking_id = v.booking_id
      GROUP BY b.hotel_id)
SELECT h.hotel_id, h.name, coalesce(b.bookings, 0)::BIGINT AS bookings, coalesce(b.cancelled, 0)::BIGINT AS cancelled,
       {r2('100 * b.cancelled', 'b.bookings')} AS cancellation_rate_pct,
       CAST(coalesce(b.paid, 0) AS DECIMAL(20,2)) AS paid_revenue, coalesce(r.reviews, 0)::BIGINT AS reviews,
       {r2('r.rsum', 'r.reviews')} AS avg_rating, {r2('b.nights', 'b.active')} AS avg_nights
FROM hotels h LEFT JOIN b ON b.hotel_id = h.hotel_id LEFT JOIN r ON r.hotel_id = h.hotel_id
"""


# ---------------------------------------------------------------------------
def compare_hotels(before: Tables, after: Tables) -> DataFrame:
    """Bookings, cancellations and paid revenue of every hotel in two states of the tables."""
    measures = ["bookings", "cancelled", "paid_revenue"]
    old, new = (hotel_scorecard(t).select("hotel_id", *(F.col(m).alias(f"{m}_{when}") for m in measures))
                for when, t in (("before", before), ("after", after)))
    return old.join(new, "hotel_id").select("hotel_id", *(f"{m}_{when}" for m in measures for when in ("before", "after")))


# ---------------------------------------------------------------------------
def daily_occupancy(t: Tables) -> DataFrame:
    """Rooms occupied per hotel and night, each room once per night."""
    stays = unique_bookings(t, "hotel_id", "room_id", "check_in_date", "check_out_date",
                            where=is_active() & (F.col("check_out_date") > F.col("check_in_date")))
    nights_rows = (expand_children(stays, nights(), "_k")
                   .select("hotel_id", "room_id", F.date_add("check_in_date", F.col("_k") - 1).alias("night")))
    per_room = nights_rows.groupBy("hotel_id", "night", "room_id").agg(F.count(F.lit(1)).alias("_stays"))
    per_night = per_room.groupBy("hotel_id", "night").agg(
        F.count(F.lit(1)).alias("occupied_rooms"), F.sum("_stays").cast("long").alias("stays"))
    rooms = _rooms_per_hotel(t)
    out = per_night.join(rooms, "hotel_id", "left")
    n_rooms = F.coalesce(F.col("rooms_in_hotel"), F.lit(0)).cast("long")
    return out.select("hotel_id", "night", "occupied_rooms", "stays", n_rooms.alias("rooms_in_hotel"),
                      ratio2(F.col("occupied_rooms") * 100, n_rooms).alias("occupancy_pct"))


DAILY_OCCUPANCY_SQL = f"""
WITH n AS (SELECT b.hotel_id, b.room_id, CAST(d AS DATE) AS night
           FROM {B} b, generate_series(b.check_in_date, b.check_out_date - 1, INTERVAL 1 DAY) g(d)
           WHERE b.{ACTIVE} AND b.check_out_date > b.check_in_date),
r AS (SELECT hotel_id, COUNT(*) AS c FROM rooms GROUP BY hotel_id),
a AS (SELECT hotel_id, night, COUNT(DISTINCT room_id)::BIGINT AS occupied_rooms, COUNT(*)::BIGINT AS stays FROM n GROUP BY 1, 2)
SELECT a.hotel_id, a.night, a.occupied_rooms, a.stays, coalesce(r.c, 0)::BIGINT AS rooms_in_hotel,
       {r2('100 * a.occupied_rooms', 'r.c')} AS occupancy_pct
FROM a LEFT JOIN r ON r.hotel_id = a.hotel_id
"""


# ---------------------------------------------------------------------------
def guest_lifetime_value(t: Tables) -> DataFrame:
    """Per guest with bookings: stays, nights, paid and refunded totals,
    first and last check-in, and reviews written."""
    bk = unique_bookings(t, "guest_id", "booking_status", "check_in_date", "check_out_date")
    pb = payments_per_booking(t).select("booking_id", "paid_sum", "refunded_sum")
    completed = F.col("booking_status") == "completed"
    per_guest = (bk.join(pb, "booking_id", "left").groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(completed).alias("completed_stays"),
        F.coalesce(F.sum(F.when(completed, nights())), F.lit(0)).cast("long").alias("nights"),
        F.coalesce(F.sum("paid_sum"), _zero()).cast(TOTAL).alias("paid_total"),
        F.coalesce(F.sum("refunded_sum"), _zero()).cast(TOTAL).alias("refunded_total"),
        F.min("check_in_date").alias("first_check_in"),
        F.max("check_in_date").alias("last_check_in")))
    reviews = t.reviews.groupBy("guest_id").agg(F.count(F.lit(1)).alias("reviews"))
    return (per_guest.join(t.guests.select("guest_id"), "guest_id")
            .join(reviews, "guest_id", "left")
            .withColumn("reviews", F.coalesce(F.col("reviews"), F.lit(0)).cast("long"))
            .select("guest_id", "bookings", "completed_stays", "nights", "paid_total", "refunded_total",
                    "first_check_in", "last_check_in", "reviews"))


GUEST_LIFETIME_VALUE_SQL = f"""
WITH pb AS (SELECT booking_id, SUM(amount) FILTER (WHERE payment_status = 'paid') AS paid,
                   SUM(amount) FILTER (WHERE payment_status = 'refunded') AS refunded FROM {P} GROUP BY booking_id),
g AS (SELECT b.guest_id, COUNT(*)::BIGINT AS bookings,
             COUNT(*) FILTER (WHERE booking_status = 'completed')::BIGINT AS completed_stays,
             coalesce(SUM(check_out_date - check_in_date) FILTER (WHERE booking_status = 'completed'), 0)::BIGINT AS nights,
             CAST(coalesce(SUM(pb.paid), 0) AS DECIMAL(20,2)) AS paid_total,
             CAST(coalesce(SUM(pb.refunded), 0) AS DECIMAL(20,2)) AS refunded_total,
             MIN(check_in_date) AS first_check_in, MAX(check_in_date) AS last_check_in
      FROM {B} b LEFT JOIN pb ON pb.booking_id = b.booking_id GROUP BY b.guest_id)
SELECT g.*, (SELECT COUNT(*) FROM reviews v WHERE v.guest_id = g.guest_id)::BIGINT AS reviews
FROM g JOIN guests x ON x.guest_id = g.guest_id
"""


# ---------------------------------------------------------------------------
def payment_reconciliation(t: Tables) -> DataFrame:
    """Bookings whose payments disagree with their status: completed without
    a paid payment, or cancelled and still paid."""
    bk = unique_bookings(t, "hotel_id", "booking_status",
                         where=F.col("booking_status").isin("completed", "cancelled"))
    pb = payments_per_booking(t).select("booking_id", "paid_sum", "paid_count")
    joined = bk.join(pb, "booking_id", "left")
    has_paid = F.coalesce(F.col("paid_count"), F.lit(0)) > 0
    issue = (F.when((F.col("booking_status") == "completed") & ~has_paid, F.lit("completed_unpaid"))
             .when((F.col("booking_status") == "cancelled") & has_paid, F.lit("cancelled_still_paid")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("booking_id", "hotel_id", "booking_status", "issue",
                    F.col("paid_sum").cast(TOTAL).alias("paid_total")))


PAYMENT_RECONCILIATION_SQL = f"""
WITH pb AS (SELECT booking_id, COUNT(*) FILTER (WHERE payment_status = 'paid') AS n,
                   SUM(amount) FILTER (WHERE payment_status = 'paid') AS s FROM {P} GROUP BY booking_id)
SELECT b.booking_id, b.hotel_id, b.booking_status,
       CASE WHEN b.booking_status = 'completed' THEN 'completed_unpaid' ELSE 'cancelled_still_paid' END AS issue,
       CAST(pb.s AS DECIMAL(20,2)) AS paid_total
FROM {B} b LEFT JOIN pb ON pb.booking_id = b.booking_id
WHERE (b.booking_status = 'completed' AND coalesce(pb.n, 0) = 0) OR (b.booking_status = 'cancelled' AND coalesce(pb.n, 0) > 0)
"""


# ---------------------------------------------------------------------------
def double_booking_audit(t: Tables) -> DataFrame:
    """Pairs of active stays in the same room that share a night."""
    stays = unique_bookings(t, "room_id", "check_in_date", "check_out_date",
                            where=is_active() & (F.col("check_out_date") > F.col("check_in_date")))
    a = stays.select("room_id", F.col("booking_id").alias("booking_id_a"),
                     F.col("check_in_date").alias("a_in"), F.col("check_out_date").alias("a_out"))
    b = stays.select("room_id", F.col("booking_id").alias("booking_id_b"),
                     F.col("check_in_date").alias("b_in"), F.col("check_out_date").alias("b_out"))
    pairs = overlap_pairs(a, b, "room_id", ("a_in", "a_out"), ("b_in", "b_out"))
    return (pairs.where(F.col("booking_id_a") < F.col("booking_id_b"))
            .select("room_id", "booking_id_a", "booking_id_b",
                    F.datediff(F.least("a_out", "b_out"), F.greatest("a_in", "b_in")).alias("overlap_nights")))


DOUBLE_BOOKING_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM {B} WHERE {ACTIVE} AND check_out_date > check_in_date)
SELECT a.room_id, a.booking_id AS booking_id_a, b.booking_id AS booking_id_b,
       CAST(least(a.check_out_date, b.check_out_date) - greatest(a.check_in_date, b.check_in_date) AS INTEGER) AS overlap_nights
FROM s a JOIN s b ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
"""


# ---------------------------------------------------------------------------
def rating_distribution(t: Tables) -> DataFrame:
    """Reviews per rating value for each hotel, with the exact mean."""
    bk = unique_bookings(t, "hotel_id")
    j = t.reviews.select("booking_id", "rating").join(bk, "booking_id")
    counts = [F.count_if(F.col("rating") == k).alias(f"rating_{k}") for k in range(1, 6)]
    agg = j.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("reviews"), *counts,
        F.count_if(~F.col("rating").between(1, 5)).alias("other_rating"),
        F.sum("rating").alias("_s"))
    return agg.select("hotel_id", "reviews", *[f"rating_{k}" for k in range(1, 6)], "other_rating",
                      ratio2(F.col("_s"), F.col("reviews")).alias("avg_rating"))


RATING_DISTRIBUTION_SQL = f"""
SELECT b.hotel_id, COUNT(*)::BIGINT AS reviews,
       {', '.join(f"COUNT(*) FILTER (WHERE r.rating = {k})::BIGINT AS rating_{k}" for k in range(1, 6))},
       COUNT(*) FILTER (WHERE r.rating NOT BETWEEN 1 AND 5)::BIGINT AS other_rating,
       {r2('SUM(r.rating)', 'COUNT(*)')} AS avg_rating
FROM reviews r JOIN {B} b ON b.booking_id = r.booking_id GROUP BY b.hotel_id
"""


# ---------------------------------------------------------------------------
def _lead_bucket(days: Column) -> Column:
    return (F.when(days < 0, "negative").when(days <= 6, "0-6").when(days <= 29, "7-29")
            .when(days <= 89, "30-89").otherwise("90+"))


def cancellation_by_lead_time(t: Tables) -> DataFrame:
    """Cancellation rate by days between booking and check-in."""
    bk = unique_bookings(t, "booking_date", "check_in_date", "booking_status")
    agg = (bk.groupBy(_lead_bucket(F.datediff("check_in_date", "booking_date")).alias("lead_bucket"))
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if(F.col("booking_status") == "cancelled").alias("cancelled")))
    return agg.withColumn("cancellation_rate_pct", ratio2(F.col("cancelled") * 100, F.col("bookings")))


CANCELLATION_BY_LEAD_TIME_SQL = f"""
WITH b AS (SELECT *, check_in_date - booking_date AS lead FROM {B})
SELECT CASE WHEN lead < 0 THEN 'negative' WHEN lead <= 6 THEN '0-6' WHEN lead <= 29 THEN '7-29'
            WHEN lead <= 89 THEN '30-89' ELSE '90+' END AS lead_bucket,
       COUNT(*)::BIGINT AS bookings, COUNT(*) FILTER (WHERE booking_status = 'cancelled')::BIGINT AS cancelled,
       {r2("100 * COUNT(*) FILTER (WHERE booking_status = 'cancelled')", 'COUNT(*)')} AS cancellation_rate_pct
FROM b GROUP BY 1
"""


# ---------------------------------------------------------------------------
def signup_cohort_retention(t: Tables) -> DataFrame:
    """Per sign-up month cohort, distinct guests staying in each later month."""
    guests = t.guests.select("guest_id", month_start("signup_date").alias("cohort_month"))
    stays = unique_bookings(t, "guest_id", "check_in_date", where=is_active())
    months = ((F.year("check_in_date") * 12 + F.month("check_in_date"))
              - (F.year("cohort_month") * 12 + F.month("cohort_month"))).cast("int")
    active = (stays.join(guests, "guest_id")
              .select("cohort_month", months.alias("months_after"), "guest_id").distinct()
              .groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("active_guests")))
    sizes = guests.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_after", "active_guests", "cohort_size")


SIGNUP_COHORT_RETENTION_SQL = f"""
WITH g AS (SELECT guest_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM guests),
s AS (SELECT g.cohort_month, CAST((year(b.check_in_date) * 12 + month(b.check_in_date))
                                  - (year(g.cohort_month) * 12 + month(g.cohort_month)) AS INTEGER) AS months_after, g.guest_id
      FROM {B} b JOIN g ON g.guest_id = b.guest_id WHERE b.{ACTIVE})
SELECT s.cohort_month, s.months_after, COUNT(DISTINCT s.guest_id)::BIGINT AS active_guests,
       (SELECT COUNT(*) FROM g g2 WHERE g2.cohort_month = s.cohort_month)::BIGINT AS cohort_size
FROM s GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def guest_return_gaps(t: Tables) -> DataFrame:
    """Days between each guest's consecutive active stays."""
    stays = unique_bookings(t, "guest_id", "check_in_date", "check_out_date", where=is_active())
    nxt = next_in_group(stays, by=["guest_id"], order=["check_in_date", "booking_id"],
                        carry=["booking_id", "check_in_date"])
    return (nxt.where(F.col("next_booking_id").isNotNull())
            .select("guest_id", "booking_id", "next_booking_id",
                    F.datediff("next_check_in_date", "check_out_date").alias("gap_days")))


GUEST_RETURN_GAPS_SQL = f"""
WITH s AS (SELECT guest_id, booking_id, check_out_date,
                  LEAD(booking_id) OVER w AS next_booking_id, LEAD(check_in_date) OVER w AS next_in
           FROM {B} WHERE {ACTIVE} WINDOW w AS (PARTITION BY guest_id ORDER BY check_in_date, booking_id))
SELECT guest_id, booking_id, next_booking_id, CAST(next_in - check_out_date AS INTEGER) AS gap_days
FROM s WHERE next_booking_id IS NOT NULL
"""


# ---------------------------------------------------------------------------
def seasonal_revenue(t: Tables) -> DataFrame:
    """Stays and paid revenue per room type name and the season of check-in."""
    stays = unique_bookings(t, "room_id", "check_in_date").join(typed_rooms(t), "room_id")
    segs = season_segments(t.seasonal_pricing).join(t.rooms.select("room_id", "room_type_id"), "room_type_id").select(
        F.col("room_id").alias("_seg_room"), "seg_start", "seg_end", "season_name")
    # Season segments of a type are disjoint, so a stay matches at most one;
    # the left join keeps stays outside every season.
    in_seg = ((F.col("_seg_room") == F.col("room_id")) & (F.col("seg_start") <= F.col("check_in_date"))
              & (F.col("check_in_date") < F.col("seg_end")))
    labelled = (stays.join(segs, in_seg, "left")
                .withColumn("season_name", F.coalesce(F.col("season_name"), F.lit("none"))))
    paid = payments_per_booking(t).select("booking_id", "paid_sum")
    return (labelled.join(paid, "booking_id", "left").groupBy("type_name", "season_name")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.coalesce(F.sum("paid_sum"), _zero()).cast(TOTAL).alias("paid_revenue")))


SEASONAL_REVENUE_SQL = f"""
WITH s AS (
  SELECT b.booking_id, rt.type_name,
         coalesce((SELECT sp.season_name FROM seasonal_pricing sp WHERE sp.room_type_id = r.room_type_id
                   AND sp.start_date <= b.check_in_date AND b.check_in_date <= sp.end_date
                   ORDER BY sp.pricing_id LIMIT 1), 'none') AS season_name
  FROM {B} b JOIN rooms r ON r.room_id = b.room_id JOIN room_types rt ON rt.room_type_id = r.room_type_id),
pb AS (SELECT booking_id, SUM(amount) FILTER (WHERE payment_status = 'paid') AS paid FROM {P} GROUP BY booking_id)
SELECT s.type_name, s.season_name, COUNT(*)::BIGINT AS stays, CAST(coalesce(SUM(pb.paid), 0) AS DECIMAL(20,2)) AS paid_revenue
FROM s LEFT JOIN pb ON pb.booking_id = s.booking_id GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def _age_bucket(days: Column) -> Column:
    return (F.when(days < 0, "future").when(days <= 30, "0-30").when(days <= 60, "31-60")
            .when(days <= 90, "61-90").otherwise("91+"))


def pending_payment_aging(t: Tables, as_of: str = "2026-03-31") -> DataFrame:
    """Pending payments per hotel by days outstanding at ``as_of``."""
    pay = unique_payments(t, "payment_date", "amount", where=F.col("payment_status") == "pending")
    j = pay.join(unique_bookings(t, "hotel_id"), "booking_id")
    age = F.datediff(F.lit(dt.date.fromisoformat(as_of)), F.col("payment_date"))
    return (j.groupBy("hotel_id", _age_bucket(age).alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("amount")))


PENDING_PAYMENT_AGING_SQL = f"""
WITH j AS (SELECT b.hotel_id, DATE '2026-03-31' - p.payment_date AS age, p.amount
           FROM {P} p JOIN {B} b ON b.booking_id = p.booking_id WHERE p.payment_status = 'pending')
SELECT hotel_id, CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                      WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_bucket,
       COUNT(*)::BIGINT AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS amount
FROM j GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def revenue_rollup(t: Tables) -> DataFrame:
    """Paid revenue by state, star rating and payment year, with subtotals
    (level 1: state and rating, level 2: state) and a grand total (level 3)."""
    pay = unique_payments(t, "payment_date", "amount", where=F.col("payment_status") == "paid")
    per_hotel_year = (pay.join(unique_bookings(t, "hotel_id"), "booking_id")
                      .groupBy("hotel_id", F.year("payment_date").alias("pay_year"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    j = per_hotel_year.join(t.hotels.select("hotel_id", "state", "star_rating"), "hotel_id")
    rolled = (j.rollup("state", "star_rating", "pay_year")
              .agg(F.sum("n").cast("long").alias("payments"), F.sum("s").cast(TOTAL).alias("revenue"),
                   F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "state", "star_rating",
                         F.col("pay_year").cast("int").alias("pay_year"), "payments", "revenue")


REVENUE_ROLLUP_SQL = f"""
WITH j AS (SELECT h.state, h.star_rating, CAST(year(p.payment_date) AS INTEGER) AS pay_year, p.amount
           FROM {P} p JOIN {B} b ON b.booking_id = p.booking_id JOIN hotels h ON h.hotel_id = b.hotel_id
           WHERE p.payment_status = 'paid')
SELECT 0 AS level, state, star_rating, pay_year, COUNT(*)::BIGINT AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue FROM j GROUP BY state, star_rating, pay_year
UNION ALL SELECT 1, state, star_rating, NULL, COUNT(*)::BIGINT, CAST(SUM(amount) AS DECIMAL(20,2)) FROM j GROUP BY state, star_rating
UNION ALL SELECT 2, state, NULL, NULL, COUNT(*)::BIGINT, CAST(SUM(amount) AS DECIMAL(20,2)) FROM j GROUP BY state
UNION ALL SELECT 3, NULL, NULL, NULL, COUNT(*)::BIGINT, CAST(SUM(amount) AS DECIMAL(20,2)) FROM j
"""


# ---------------------------------------------------------------------------
def rating_trend(t: Tables) -> DataFrame:
    """Monthly reviews and ratings per hotel with a three-month moving mean."""
    bk = unique_bookings(t, "hotel_id")
    monthly = (t.reviews.select("booking_id", "rating", "review_date").join(bk, "booking_id")
               .groupBy("hotel_id", month_start("review_date").alias("review_month"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_s")))
    idx = (F.year("review_month") * 12 + F.month("review_month")).cast("long")
    w = Window.partitionBy("hotel_id").orderBy(idx).rangeBetween(-2, 0)
    return monthly.select("hotel_id", "review_month", "reviews",
                          ratio2(F.col("_s"), F.col("reviews")).alias("avg_rating"),
                          ratio2(F.sum("_s").over(w), F.sum("reviews").over(w)).alias("avg_rating_3m"))


RATING_TREND_SQL = f"""
WITH m AS (SELECT b.hotel_id, CAST(date_trunc('month', r.review_date) AS DATE) AS review_month,
                  COUNT(*) AS reviews, SUM(r.rating) AS s
           FROM reviews r JOIN {B} b ON b.booking_id = r.booking_id GROUP BY 1, 2)
SELECT a.hotel_id, a.review_month, a.reviews::BIGINT AS reviews, {r2('a.s', 'a.reviews')} AS avg_rating,
       {r2('SUM(c.s)', 'SUM(c.reviews)')} AS avg_rating_3m
FROM m a JOIN m c ON c.hotel_id = a.hotel_id AND c.review_month <= a.review_month
  AND c.review_month >= CAST(a.review_month - INTERVAL 2 MONTH AS DATE)
GROUP BY a.hotel_id, a.review_month, a.reviews, a.s
"""


# ---------------------------------------------------------------------------
def payment_method_mix(t: Tables) -> DataFrame:
    """Payments and paid amounts per month and method, with each method's
    share of the month's payments."""
    pay = unique_payments(t, "payment_date", "payment_method", "payment_status", "amount")
    paid = F.col("payment_status") == "paid"
    agg = (pay.groupBy(month_start("payment_date").alias("pay_month"), "payment_method")
           .agg(F.count(F.lit(1)).alias("payments"), F.count_if(paid).alias("paid_payments"),
                F.coalesce(F.sum(F.when(paid, F.col("amount"))), _zero()).cast(TOTAL).alias("paid_amount")))
    month_total = F.sum("payments").over(Window.partitionBy("pay_month"))
    return agg.withColumn("share_pct", ratio2(F.col("payments") * 100, month_total))


PAYMENT_METHOD_MIX_SQL = f"""
WITH a AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS pay_month, payment_method, COUNT(*)::BIGINT AS payments,
                  COUNT(*) FILTER (WHERE payment_status = 'paid')::BIGINT AS paid_payments,
                  CAST(coalesce(SUM(amount) FILTER (WHERE payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS paid_amount
           FROM {P} GROUP BY 1, 2)
SELECT *, {r2('100 * payments', 'SUM(payments) OVER (PARTITION BY pay_month)')} AS share_pct FROM a
"""


# ---------------------------------------------------------------------------
def approx_distinct_guests(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct guests per hotel and check-in month (HyperLogLog++).
    Repeated rows cannot raise a distinct count, so no repeat removal is needed."""
    return (t.bookings.groupBy("hotel_id", month_start("check_in_date").alias("stay_month"))
            .agg(F.approx_count_distinct("guest_id", rsd).alias("approx_guests")))


def approx_stay_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of active stay nights per hotel."""
    stays = unique_bookings(t, "hotel_id", "check_in_date", "check_out_date", where=is_active())
    q = F.percentile_approx(nights(), [0.5, 0.9], accuracy)
    return (stays.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("hotel_id", "stays", F.col("_q")[0].cast("int").alias("median_nights"),
                    F.col("_q")[1].cast("int").alias("p90_nights")))


def approx_spend_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile boundaries of guests' total paid spend."""
    pay = unique_payments(t, "amount", where=(F.col("payment_status") == "paid") & F.col("amount").isNotNull())
    spend = (pay.join(unique_bookings(t, "guest_id"), "booking_id")
             .groupBy("guest_id").agg(F.sum("amount").cast(TOTAL).alias("spend")))
    q = F.percentile_approx("spend", [0.25, 0.5, 0.75], accuracy)
    return (spend.agg(F.count(F.lit(1)).alias("guests"), q.alias("_q"))
            .select("guests", *[F.col("_q")[i].cast(TOTAL).alias(n) for i, n in enumerate(["p25", "p50", "p75"])]))
