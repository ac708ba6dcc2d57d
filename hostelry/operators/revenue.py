"""Revenue by the nights that earned it, and paid amounts against quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.functions.exact import TOTAL, is_active, month_start, nights
from hostelry.functions.sqltext import ACTIVE, B, P
from hostelry.operators.analytics import payments_per_booking
from hostelry.operators.derive import PRICE_STAYS_BY_SEASON_SQL, price_stays_by_season
from hostelry.tables import Tables, unique_bookings, unique_payments


def earned_revenue_by_month(t: Tables) -> DataFrame:
    """Per hotel and month, the nights of active stays and what they earned.

    A stay's paid amount is split over its nights in whole cents; nights that
    get a cent more come first, so the shares add up to the amount.  A month's
    part follows from how many nights precede it, without a row for each night."""
    stays = unique_bookings(t.bookings, "hotel_id", "check_in_date", "check_out_date",
                            where=is_active() & (F.col("check_out_date") > F.col("check_in_date")))
    stays = stays.join(payments_per_booking(t).select("booking_id", "paid_sum"), "booking_id", "left").select(
        "hotel_id", "check_in_date", nights().cast("long").alias("n"),
        (F.coalesce("paid_sum", F.lit(0)) * 100).cast("long").alias("paid"),
        F.explode(F.sequence(month_start("check_in_date"), month_start(F.date_sub("check_out_date", 1)),
                             F.expr("interval 1 month"))).alias("earned_month"))
    before = F.greatest(F.datediff("earned_month", "check_in_date"), F.lit(0)).cast("long")
    until = F.least(F.datediff(F.add_months("earned_month", 1), "check_in_date"), F.col("n"))
    split = stays.withColumn("before", before).withColumn("until", until).withColumn("larger", F.abs("paid") % F.col("n"))
    share = (F.expr("abs(paid) div n") * (F.col("until") - F.col("before"))
             + F.least("until", "larger") - F.least("before", "larger"))
    return split.groupBy("hotel_id", "earned_month").agg(
        F.sum(F.col("until") - F.col("before")).alias("nights"),
        (F.sum(F.sign("paid").cast("long") * share).cast("decimal(20,0)") / 100).cast(TOTAL).alias("earned_revenue"))


EARNED_REVENUE_BY_MONTH_SQL = f"""
WITH p AS (SELECT booking_id, SUM(amount) AS paid FROM {P} WHERE payment_status = 'paid' GROUP BY booking_id),
s AS (SELECT b.*, CAST(coalesce(p.paid, 0) * 100 AS BIGINT) AS c, b.check_out_date - b.check_in_date AS n
      FROM {B} b LEFT JOIN p ON p.booking_id = b.booking_id WHERE {ACTIVE} AND b.check_out_date > b.check_in_date),
d AS (SELECT hotel_id, date_trunc('month', check_in_date + CAST(i AS INTEGER))::DATE AS earned_month,
             sign(c) * (abs(c) // n + CASE WHEN i < abs(c) % n THEN 1 ELSE 0 END) AS share
      FROM s, generate_series(0, n - 1) g(i))
SELECT hotel_id, earned_month, COUNT(*)::BIGINT AS nights, CAST(CAST(SUM(share) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS earned_revenue
FROM d GROUP BY hotel_id, earned_month
"""


# ---------------------------------------------------------------------------
def stays_off_quote(t: Tables, tolerance_pct: int = 15) -> DataFrame:
    """``(booking_id, hotel_id, stay_month, quoted_amount, paid_amount, off)`` of
    active stays that are paid for: ``off`` when the paid amount differs from the
    night-by-night seasonal quote by more than ``tolerance_pct`` percent of it.
    Stays with a pending payment are not judged yet."""
    paid = F.when(F.col("payment_status") == "paid", F.col("amount"))
    payments = (unique_payments(t.payments, "amount", "payment_status").groupBy("booking_id")
                .agg(F.sum(paid).cast(TOTAL).alias("paid_amount"), F.count_if(F.col("payment_status") == "pending").alias("_pending"))
                .where("paid_amount IS NOT NULL AND _pending = 0").drop("_pending"))
    stays = unique_bookings(t.bookings, "hotel_id", "check_in_date", where=is_active())
    quotes = price_stays_by_season(t).select("booking_id", "quoted_amount")
    apart = F.abs(F.col("paid_amount") - F.col("quoted_amount")) * 100
    return stays.join(payments, "booking_id").join(quotes, "booking_id").select(
        "booking_id", "hotel_id", month_start("check_in_date").alias("stay_month"), "quoted_amount", "paid_amount",
        (apart > F.abs("quoted_amount") * tolerance_pct).alias("off"))


def rate_parity(judged: DataFrame) -> DataFrame:
    """Judged stays per hotel and month: how many were paid over and under the
    quote, and by how much in all."""
    difference = F.col("paid_amount") - F.col("quoted_amount")
    return judged.groupBy("hotel_id", "stay_month").agg(
        F.count(F.lit(1)).alias("stays_judged"), F.count_if(F.col("off") & (difference > 0)).alias("stays_over"),
        F.count_if(F.col("off") & (difference < 0)).alias("stays_under"),
        F.sum(F.when(F.col("off"), difference).otherwise(0)).cast(TOTAL).alias("net_difference"))


RATE_PARITY_AUDIT_SQL = f"""
WITH q AS ({PRICE_STAYS_BY_SEASON_SQL}),
p AS (SELECT booking_id, SUM(amount) FILTER (WHERE payment_status = 'paid') AS paid,
             COUNT(*) FILTER (WHERE payment_status = 'pending') AS pending FROM {P} GROUP BY booking_id),
j AS (SELECT b.hotel_id, date_trunc('month', b.check_in_date)::DATE AS stay_month, p.paid - q.quoted_amount AS diff,
             abs(p.paid - q.quoted_amount) * 100 > 15 * abs(q.quoted_amount) AS off
      FROM {B} b JOIN q ON q.booking_id = b.booking_id JOIN p ON p.booking_id = b.booking_id
      WHERE {ACTIVE} AND p.paid IS NOT NULL AND p.pending = 0)
SELECT hotel_id, stay_month, COUNT(*)::BIGINT AS stays_judged, COUNT(*) FILTER (WHERE off AND diff > 0)::BIGINT AS stays_over,
       COUNT(*) FILTER (WHERE off AND diff < 0)::BIGINT AS stays_under,
       CAST(coalesce(SUM(diff) FILTER (WHERE off), 0) AS DECIMAL(20,2)) AS net_difference
FROM j GROUP BY hotel_id, stay_month
"""
