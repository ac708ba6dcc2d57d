"""Job entry points: each reads the tables of a folder and runs one operator
with its default parameters.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file
per table (``<folder>/<table>.parquet``), and returns a DataFrame.  Jobs that
also write (snapshots, quarantine tables, exports) write below the session's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostelry.operators import (analytics, anonymous, availability, derive, guests_and_demand, identity, models, quality, reports,
                                revenue, simulation)
from hostelry.session import fresh_location, saved
from hostelry.sources.csv import write_csv
from hostelry.sources.snapshot import publish_tables, write_snapshot
from hostelry.tables import read_feed, read_tables


def _report(name: str):
    op = reports.REPORTS[name]

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return op(read_tables(spark, folder))

    job.__name__ = name
    job.__doc__ = op.__doc__
    return job


revenue_by_hotel = _report("revenue_by_hotel")
bookings_by_room_type = _report("bookings_by_room_type")
bookings_by_city = _report("bookings_by_city")
rating_by_hotel = _report("rating_by_hotel")
bookings_by_month = _report("bookings_by_month")
repeat_guests = _report("repeat_guests")
occupancy_rate = _report("occupancy_rate")
revenue_by_hotel_room_type = _report("revenue_by_hotel_room_type")
low_rated_hotels = _report("low_rated_hotels")
cancellation_rate = _report("cancellation_rate")
average_stay = _report("average_stay")
unreviewed_stays = _report("unreviewed_stays")
revenue_rank_by_state = _report("revenue_rank_by_state")
monthly_revenue_growth = _report("monthly_revenue_growth")
top_guests_by_country = _report("top_guests_by_country")
running_bookings = _report("running_bookings")
room_idle_gaps = _report("room_idle_gaps")
revenue_decline = _report("revenue_decline")
payment_delay = _report("payment_delay")
seasonal_premium = _report("seasonal_premium")
bookings_per_staff = _report("bookings_per_staff")
spend_quartiles = _report("spend_quartiles")


# ---------------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in required columns of the nine tables."""
    return quality.check_not_null(read_tables(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL keys of the nine tables."""
    return quality.check_primary_keys(read_tables(spark, folder))


def check_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    """Guests sharing an email."""
    return quality.check_unique_email(read_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans over the eleven declared references."""
    return quality.check_foreign_keys(read_tables(spark, folder))


def check_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the twelve declared value rules."""
    return quality.check_rules(read_tables(spark, folder))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Partner feed values that do not fit the declared booking types."""
    return quality.check_types(read_feed(spark, folder))


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row counts against the expected counts of the standard workload."""
    return quality.reconcile_row_counts(read_tables(spark, folder))


def check_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking cross-table agreements the schema does not enforce."""
    return quality.check_consistency(read_tables(spark, folder))


# ---------------------------------------------------------------------------
def refresh_room_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels with their room count taken from the rooms table."""
    return derive.refresh_room_counts(read_tables(spark, folder))


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Season windows dated in 2027."""
    return derive.season_calendar(read_tables(spark, folder).seasonal_pricing, 2027)


def price_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay at base price times nights."""
    return derive.price_stays(read_tables(spark, folder))


def price_stays_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay quoted night by night with seasonal multipliers."""
    return derive.price_stays_by_season(read_tables(spark, folder))


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 45% of completed stays, seed 42."""
    return derive.sample_completed_stays(read_tables(spark, folder), "0.45", 42)


def assign_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """A payment status per stay drawn from weights by booking status, seed 42."""
    return derive.assign_payment_status(read_tables(spark, folder), 42)


def assign_within_group(spark: SparkSession, folder: str) -> DataFrame:
    """A room per stay drawn from its own hotel's rooms, seed 42."""
    return derive.assign_rooms(read_tables(spark, folder), 42)


def expand_stay_nights(spark: SparkSession, folder: str) -> DataFrame:
    """One row per night of each stay."""
    return derive.expand_stay_nights(read_tables(spark, folder))


# ---------------------------------------------------------------------------
def _tables_job(op, doc: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return op(read_tables(spark, folder))

    job.__name__ = op.__name__
    job.__doc__ = doc
    return job


adr_revpar_by_month = _tables_job(analytics.adr_revpar_by_month, "ADR and RevPAR per hotel and month.")
hotel_scorecard = _tables_job(analytics.hotel_scorecard, "One summary row per hotel.")
daily_occupancy = _tables_job(analytics.daily_occupancy, "Rooms occupied per hotel and night.")
guest_lifetime_value = _tables_job(analytics.guest_lifetime_value, "Per-guest stays, nights and spend.")
payment_reconciliation = _tables_job(analytics.payment_reconciliation, "Bookings whose payments disagree with status.")
double_booking_audit = _tables_job(analytics.double_booking_audit, "Overlapping active stays in one room.")
rating_distribution = _tables_job(analytics.rating_distribution, "Reviews per rating value per hotel.")
cancellation_by_lead_time = _tables_job(analytics.cancellation_by_lead_time, "Cancellation rate by lead time.")
signup_cohort_retention = _tables_job(analytics.signup_cohort_retention, "Guests staying per sign-up cohort.")
guest_return_gaps = _tables_job(analytics.guest_return_gaps, "Days between a guest's consecutive stays.")
seasonal_revenue = _tables_job(analytics.seasonal_revenue, "Stays and paid revenue per type and season.")
pending_payment_aging = _tables_job(analytics.pending_payment_aging, "Pending payments by age per hotel.")
revenue_rollup = _tables_job(analytics.revenue_rollup, "Paid revenue rollup by state, rating and year.")
rating_trend = _tables_job(analytics.rating_trend, "Monthly ratings with a 3-month moving mean.")
payment_method_mix = _tables_job(analytics.payment_method_mix, "Payment method shares per month.")
approx_distinct_guests = _tables_job(analytics.approx_distinct_guests, "Estimated distinct guests per hotel-month.")
approx_stay_quantiles = _tables_job(analytics.approx_stay_quantiles, "Approximate stay-length quantiles per hotel.")
approx_spend_quantiles = _tables_job(analytics.approx_spend_quantiles, "Approximate quartiles of guest spend.")


# ---------------------------------------------------------------------------
guest_identity_clusters = _tables_job(lambda t: identity.guest_identity_clusters(t.guests),
                                      "Guest records linked by email or phone.")
guest_identity_clusters.__name__ = "guest_identity_clusters"
cancellation_risk_model = _tables_job(models.cancellation_risk, "Cancellation probability of later bookings.")
review_rating_model = _tables_job(models.review_rating, "Predicted ratings of later reviews.")
demand_forecast = _tables_job(models.demand_forecast, "Daily check-in forecast per hotel.")
guest_segments = _tables_job(models.guest_segments, "Spend and stay-pattern segments of guests.")


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared column length."""
    return quality.check_text_lengths(read_tables(spark, folder))


# ---------------------------------------------------------------------------
earned_revenue_by_month = _tables_job(revenue.earned_revenue_by_month, "Revenue by the month of the nights that earned it.")
occupancy_by_room_type = _tables_job(availability.occupancy_by_room_type, "Occupied rooms per hotel, type and night.")


def rate_parity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stays paid 15 percent over or under their quote, per hotel and month; each
    of them is written with its amounts."""
    judged = saved(revenue.stays_off_quote(read_tables(spark, folder), 15), "judged")
    judged.where("off").drop("off").write.parquet(fresh_location(spark, "off_quote"))
    return revenue.rate_parity(judged)


def simulate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Five simulated years of stays for the stored hotels, rooms and guests,
    also published as tables."""
    t = read_tables(spark, folder)
    simulated = saved(simulation.simulate_bookings(t, 42), "simulated")
    publish_tables(spark, simulation.simulated_tables(t, simulated, 42), fresh_location(spark, "simulation"))
    return simulated


# ---------------------------------------------------------------------------
booking_pace = _tables_job(guests_and_demand.booking_pace, "Nights booked for the coming months against a year earlier.")
similar_hotels = _tables_job(guests_and_demand.similar_hotels, "The hotels that share most guests with each hotel.")
complaint_words = _tables_job(guests_and_demand.complaint_words, "The words that mark comments of low ratings, per hotel.")


def rates_and_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Free rooms and price of every room type for the next 90 nights, also
    written as CSV for booking partners."""
    calendar = saved(availability.rates_and_availability(read_tables(spark, folder)), "calendar")
    write_csv(calendar, fresh_location(spark, "rates_and_availability"))
    return calendar


def share_anonymous_tables(spark: SparkSession, folder: str, secret: str = "demo", k: int = 10) -> DataFrame:
    """Guests, bookings, payments and reviews written without what tells who the
    guests are; the guests as written.  Choose a ``secret`` of your own to share them."""
    copies = anonymous.anonymous_tables(read_tables(spark, folder), secret, k)
    at = write_snapshot(spark, fresh_location(spark, "anonymous"), list(copies.items()))
    return spark.read.schema(copies["guests"].schema).parquet(f"{at}/guests")
