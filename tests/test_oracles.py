"""Every query that has reference SQL returns exactly the rows of that SQL,
on the regular tables and on the small tables with NULLs and repeats."""

from __future__ import annotations

from collections import Counter

import pytest

from hostelry.operators import analytics, anonymous, availability, derive, guests_and_demand, quality, revenue
from hostelry.plans import jobs

from table_rows import duck, rows

CASES = (
    [(n, getattr(quality, n.upper() + "_SQL")) for n in (
        "check_not_null", "check_primary_keys", "check_unique_email", "check_foreign_keys", "check_rules",
        "check_types", "reconcile_row_counts", "check_consistency", "check_text_lengths")]
    + [(n, getattr(derive, n.upper() + "_SQL")) for n in (
        "refresh_room_counts", "season_calendar", "price_stays", "price_stays_by_season", "expand_stay_nights")]
    + [(n, getattr(analytics, n.upper() + "_SQL")) for n in (
        "adr_revpar_by_month", "hotel_scorecard", "daily_occupancy", "guest_lifetime_value",
        "payment_reconciliation", "double_booking_audit", "rating_distribution", "cancellation_by_lead_time",
        "signup_cohort_retention", "guest_return_gaps", "seasonal_revenue", "pending_payment_aging",
        "revenue_rollup", "rating_trend", "payment_method_mix")]
    + [("earned_revenue_by_month", revenue.EARNED_REVENUE_BY_MONTH_SQL), ("rate_parity_audit", revenue.RATE_PARITY_AUDIT_SQL),
       ("occupancy_by_room_type", availability.OCCUPANCY_BY_ROOM_TYPE_SQL),
       ("rates_and_availability", availability.RATES_AND_AVAILABILITY_SQL),
       ("share_anonymous_tables", anonymous.SHARE_ANONYMOUS_TABLES_SQL)]
    + [(n, getattr(guests_and_demand, n.upper() + "_SQL")) for n in ("booking_pace", "similar_hotels", "complaint_words")]
)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).sql(sql)
    assert got.columns == expected.columns
    assert Counter(rows(got)) == Counter(tuple(r) for r in expected.fetchall())
