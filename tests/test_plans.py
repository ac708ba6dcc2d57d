"""Physical plans of the reports: no Cartesian products or nested-loop joins,
no row-at-a-time Python, and filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from hostelry.plans import jobs

REPORT_JOBS = [
    "revenue_by_hotel", "bookings_by_room_type", "bookings_by_city", "rating_by_hotel", "bookings_by_month",
    "repeat_guests", "occupancy_rate", "revenue_by_hotel_room_type", "low_rated_hotels", "cancellation_rate",
    "average_stay", "unreviewed_stays", "revenue_rank_by_state", "monthly_revenue_growth", "top_guests_by_country",
    "running_bookings", "room_idle_gaps", "revenue_decline", "payment_delay", "seasonal_premium",
    "bookings_per_staff", "spend_quartiles", "adr_revpar_by_month", "hotel_scorecard", "daily_occupancy",
    "guest_lifetime_value", "payment_reconciliation", "double_booking_audit", "rating_distribution",
    "cancellation_by_lead_time", "signup_cohort_retention", "guest_return_gaps", "seasonal_revenue",
    "pending_payment_aging", "revenue_rollup", "rating_trend", "payment_method_mix", "check_not_null",
    "check_primary_keys", "check_unique_email", "check_foreign_keys", "check_rules", "check_consistency",
    "price_stays", "price_stays_by_season", "expand_stay_nights", "refresh_room_counts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_pair_joins_or_row_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def _scan(df, table: str) -> dict[str, str]:
    """Metadata (pushed filters, read schema) of the scan of ``table``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        md = leaf.metadata()
        location = md.get("Location")
        if location.isDefined() and f"/{table}.parquet" in location.get():
            return {k: md.get(k).get() for k in ("PushedFilters", "ReadSchema")}
    raise AssertionError(f"no scan of {table}")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    scan = _scan(jobs.occupancy_rate(spark, sf001), "bookings")
    assert "Not(EqualTo(booking_status,cancelled))" in scan["PushedFilters"]
    assert "GreaterThanOrEqual(check_in_date,2025-01-01)" in scan["PushedFilters"]
    assert scan["ReadSchema"] == ("struct<booking_id:bigint,hotel_id:bigint,check_in_date:date,"
                                  "check_out_date:date,booking_status:string>")
    pay = _scan(jobs.revenue_by_hotel(spark, sf001), "payments")
    assert "EqualTo(payment_status,paid)" in pay["PushedFilters"]
    assert pay["ReadSchema"] == "struct<payment_id:bigint,booking_id:bigint,amount:decimal(10,2),payment_status:string>"


@pytest.mark.parametrize("name", ["price_stays", "price_stays_by_season", "seasonal_premium", "seasonal_revenue"])
def test_stays_are_never_gathered_by_room_type(spark, sf001, name):
    """With broadcasts off, only rooms and seasons are shuffled by room type."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().sparkPlan()
        joins = [plan.apply(i) for i in range(200) if plan.apply(i) is not None]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_type = [j.toString() for j in joins if "Join" in j.nodeName() and "[room_type_id" in j.simpleString(500)]
    assert by_type and not any("/bookings.parquet" in tree for tree in by_type)
