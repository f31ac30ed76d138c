"""Every report with expected-result SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from aerotrace.operators import cotravel_sql, itinerary_sql, legs_sql, register_sql
from aerotrace.plans import jobs
from tests.oracle import assert_same, duck

CASES = {
    "clean_legs": legs_sql.CLEAN_LEGS,
    "distinct_flights": legs_sql.DISTINCT_FLIGHTS,
    "flights_per_month": legs_sql.FLIGHTS_PER_MONTH,
    "flights_per_year_month": legs_sql.FLIGHTS_PER_YEAR_MONTH,
    "flight_date_conflicts": legs_sql.FLIGHT_DATE_CONFLICTS,
    "late_legs": legs_sql.LATE_LEGS,
    "leg_routes": legs_sql.LEG_ROUTES,
    "route_flight_counts": legs_sql.ROUTE_FLIGHT_COUNTS,
    "validate_flight_legs": legs_sql.VALIDATE_FLIGHT_LEGS,
    "countries_reachable": legs_sql.COUNTRIES_REACHABLE,
    "clean_passengers": register_sql.CLEAN_PASSENGERS,
    "passenger_name_conflicts": register_sql.PASSENGER_NAME_CONFLICTS,
    "silent_passengers": register_sql.SILENT_PASSENGERS,
    "unknown_passenger_legs": register_sql.UNKNOWN_PASSENGER_LEGS,
    "bookings": register_sql.BOOKINGS,
    "bookings_between": register_sql.BOOKINGS_BETWEEN,
    "flyer_counts": register_sql.FLYER_COUNTS,
    "top_flyers": register_sql.TOP_FLYERS,
    "top_flyers_per_month": register_sql.TOP_FLYERS_PER_MONTH,
    "active_passengers": register_sql.ACTIVE_PASSENGERS,
    "passenger_flights": cotravel_sql.PASSENGER_FLIGHTS,
    "passengers_per_month": register_sql.PASSENGERS_PER_MONTH,
    "countries_visited": register_sql.COUNTRIES_VISITED,
    "co_passengers": cotravel_sql.CO_PASSENGERS,
    "together": cotravel_sql.TOGETHER,
    "together_strict": cotravel_sql.TOGETHER_STRICT,
    "together_active": cotravel_sql.TOGETHER_ACTIVE,
    "together_rows": cotravel_sql.TOGETHER_ROWS,
    "together_jan_apr": cotravel_sql.TOGETHER_JAN_APR,
    "together_aug_dec": cotravel_sql.TOGETHER_AUG_DEC,
    "together_end_exclusive": cotravel_sql.TOGETHER_END_EXCLUSIVE,
    "together_common_days": cotravel_sql.TOGETHER_COMMON_DAYS,
    "together_between_rows": cotravel_sql.TOGETHER_BETWEEN_ROWS,
    "together_by_month": cotravel_sql.TOGETHER_BY_MONTH,
    "top_pairs": cotravel_sql.TOP_PAIRS,
    "co_traveller_counts": cotravel_sql.CO_TRAVELLER_COUNTS,
    "flight_loads": cotravel_sql.FLIGHT_LOADS,
    "shared_days": cotravel_sql.SHARED_DAYS,
    "month_restatements": legs_sql.MONTH_RESTATEMENTS,
    "nights_by_country": itinerary_sql.NIGHTS_BY_COUNTRY,
    "visits": itinerary_sql.VISITS,
    "trips": itinerary_sql.TRIPS,
    "first_visits": itinerary_sql.FIRST_VISITS,
    "longest_run_distinct": itinerary_sql.LONGEST_RUN_DISTINCT,
    "longest_run_first_visit": itinerary_sql.LONGEST_RUN_FIRST_VISIT,
    "longest_run_raw": itinerary_sql.LONGEST_RUN_RAW,
    "top_longest_runs": itinerary_sql.TOP_LONGEST_RUNS,
    "visits_from_routes": itinerary_sql.VISITS_FROM_ROUTES,
    "route_runs": itinerary_sql.ROUTE_RUNS,
    "route_first_visits": itinerary_sql.ROUTE_FIRST_VISITS,
    "passenger_summary": itinerary_sql.PASSENGER_SUMMARY,
    "report_csv_roundtrip": register_sql.TOP_FLYERS,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), CASES[name])
