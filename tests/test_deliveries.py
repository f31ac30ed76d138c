"""Loading deliveries, comparing reports, exporting and monthly trips on the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from aerotrace.operators.register import bookings
from aerotrace.plans import jobs
from aerotrace.sources import tables


@pytest.fixture(scope="module")
def three(spark, sf_odd):
    return (tables.read_inbound_lines(spark, sf_odd), tables.read_flight_legs(spark, sf_odd),
            tables.read_passengers(spark, sf_odd))


def test_reports_change_only_with_valid_lines(spark, sf_odd):
    rows = jobs.reports_after_load(spark, sf_odd).collect()
    assert rows and all(r.old_value != r.new_value for r in rows)
    assert any(r.report == "flights-per-month" for r in rows)


def test_variants_never_report_less_in_the_dataframe_settings(spark, sf_odd):
    rows = jobs.compare_report_variants(spark, sf_odd).collect()
    assert all(r.dataframe_value is not None and r.dataframe_value >= (r.loop_value or 0) for r in rows)


def test_exported_files_hold_every_row(spark, sf_odd, three):
    _, legs, people = three
    got = Counter(tuple(r) for r in jobs.export_source_files(spark, sf_odd).collect())
    want = Counter(("passengers", r.passenger_id, None, None, None, None, r.first_name or None, r.last_name or None)
                   for r in people.collect())
    want += Counter(("flightData", r.passenger_id, r.flight_id, r.origin or None, r.destination or None,
                     r.flight_date or None, None, None) for r in legs.collect())
    assert got == want


def test_monthly_trips_equal_a_walk_through_each_month(spark, sf_odd, three):
    _, legs, people = three
    months = defaultdict(list)
    for r in bookings(legs, people).where("flight_day is not null").collect():
        months[r.passenger_id, r.flight_day.year, r.flight_day.month].append(
            (r.flight_day, *((x is not None, x or "") for x in (r.flight_id, r.origin, r.destination))))
    want = {}
    for key, rows in months.items():
        homes, trips = 0, defaultdict(list)
        for row in sorted(rows, key=lambda r: (r[0], r[1][0], r[1][1] or 0, r[2], r[3])):
            for there, country in row[2:]:
                if country == "uk":
                    homes += 1
                elif there:
                    trips[homes].append(country)
        want |= {(*key, no): (len(v), len(set(v))) for no, v in trips.items()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.trips_by_passenger_month(spark, sf_odd).collect()}
    assert got == want


def _same(a, b):
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


def test_the_last_files_are_withdrawn(spark, sf_odd):
    rows = jobs.withdraw_deliveries(spark, sf_odd)
    assert rows.columns == ["change", "passenger_id", "flight_id", "origin", "destination", "flight_day",
                            "first_name", "last_name"]
    assert {r.change for r in rows.collect()} >= {"leg removed"}
