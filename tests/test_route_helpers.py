"""The itinerary helpers' expected values, checked through table operators."""

from __future__ import annotations

import pytest

from aerotrace.operators import itinerary, legs as leg_ops


def routes(spark, *texts):
    return spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)],
                                 "route_id BIGINT, passenger_id BIGINT, route STRING")


@pytest.mark.parametrize("origin, destination, expected", [
    ("ca", "zb", "ca,zb,"), ("ab", "gh", "ab,gh,"), (" ab ", "gh", "ab,gh,"),
    ("ab", None, None), ("", "gh", None)])
def test_leg_route_text(spark, origin, destination, expected):
    df = spark.createDataFrame([(1, 1, origin, destination)],
                               "passenger_id BIGINT, flight_id BIGINT, origin STRING, "
                               "destination STRING")
    assert leg_ops.leg_routes(df).first().route == expected


@pytest.mark.parametrize("route, raw", [
    ("uk,fr,us,cn,uk,de,tl", 3), ("id,fr,uk,cn,it,de,tl,uk,sp", 4), ("uk", 0), ("", 0),
    ("fr,,de,", 2), ("UK,fr", 2), ("ukr,uk ,fr", 1)])
def test_raw_run(spark, route, raw):
    assert itinerary.route_runs(routes(spark, route)).first().raw_run == raw


@pytest.mark.parametrize("route, distinct", [
    ("uk, fr, mx, us, cn, uk, de, tl, fr, mx, mx, it", 5),
    ("uk, fr, us, mx, us, mx, cn, uk, de, tl, fr, mx, it, uk, us, de, de, sw, sw, ca, pg, cz", 6)])
def test_distinct_run(spark, route, distinct):
    assert itinerary.route_runs(routes(spark, route)).first().distinct_run == distinct


@pytest.mark.parametrize("route, kept", [
    ("uk,fr,mx,us,cn,uk,de,tl,fr,mx", "uk,fr,mx,us,cn,uk,de,tl"),
    ("id,fr,uk,id,cn,it,de,tl,uk,sp,fr,cn,uk", "id,fr,uk,cn,it,de,tl,uk,sp,uk"),
    ("", "")])
def test_first_visits_of_route(spark, route, kept):
    assert itinerary.route_first_visits(routes(spark, route)).first().kept == kept


def test_measures_are_ordered(spark):
    texts = ["uk,fr,us,uk,fr,de,cn", "fr,fr,fr,uk,de", "a,b,a,b,uk,c,a"]
    for row in itinerary.route_runs(routes(spark, *texts)).collect():
        assert row.first_visit_run <= row.distinct_run <= row.raw_run


def test_null_route_gives_no_rows(spark):
    df = spark.createDataFrame([(1, None, None)],
                               "route_id BIGINT, passenger_id BIGINT, route STRING")
    assert itinerary.visits_from_routes(df).count() == 0
    assert itinerary.route_runs(df).count() == 0
