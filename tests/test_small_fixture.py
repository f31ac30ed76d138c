"""Exact answers on a 26-row fixture, for every report setting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerotrace.operators import itinerary, legs as leg_ops, traffic
from tests.fixtures import small_legs, small_passengers


@pytest.fixture(scope="module")
def tables(spark):
    return small_legs(spark), small_passengers(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def pairs(df):
    return {(r["passenger_1_id"], r["passenger_2_id"]): r["n_flights_together"]
            for r in df.collect()}


def test_flights_per_month_counts_every_flight_once(tables):
    legs, _ = tables
    got = as_dict(leg_ops.flights_per_month(legs), "month", "n_flights")
    assert got == {1: 3, 2: 1, 3: 2, 4: 2, 5: 1}


def test_frequent_flyers_rank_with_lower_id_first(tables):
    rows = traffic.frequent_flyers(*tables, k=100).collect()
    assert [(r.passenger_id, r.n_flights) for r in rows] == [
        (1, 6), (4, 5), (3, 4), (2, 3), (6, 3), (8, 2), (5, 1)]
    assert [r.passenger_id for r in traffic.frequent_flyers(*tables, k=2).collect()] == [1, 4]


@pytest.mark.parametrize("measure, expected", [
    ("distinct", {1: 3, 2: 2, 3: 2, 4: 2, 5: 0, 6: 2, 8: 3}),
    ("first_visit", {1: 2, 2: 2, 3: 2, 4: 2, 5: 0, 6: 2, 8: 3}),
    ("raw", {1: 5, 2: 4, 3: 4, 4: 4, 5: 0, 6: 6, 8: 3}),
])
def test_longest_run_measures(tables, measure, expected):
    got = as_dict(itinerary.longest_run(*tables, measure=measure), "passenger_id", "longest_run")
    assert got == expected


DEFAULT_PAIRS = {(1, 4): 5, (1, 2): 3, (1, 3): 3, (2, 3): 3, (2, 4): 3, (3, 4): 3}


def spans(df):
    return {(r.passenger_1_id, r.passenger_2_id): (r.n_flights_together, r.first_date, r.last_date)
            for r in df.collect()}


D = dt.date


def test_unknown_passenger_is_dropped_from_bookings(tables):
    legs, passengers = tables
    ids = {r.passenger_id for r in traffic.flyer_counts(legs, passengers).collect()}
    assert 9 not in ids and 7 not in ids


def test_visits_follow_travel_order(tables):
    rows = (itinerary.visits(*tables).where(F.col("passenger_id") == 1)
            .orderBy("pos").collect())
    assert [r.country for r in rows] == [
        "uk", "fr", "fr", "us", "us", "uk", "uk", "fr", "fr", "de", "de", "cn"]
    assert [r.pos for r in rows] == list(range(1, 13))


def test_repeated_booking_keeps_origin_destination_pairs(tables):
    rows = (itinerary.visits(*tables).where(F.col("passenger_id") == 6)
            .orderBy("pos").collect())
    assert [r.country for r in rows] == ["it", "sp"] * 3
