"""Runs joined from the stretches of single days equal runs over the whole itinerary."""

from __future__ import annotations

import datetime as dt
import random

from aerotrace.operators import itinerary
from aerotrace.plans import jobs
from aerotrace.sources import tables
from tests.fixtures import LEG_SCHEMA


def made_up_legs(seed: int, count: int) -> list[tuple]:
    """Busy days, days at home, days without any country, and bookings without a day."""
    rng = random.Random(seed)
    places = ["uk", "uk", "fr", "de", "us", "it", "UK", None, ""]
    days = [None, "n/a", *[f"2017-0{m}-0{d}" for m in (1, 2, 3) for d in range(1, 6)]]
    return [(rng.randrange(1, 12), rng.choice([None, *range(30)]), rng.choice(places), rng.choice(places),
             rng.choice(days), dt.datetime(2018, 2, 1)) for _ in range(count)]


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_equals_the_whole_itinerary(spark, sf_odd):
    people = spark.createDataFrame([(i, "a", "b") for i in range(1, 11)], "passenger_id BIGINT, first_name STRING, last_name STRING")
    legs = spark.createDataFrame(made_up_legs(1, 700), LEG_SCHEMA)
    joined = itinerary.longest_run_of_stretches(itinerary.day_stretches(legs, people))
    assert same(joined, itinerary.longest_run(legs, people))
    legs, people = tables.read_flight_legs(spark, sf_odd), tables.read_passengers(spark, sf_odd)
    joined = itinerary.longest_run_of_stretches(itinerary.day_stretches(legs, people))
    assert same(joined, jobs.longest_run_distinct(spark, sf_odd))
