"""Pairs found through their rare flights against all pairs, and sets of days."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from aerotrace.operators import overlap


def made_up_flights() -> set[tuple[int, int]]:
    """Passengers with few and many flights, flights from empty to crowded, and passengers who travel alike."""
    rng = random.Random(12)
    rows = {(p, int(rng.paretovariate(0.6)) % 400) for p in range(150) for _ in range(rng.randrange(25))}
    rows |= {(p + 200, f) for p, f in rows if p < 60 and rng.random() < 0.8}
    return rows | {(999, f) for f in range(400)}


@pytest.mark.parametrize("most_ordered", [overlap.MOST_ORDERED, 50])
@pytest.mark.parametrize("least", [1, 4, 7])
def test_equals_all_pairs(spark, monkeypatch, least, most_ordered):
    monkeypatch.setattr(overlap, "MOST_ORDERED", most_ordered)
    rows = made_up_flights()
    by_passenger: dict[int, set[int]] = {}
    for p, f in rows:
        by_passenger.setdefault(p, set()).add(f)
    expected = {(a, b): by_passenger[a] & by_passenger[b] for a, b in itertools.combinations(sorted(by_passenger), 2)}
    flights = spark.createDataFrame([(p, f, p * 1000 + f) for p, f in rows], "passenger_id long, flight_id long, tag long")
    got: dict[tuple, set] = {}
    for r in overlap.shared_flights(flights, least).collect():
        assert (r.tag_1, r.tag_2) == (r.passenger_1_id * 1000 + r.flight_id, r.passenger_2_id * 1000 + r.flight_id)
        got.setdefault((r.passenger_1_id, r.passenger_2_id), set()).add(r.flight_id)
    assert {k: v for k, v in got.items() if len(v) >= least} == {k: v for k, v in expected.items() if len(v) >= least}


def test_most_pairs_never_meet(spark):
    flights = spark.createDataFrame(list(made_up_flights()), "passenger_id long, flight_id long")
    met = overlap.candidate_pairs(overlap.rare_flights(flights, 7), 7).count()
    all_pairs = flights.alias("a").join(flights.alias("b"), "flight_id").where("a.passenger_id < b.passenger_id")
    good = all_pairs.groupBy("a.passenger_id", "b.passenger_id").count()
    assert good.where("count >= 7").count() <= met < good.count() / 4
