"""Pairs counted by every two of their flights against all pairs."""

from __future__ import annotations

import itertools
from collections import Counter

import pyarrow as pa
import pytest

from aerotrace.operators import overlap
from tests.test_overlap import made_up_flights


@pytest.fixture(params=[overlap.MOST_IN_TWOS, 5])
def most_in_twos(monkeypatch, request):
    monkeypatch.setattr(overlap, "MOST_IN_TWOS", request.param)


def all_pairs(rows) -> Counter:
    """Matching rows (passenger, flight) of every two passengers."""
    flights: dict[int, Counter] = {}
    for p, f in rows:
        flights.setdefault(f, Counter())[p] += 1
    met: Counter = Counter()
    for on_board in flights.values():
        for a, b in itertools.combinations(sorted(on_board), 2):
            met[a, b] += on_board[a] * on_board[b]
    return met


def found(df) -> dict:
    return {(r.passenger_1_id, r.passenger_2_id): r.n_flights_together for r in df.collect()}


@pytest.mark.parametrize("least", [2, 3, 6])
def test_equals_all_pairs(spark, most_in_twos, least):
    rows = made_up_flights()
    got = found(overlap.shared_counts(spark.createDataFrame(list(rows), "passenger_id long, flight_id long"), least))
    assert got == {pair: n for pair, n in all_pairs(rows).items() if n >= least}


def test_counts_within_months(spark, most_in_twos):
    rows = [(p, f, f % 3) for p, f in made_up_flights()]
    got = overlap.shared_counts(spark.createDataFrame(rows, "passenger_id long, flight_id long, m int"), 2, within="m")
    assert {(r.m, r.passenger_1_id, r.passenger_2_id): r.n_flights_together for r in got.collect()} == {
        (m, *pair): n for m in range(3) for pair, n in all_pairs([(p, f) for p, f, k in rows if k == m]).items() if n >= 2}


@pytest.mark.parametrize("size", [1, 2, 100])
def test_who_shares_one_flight_never_meets(size):
    # Flights 1, 2 and 3: passengers 7 and 8 share all, 9 shares only flight 1 with them.
    rows = [(1, 7, 0, [2, 3]), (1, 8, 0, [2, 3]), (1, 9, 0, [5]), (2, 7, 0, [3]), (2, 8, 0, [3])]
    table = pa.Table.from_pydict(dict(zip(("first", "passenger_id", "within", "later"), map(list, zip(*rows)))))
    met = [tuple(r.values()) for b in overlap._meetings(iter(table.to_batches(max_chunksize=size))) for r in b.to_pylist()]
    assert met == [(7, 8, 0)] * 3


def test_meetings_add_up_over_arrivals(spark, most_in_twos):
    rows = sorted(made_up_flights(), key=lambda r: (r[0] * 7 + r[1] * 13) % 101)
    parts = [rows[:len(rows) // 2], rows[len(rows) // 2:-3], rows[-3:]]
    total: Counter = Counter()
    for i, fresh in enumerate(parts):
        earlier, new = (spark.createDataFrame(r, "passenger_id long, flight_id long") for r in (sum(parts[:i], []), fresh))
        for r in overlap.new_meetings(earlier, new).collect():
            assert r.meetings > 0
            total[r.passenger_1_id, r.passenger_2_id] += r.meetings
    # Pairs with a single flight in common have no row at all.
    assert total == {pair: n * (n - 1) // 2 for pair, n in all_pairs(rows).items() if n > 1}
