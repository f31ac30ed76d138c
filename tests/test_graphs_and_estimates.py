"""Graph reports against plain Python search; estimates against exact counts."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from aerotrace.operators import cotravel_sql, register_sql
from aerotrace.plans import jobs
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf_small", "sf_odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_travel_groups_match_union_find(spark, folder):
    pairs = [(r[0], r[1]) for r in duck(folder).sql(cotravel_sql.TOGETHER).fetchall()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: min(group) for group in members.values() for v in group}
    got = {r.passenger_id: r.group_id for r in jobs.travel_groups(spark, folder).collect()}
    assert got == expected
    sizes = {r.group_id: (r.n_members, r.n_links)
             for r in jobs.travel_group_sizes(spark, folder).collect()}
    links = defaultdict(int)
    for a, _ in pairs:
        links[expected[a]] += 1
    assert sizes == {g: (len(m), links[min(m)]) for g, m in
                     ((min(m), m) for m in members.values())}


def test_countries_reachable_matches_breadth_first_search(spark, folder):
    edges = defaultdict(set)
    for o, d in duck(folder).sql(
            "SELECT DISTINCT nullif(trim(origin), ''), nullif(trim(destination), '') "
            "FROM flight_legs").fetchall():
        if o is not None and d is not None:
            edges[o].add(d)
    hops, queue = {"uk": 0}, deque(["uk"])
    while queue:
        c = queue.popleft()
        for n in edges[c]:
            if n not in hops:
                hops[n] = hops[c] + 1
                queue.append(n)
    got = {r.country: r.hops for r in jobs.countries_reachable(spark, folder).collect()}
    assert got == hops


def test_approximate_counts_within_tolerance(spark, folder):
    con = duck(folder)
    exact = {(r[0], r[1]): r[2] for r in con.sql(register_sql.EXACT_PASSENGERS_PER_MONTH).fetchall()}
    approx = {(r.year, r.month): r.n_passengers
              for r in jobs.approx_passengers_per_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())

    exact = dict(con.sql(register_sql.EXACT_FLIGHTS_PER_MONTH_ROWS).fetchall())
    approx = {r.month: r.n_flights for r in jobs.approx_flights_per_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())

    exact = dict(con.sql(cotravel_sql.EXACT_CO_TRAVELLERS).fetchall())
    approx = {r.passenger_id: r.n_co_travellers
              for r in jobs.approx_co_travellers(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= (2 if v < 40 else 0.05 * v) for k, v in exact.items())


def test_top_flyers_estimate_and_quantiles(spark, folder):
    counts = sorted((r[1] for r in duck(folder).sql(register_sql.FLYER_COUNTS).fetchall()),
                    reverse=True)
    c100 = counts[min(100, len(counts)) - 1]
    exact = dict((r[0], r[1]) for r in duck(folder).sql(register_sql.FLYER_COUNTS).fetchall())
    rows = jobs.approx_top_flyers(spark, folder).collect()
    assert len(rows) == min(100, len(counts))
    chosen = {r.passenger_id for r in rows}
    assert all(p in chosen for p, n in exact.items() if n > 1.01 * c100)
    assert not any(exact[p] < 0.99 * c100 for p in chosen)
    assert all(abs(r.n_flights - exact[r.passenger_id]) <= 0.01 * exact[r.passenger_id]
               for r in rows)

    population = sorted(counts)
    size = len(population)
    for r in jobs.flyer_count_quantiles(spark, folder).collect():
        target = -(-int(r.probability * size * 1000) // 1000)
        target = max(1, min(size, int(-(-r.probability * size // 1))))
        ranks = [i + 1 for i, v in enumerate(population) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * size
