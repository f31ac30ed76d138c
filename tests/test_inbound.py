"""Delivered-file parsing against a plain Python CSV reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pytest
from aerotrace.sources import tables

LEG_NAMES = ("passengerId", "flightId", "from", "to", "date")
PASSENGER_NAMES = ("passengerId", "firstName", "lastName")
DATE_TEXT = re.compile(r"^(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$")
WELL_FORMED = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')


def fields(text):
    return next(csv.reader([text]))


def integer(text):
    t = text.strip()
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def day(text):
    m = DATE_TEXT.match(text.strip())
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def brute_force(rows):
    files = defaultdict(dict)
    for r in rows:
        files[r.file_name][r.line_no] = (r.line, r.received_at)
    legs, people, rejected = set(), set(), set()
    for name, lines in files.items():
        header = None
        if 1 in lines:
            text = lines[1][0].removesuffix("\r")
            header = fields(text) if WELL_FORMED.match(text) else None
        kind = (LEG_NAMES if name.startswith("flightData")
                else PASSENGER_NAMES if name.startswith("passengers") else None)
        for no, (line, received) in lines.items():
            if no == 1:
                continue
            text = line.removesuffix("\r")
            ok = kind is not None and header is not None and all(n in header for n in kind)
            if ok and text.strip() and WELL_FORMED.match(text):
                f = fields(text) if text else [""]
                ok = len(f) == len(header)
            else:
                ok = False
            if ok:
                get = dict(zip(header, f)).get
                if kind is LEG_NAMES:
                    pid, fid = integer(get("passengerId")), integer(get("flightId"))
                    o, d, when = get("from").strip(), get("to").strip(), day(get("date"))
                    if None not in (pid, fid, when) and o and d:
                        legs.add((name, no, pid, fid, o, d, when))
                        continue
                else:
                    pid = integer(get("passengerId"))
                    if pid is not None:
                        people.add((name, no, pid, get("firstName") or None,
                                    get("lastName") or None, received))
                        continue
            rejected.add((name, no, line))
    return legs, people, rejected


@pytest.fixture(scope="module", params=["sf_small", "sf_odd"])
def lines(request, spark):
    return tables.read_inbound_lines(spark, request.getfixturevalue(request.param))


def _clean_day(text):
    if text is None:
        return None
    head = text.strip()[:10]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def test_merge_and_upsert_match_plain_python(spark, sf_small):
    from aerotrace.plans import jobs
    lines = tables.read_inbound_lines(spark, sf_small).collect()
    legs, people, _ = brute_force(lines)

    def country(c):
        return (c.strip() or None) if c is not None else None
    stored = {(r.passenger_id, r.flight_id, country(r.origin), country(r.destination),
               _clean_day(r.flight_date))
              for r in tables.read_flight_legs(spark, sf_small).collect()}
    expected = {leg[2:] for leg in legs} - stored
    got = {tuple(r) for r in jobs.merge_inbound_legs(spark, sf_small).collect()}
    assert got == expected

    base = {}
    for r in tables.read_passengers(spark, sf_small).collect():
        key = (r.first_name is not None, r.first_name or "", r.last_name is not None,
               r.last_name or "")
        if r.passenger_id not in base or key < base[r.passenger_id][0]:
            base[r.passenger_id] = (key, (r.first_name, r.last_name))
    merged = {pid: names for pid, (_, names) in base.items()}
    latest = {}
    for name, no, pid, first, last, received in people:
        order = (received, name, no)
        if pid not in latest or order > latest[pid][0]:
            latest[pid] = (order, (first, last))
    merged.update({pid: names for pid, (_, names) in latest.items()})
    got = {r.passenger_id: (r.first_name, r.last_name)
           for r in jobs.upsert_passengers(spark, sf_small).collect()}
    assert got == merged
