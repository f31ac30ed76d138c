"""Expected-result SQL (DuckDB dialect) for the co-travel reports."""

from aerotrace.operators.legs_sql import CLEAN_LEGS

# Registered bookings with a flight id, typed.
_BK = f"""
SELECT * FROM ({CLEAN_LEGS})
WHERE flight_id IS NOT NULL AND passenger_id IN (SELECT passenger_id FROM passengers)
"""

_PF = f"SELECT DISTINCT passenger_id, flight_id FROM ({_BK})"

PASSENGER_FLIGHTS = _PF

CO_PASSENGERS = f"""
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id, a.flight_id
FROM ({_PF}) a JOIN ({_PF}) b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
"""


def _together(min_shared: int, pf: str = _PF) -> str:
    return f"""
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id,
       CAST(count(*) AS BIGINT) AS n_flights_together
FROM ({pf}) a JOIN ({pf}) b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) >= {min_shared}
"""


TOGETHER = _together(3)
TOGETHER_STRICT = _together(4)
TOGETHER_ACTIVE = _together(3, f"""
SELECT * FROM ({_PF}) WHERE passenger_id IN (
  SELECT passenger_id FROM ({_PF}) GROUP BY passenger_id HAVING count(*) >= 4)
""")

TOGETHER_ROWS = f"""
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id,
       CAST(count(*) AS BIGINT) AS n_flights_together
FROM ({_BK}) a JOIN ({_BK}) b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def _between(start: str, end: str, n: int, end_op: str = "<=") -> str:
    rng = f"""
SELECT * FROM ({_BK})
WHERE flight_day >= DATE '{start}' AND flight_day {end_op} DATE '{end}'
"""
    return f"""
WITH r AS ({rng}),
s AS (
  SELECT a.passenger_id AS p1, b.passenger_id AS p2, a.flight_id
  FROM (SELECT DISTINCT passenger_id, flight_id FROM r) a
  JOIN (SELECT DISTINCT passenger_id, flight_id FROM r) b
    ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
), q AS (
  SELECT p1, p2, count(*) AS n FROM s GROUP BY 1, 2 HAVING count(*) >= {n}
)
SELECT q.p1 AS passenger_1_id, q.p2 AS passenger_2_id, CAST(q.n AS BIGINT) AS n_flights_together,
       min(r.flight_day) AS first_date, max(r.flight_day) AS last_date
FROM q JOIN s ON s.p1 = q.p1 AND s.p2 = q.p2
JOIN r ON r.flight_id = s.flight_id AND r.passenger_id IN (s.p1, s.p2)
GROUP BY q.p1, q.p2, q.n
"""


TOGETHER_JAN_APR = _between("2017-01-01", "2017-04-30", 6)
TOGETHER_AUG_DEC = _between("2017-08-01", "2017-12-31", 8)
TOGETHER_END_EXCLUSIVE = _between("2017-01-01", "2017-04-30", 6, "<")

TOGETHER_COMMON_DAYS = f"""
WITH r AS (
  SELECT * FROM ({_BK})
  WHERE flight_day >= DATE '2017-08-01' AND flight_day <= DATE '2017-12-31'
), q AS (
  SELECT a.passenger_id AS p1, b.passenger_id AS p2, count(*) AS n
  FROM (SELECT DISTINCT passenger_id, flight_id FROM r) a
  JOIN (SELECT DISTINCT passenger_id, flight_id FROM r) b
    ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
  GROUP BY 1, 2 HAVING count(*) >= 8
), d AS (SELECT DISTINCT passenger_id, flight_day FROM r)
SELECT q.p1 AS passenger_1_id, q.p2 AS passenger_2_id, CAST(q.n AS BIGINT) AS n_flights_together,
       min(d1.flight_day) AS first_date, max(d1.flight_day) AS last_date
FROM q JOIN d d1 ON d1.passenger_id = q.p1
JOIN d d2 ON d2.passenger_id = q.p2 AND d2.flight_day = d1.flight_day
GROUP BY q.p1, q.p2, q.n
"""

TOGETHER_BETWEEN_ROWS = f"""
WITH r AS (
  SELECT * FROM ({_BK})
  WHERE flight_day >= DATE '2017-01-01' AND flight_day < DATE '2017-04-30'
)
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id,
       CAST(count(*) AS BIGINT) AS n_flights_together,
       min(a.flight_day) AS first_date, max(a.flight_day) AS last_date
FROM r a JOIN r b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) >= 6
"""

TOGETHER_BY_MONTH = f"""
WITH m AS (
  SELECT DISTINCT passenger_id, flight_id, CAST(year(flight_day) AS INTEGER) AS year,
         CAST(month(flight_day) AS INTEGER) AS month
  FROM ({_BK}) WHERE flight_day IS NOT NULL
)
SELECT a.year, a.month, a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id,
       CAST(count(*) AS BIGINT) AS n_flights_together
FROM m a JOIN m b ON a.flight_id = b.flight_id AND a.year = b.year AND a.month = b.month
  AND a.passenger_id < b.passenger_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
"""

TOP_PAIRS = f"""
SELECT * FROM ({TOGETHER})
ORDER BY n_flights_together DESC, passenger_1_id, passenger_2_id LIMIT 100
"""

CO_TRAVELLER_COUNTS = f"""
WITH t AS ({TOGETHER}), s AS (
  SELECT passenger_1_id AS passenger_id, n_flights_together FROM t
  UNION ALL SELECT passenger_2_id, n_flights_together FROM t
)
SELECT passenger_id, CAST(count(*) AS BIGINT) AS n_partners,
       CAST(max(n_flights_together) AS BIGINT) AS max_shared
FROM s GROUP BY passenger_id
"""

FLIGHT_LOADS = f"""
SELECT flight_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT passenger_id) AS BIGINT) AS n_passengers,
       CAST(count(DISTINCT passenger_id) * (count(DISTINCT passenger_id) - 1) / 2 AS BIGINT) AS n_pairs
FROM ({_BK}) GROUP BY flight_id
"""

SHARED_DAYS = f"""
WITH t AS ({TOGETHER}),
d AS (SELECT DISTINCT passenger_id, flight_day FROM ({_BK}) WHERE flight_day IS NOT NULL),
j AS (
  SELECT t.passenger_1_id, t.passenger_2_id, d1.flight_day
  FROM t JOIN d d1 ON d1.passenger_id = t.passenger_1_id
  JOIN d d2 ON d2.passenger_id = t.passenger_2_id AND d2.flight_day = d1.flight_day
)
SELECT t.passenger_1_id, t.passenger_2_id,
       coalesce(list_sort(list(j.flight_day) FILTER (WHERE j.flight_day IS NOT NULL)), []) AS days,
       CAST(count(j.flight_day) AS INTEGER) AS n_days
FROM t LEFT JOIN j USING (passenger_1_id, passenger_2_id)
GROUP BY 1, 2
"""

# Exact co-traveller counts that approx_co_travellers estimates.
EXACT_CO_TRAVELLERS = f"""
WITH c AS ({CO_PASSENGERS}), s AS (
  SELECT passenger_1_id AS p, passenger_2_id AS q FROM c
  UNION SELECT passenger_2_id, passenger_1_id FROM c
)
SELECT p AS passenger_id, CAST(count(*) AS BIGINT) AS n_co_travellers FROM s GROUP BY p
"""
