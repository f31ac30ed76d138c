"""Expected-result SQL (DuckDB dialect) for itineraries and runs away from home.

These number a passenger's visits with one window over the whole passenger,
the direct statement of the rule; the Spark operators reach the same rows
through block running totals.
"""

from aerotrace.operators.cotravel_sql import TOGETHER as _TOGETHER
from aerotrace.operators.legs_sql import CLEAN_LEGS

_BOOKED = f"""
SELECT * FROM ({CLEAN_LEGS}) WHERE passenger_id IN (SELECT passenger_id FROM passengers)
"""

VISITS = f"""
WITH b AS (
  SELECT *, row_number() OVER (
    PARTITION BY passenger_id
    ORDER BY flight_day NULLS FIRST, flight_id NULLS FIRST,
             origin NULLS FIRST, destination NULLS FIRST) AS bn
  FROM ({_BOOKED})
), s AS (
  SELECT passenger_id, bn, 0 AS side, origin AS country FROM b WHERE origin IS NOT NULL
  UNION ALL
  SELECT passenger_id, bn, 1 AS side, destination FROM b WHERE destination IS NOT NULL
)
SELECT passenger_id,
       CAST(row_number() OVER (PARTITION BY passenger_id ORDER BY bn, side) AS INTEGER) AS pos,
       country
FROM s
"""

_TRIPPED = f"""
SELECT *, CAST(coalesce(sum(CASE WHEN country = 'uk' THEN 1 ELSE 0 END) OVER (
         PARTITION BY passenger_id ORDER BY pos
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS trip_no
FROM ({VISITS})
"""

TRIPS = f"""
SELECT passenger_id, trip_no, CAST(count(*) AS INTEGER) AS n_visits,
       CAST(count(DISTINCT country) AS INTEGER) AS n_countries
FROM ({_TRIPPED}) WHERE country <> 'uk'
GROUP BY passenger_id, trip_no
"""

FIRST_VISITS = f"""
SELECT passenger_id, pos, country FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id, country ORDER BY pos) AS k
  FROM ({VISITS})
) WHERE country = 'uk' OR k = 1
"""


def _longest(per_trip: str) -> str:
    return f"""
WITH f AS (SELECT DISTINCT passenger_id FROM ({_BOOKED})),
t AS ({per_trip})
SELECT f.passenger_id, CAST(coalesce(max(t.run), 0) AS BIGINT) AS longest_run
FROM f LEFT JOIN t USING (passenger_id) GROUP BY f.passenger_id
"""


LONGEST_RUN_DISTINCT = _longest(f"SELECT passenger_id, n_countries AS run FROM ({TRIPS})")
LONGEST_RUN_RAW = _longest(f"SELECT passenger_id, n_visits AS run FROM ({TRIPS})")
LONGEST_RUN_FIRST_VISIT = _longest(f"""
SELECT passenger_id, count(*) AS run FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id, country ORDER BY pos) AS k
  FROM ({_TRIPPED})
) WHERE country <> 'uk' AND k = 1 GROUP BY passenger_id, trip_no
""")

TOP_LONGEST_RUNS = f"""
SELECT * FROM ({LONGEST_RUN_DISTINCT}) ORDER BY longest_run DESC, passenger_id LIMIT 100
"""

VISITS_FROM_ROUTES = """
WITH t AS (
  SELECT route_id, passenger_id, trim(tok) AS country, i
  FROM (SELECT route_id, passenger_id, string_split(route, ',') AS toks FROM travel_routes
        WHERE route IS NOT NULL),
       LATERAL (SELECT unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS i)
)
SELECT route_id, passenger_id,
       CAST(row_number() OVER (PARTITION BY route_id ORDER BY i) AS INTEGER) AS pos, country
FROM t WHERE country <> ''
"""

_ROUTE_TRIPS = f"""
SELECT *, coalesce(sum(CASE WHEN country = 'uk' THEN 1 ELSE 0 END) OVER (
         PARTITION BY route_id ORDER BY pos
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS trip_no,
       row_number() OVER (PARTITION BY route_id, country ORDER BY pos) AS k
FROM ({VISITS_FROM_ROUTES})
"""

ROUTE_RUNS = f"""
WITH v AS ({_ROUTE_TRIPS}),
raw AS (SELECT route_id, trip_no, count(*) AS n, count(DISTINCT country) AS d,
               count(*) FILTER (WHERE k = 1) AS f
        FROM v WHERE country <> 'uk' GROUP BY 1, 2)
SELECT r.route_id, CAST(coalesce(max(raw.n), 0) AS BIGINT) AS raw_run,
       CAST(coalesce(max(raw.d), 0) AS BIGINT) AS distinct_run,
       CAST(coalesce(max(raw.f), 0) AS BIGINT) AS first_visit_run
FROM travel_routes r LEFT JOIN raw USING (route_id)
WHERE r.route IS NOT NULL GROUP BY r.route_id
"""

ROUTE_FIRST_VISITS = f"""
WITH v AS ({_ROUTE_TRIPS})
SELECT r.route_id,
       coalesce(string_agg(v.country, ',' ORDER BY v.pos)
                FILTER (WHERE v.country = 'uk' OR v.k = 1), '') AS kept
FROM travel_routes r LEFT JOIN v USING (route_id)
WHERE r.route IS NOT NULL GROUP BY r.route_id
"""



PASSENGER_SUMMARY = f"""
WITH a AS (
  SELECT passenger_id, CAST(count(*) AS BIGINT) AS n_bookings,
         CAST(count(DISTINCT flight_id) AS BIGINT) AS n_flights,
         CAST(count(DISTINCT flight_day) AS BIGINT) AS n_days,
         min(flight_day) AS first_day, max(flight_day) AS last_day
  FROM ({_BOOKED}) GROUP BY passenger_id
), r AS ({LONGEST_RUN_DISTINCT}),
p AS (
  SELECT passenger_id, count(*) AS n FROM (
    SELECT passenger_1_id AS passenger_id FROM ({_TOGETHER})
    UNION ALL SELECT passenger_2_id FROM ({_TOGETHER})) GROUP BY passenger_id
)
SELECT a.*, r.longest_run, CAST(coalesce(p.n, 0) AS BIGINT) AS n_partners
FROM a JOIN r USING (passenger_id) LEFT JOIN p USING (passenger_id)
"""

NIGHTS_BY_COUNTRY = f"""
WITH typed AS ({CLEAN_LEGS}),
     ends AS (SELECT DISTINCT ON (passenger_id, flight_day) passenger_id, flight_day AS day, destination AS country
              FROM typed
              WHERE passenger_id IN (SELECT passenger_id FROM passengers)
                AND flight_day IS NOT NULL AND destination IS NOT NULL
              ORDER BY passenger_id, flight_day, flight_id DESC NULLS LAST, origin DESC NULLS LAST,
                       destination DESC NULLS LAST),
     stays AS (SELECT *, lead(day) OVER (PARTITION BY passenger_id ORDER BY day) AS until FROM ends),
     nights AS (SELECT passenger_id, country, unnest(generate_series(day, until - 1, INTERVAL 1 DAY)) AS night
                FROM stays WHERE until IS NOT NULL)
SELECT country, year(night) AS year, month(night) AS month, count(*) AS n_nights,
       count(DISTINCT passenger_id) AS n_passengers
FROM nights GROUP BY ALL
"""
