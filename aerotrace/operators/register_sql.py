"""Expected-result SQL (DuckDB dialect) for the register, bookings and counts."""

from aerotrace.operators.legs_sql import CLEAN_LEGS, DAY_EXPR

# One register row per id: the name pair that sorts first, nulls first.
NAMES = """
SELECT DISTINCT ON (passenger_id) passenger_id, first_name, last_name
FROM passengers
ORDER BY passenger_id, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST
"""

CLEAN_PASSENGERS = NAMES

PASSENGER_NAME_CONFLICTS = """
SELECT passenger_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_names
FROM (SELECT passenger_id, first_name, last_name, count(*) AS n FROM passengers GROUP BY ALL)
GROUP BY passenger_id HAVING count(*) >= 2
"""

SILENT_PASSENGERS = f"""
SELECT * FROM ({NAMES}) n
WHERE NOT EXISTS (SELECT 1 FROM flight_legs l WHERE l.passenger_id = n.passenger_id)
"""

UNKNOWN_PASSENGER_LEGS = """
SELECT passenger_id, CAST(count(*) AS BIGINT) AS n_legs,
       CAST(count(DISTINCT flight_id) AS BIGINT) AS n_flights
FROM flight_legs
WHERE passenger_id NOT IN (SELECT passenger_id FROM passengers)
GROUP BY passenger_id
"""

BOOKINGS = f"""
SELECT c.passenger_id, c.flight_id, c.origin, c.destination, c.flight_day,
       n.first_name, n.last_name
FROM ({CLEAN_LEGS}) c JOIN ({NAMES}) n USING (passenger_id)
"""

BOOKINGS_BETWEEN = f"""
SELECT * FROM ({BOOKINGS})
WHERE flight_day BETWEEN DATE '2017-01-01' AND DATE '2017-04-30'
"""

FLYER_COUNTS = f"""
SELECT l.passenger_id, CAST(count(*) AS BIGINT) AS n_flights,
       any_value(n.first_name) AS first_name, any_value(n.last_name) AS last_name
FROM flight_legs l JOIN ({NAMES}) n USING (passenger_id)
GROUP BY l.passenger_id
"""

TOP_FLYERS = f"""
SELECT * FROM ({FLYER_COUNTS}) ORDER BY n_flights DESC, passenger_id LIMIT 100
"""

TOP_FLYERS_PER_MONTH = f"""
WITH m AS (
  SELECT CAST(year(flight_day) AS INTEGER) AS year, CAST(month(flight_day) AS INTEGER) AS month,
         passenger_id, count(*) AS n_flights
  FROM ({CLEAN_LEGS})
  WHERE flight_day IS NOT NULL AND passenger_id IN (SELECT passenger_id FROM passengers)
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY n_flights DESC, passenger_id) AS rank
  FROM m
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, passenger_id,
       CAST(n_flights AS BIGINT) AS n_flights
FROM r WHERE rank <= 10
"""

ACTIVE_PASSENGERS = """
SELECT passenger_id, CAST(count(DISTINCT flight_id) AS BIGINT) AS n_flights
FROM flight_legs
WHERE flight_id IS NOT NULL AND passenger_id IN (SELECT passenger_id FROM passengers)
GROUP BY passenger_id HAVING count(DISTINCT flight_id) >= 4
"""

# Exact distinct counts that the approximate reports estimate.
PASSENGERS_PER_MONTH = EXACT_PASSENGERS_PER_MONTH = f"""
SELECT CAST(year(flight_day) AS INTEGER) AS year, CAST(month(flight_day) AS INTEGER) AS month,
       CAST(count(DISTINCT passenger_id) AS BIGINT) AS n_passengers
FROM ({CLEAN_LEGS})
WHERE flight_day IS NOT NULL AND passenger_id IN (SELECT passenger_id FROM passengers)
GROUP BY 1, 2
"""

EXACT_FLIGHTS_PER_MONTH_ROWS = f"""
SELECT CAST(month({DAY_EXPR.format(c='flight_date')}) AS INTEGER) AS month,
       CAST(count(DISTINCT flight_id) AS BIGINT) AS n_flights
FROM flight_legs
WHERE flight_id IS NOT NULL AND {DAY_EXPR.format(c='flight_date')} IS NOT NULL
GROUP BY 1
"""

COUNTRIES_VISITED = f"""
WITH b AS (
  SELECT * FROM ({CLEAN_LEGS}) WHERE passenger_id IN (SELECT passenger_id FROM passengers)
), c AS (
  SELECT passenger_id, origin AS country FROM b
  UNION ALL SELECT passenger_id, destination FROM b
)
SELECT passenger_id, CAST(count(DISTINCT country) AS BIGINT) AS n_countries,
       CAST(count(DISTINCT country) FILTER (WHERE country <> 'uk') AS BIGINT) AS n_away
FROM c GROUP BY passenger_id
"""
