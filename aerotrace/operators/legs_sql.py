"""Expected-result SQL (DuckDB dialect) for the leg-table reports.

Each constant states what one report returns over tables registered as
views under their own names (``flight_legs``, ``passengers``, ...). The
test suite runs them in DuckDB and compares the rows with the Spark
operators.
"""

# The valid yyyy-MM-dd day in the first ten characters of a trimmed text.
DAY_EXPR = ("CASE WHEN regexp_matches(substr(trim({c}), 1, 10), "
            "'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            "THEN CAST(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d') AS DATE) END")

CLEAN_LEGS = f"""
SELECT passenger_id, flight_id,
       nullif(trim(origin), '') AS origin,
       nullif(trim(destination), '') AS destination,
       {DAY_EXPR.format(c='flight_date')} AS flight_day,
       loaded_at
FROM flight_legs
"""

DISTINCT_FLIGHTS = f"""
SELECT flight_id, min(flight_day) AS flight_day
FROM ({CLEAN_LEGS}) WHERE flight_id IS NOT NULL GROUP BY flight_id
"""

FLIGHTS_PER_MONTH = f"""
SELECT CAST(month(flight_day) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n_flights
FROM ({DISTINCT_FLIGHTS}) GROUP BY 1
"""

FLIGHTS_PER_YEAR_MONTH = f"""
SELECT CAST(year(flight_day) AS INTEGER) AS year, CAST(month(flight_day) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS n_flights
FROM ({DISTINCT_FLIGHTS}) GROUP BY 1, 2
"""

FLIGHT_DATE_CONFLICTS = f"""
SELECT flight_id, min(flight_day) AS first_day, max(flight_day) AS last_day,
       CAST(count(DISTINCT flight_day) AS BIGINT) AS n_days
FROM ({CLEAN_LEGS}) WHERE flight_id IS NOT NULL AND flight_day IS NOT NULL
GROUP BY flight_id HAVING count(DISTINCT flight_day) >= 2
"""

LATE_LEGS = f"""
SELECT passenger_id, flight_id, flight_day, loaded_at,
       CAST(floor(epoch(loaded_at - CAST(flight_day AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM ({CLEAN_LEGS})
WHERE flight_day IS NOT NULL
  AND floor(epoch(loaded_at - CAST(flight_day AS TIMESTAMP)) / 86400) > 30
"""

LEG_ROUTES = """
SELECT passenger_id, flight_id,
       CASE WHEN nullif(trim(origin), '') IS NULL OR nullif(trim(destination), '') IS NULL
            THEN NULL ELSE trim(origin) || ',' || trim(destination) || ',' END AS route
FROM flight_legs
"""

ROUTE_FLIGHT_COUNTS = f"""
SELECT origin, destination, CAST(count(*) AS BIGINT) AS n_legs,
       CAST(count(DISTINCT flight_id) AS BIGINT) AS n_flights
FROM ({CLEAN_LEGS}) WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY 1, 2
"""

VALIDATE_FLIGHT_LEGS = f"""
WITH c AS ({CLEAN_LEGS}), raw AS (SELECT * FROM flight_legs),
checks AS (
  SELECT 'null_flight_id' AS "check", count(*) FILTER (WHERE flight_id IS NULL) AS n FROM raw
  UNION ALL SELECT 'invalid_date', count(*) FILTER (WHERE flight_day IS NULL) FROM c
  UNION ALL SELECT 'date_with_time', count(*) FILTER (
      WHERE {DAY_EXPR.format(c='flight_date')} IS NOT NULL AND length(trim(flight_date)) > 10) FROM raw
  UNION ALL SELECT 'missing_country', count(*) FILTER (
      WHERE nullif(trim(origin), '') IS NULL OR nullif(trim(destination), '') IS NULL) FROM raw
  UNION ALL SELECT 'untrimmed_country', count(*) FILTER (
      WHERE origin <> trim(origin) OR destination <> trim(destination)) FROM raw
  UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0) FROM (
      SELECT count(*) AS n FROM raw
      GROUP BY passenger_id, flight_id, origin, destination, flight_date)
  UNION ALL SELECT 'unknown_passenger', count(*) FROM raw
      WHERE passenger_id NOT IN (SELECT passenger_id FROM passengers)
  UNION ALL SELECT 'conflicting_day', count(*) FROM raw WHERE flight_id IN (
      SELECT flight_id FROM c WHERE flight_id IS NOT NULL
      GROUP BY flight_id HAVING count(DISTINCT flight_day) > 1)
)
SELECT "check", CAST(n AS BIGINT) AS n_rows FROM checks
"""

COUNTRIES_REACHABLE = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT origin AS src, destination AS dst FROM ({CLEAN_LEGS})
  WHERE origin IS NOT NULL AND destination IS NOT NULL
), walk(country, hops) AS (
  SELECT 'uk', 0
  UNION
  SELECT e.dst, walk.hops + 1 FROM walk JOIN e ON e.src = walk.country
  WHERE walk.hops < (SELECT count(DISTINCT dst) FROM e)
)
SELECT country, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY country
"""

PREPARED_DAYS = f"""
WITH typed AS ({CLEAN_LEGS})
SELECT flight_day, count(*) AS n_legs,
       count(*) FILTER (passenger_id IN (SELECT passenger_id FROM passengers)) AS n_bookings,
       count(DISTINCT flight_id) AS n_flights
FROM typed GROUP BY flight_day
"""

MONTH_RESTATEMENTS = f"""
WITH typed AS (SELECT flight_id, {DAY_EXPR.format(c='flight_date')} AS day,
                      CAST(date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS DATE) AS known FROM flight_legs),
     known AS (SELECT d.as_of, t.* FROM (SELECT DISTINCT known AS as_of FROM typed) d JOIN typed t ON t.known <= d.as_of),
     flights AS (SELECT as_of, date_trunc('month', day) AS m, count(*) AS n
                 FROM (SELECT as_of, flight_id, min(day) AS day FROM known WHERE flight_id IS NOT NULL GROUP BY ALL)
                 GROUP BY ALL)
SELECT k.as_of, year(k.m) AS year, month(k.m) AS month, coalesce(f.n, 0) AS n_flights, k.n AS n_legs
FROM (SELECT as_of, date_trunc('month', day) AS m, count(*) AS n FROM known GROUP BY ALL) k
LEFT JOIN flights f ON f.as_of = k.as_of AND f.m IS NOT DISTINCT FROM k.m
"""
