"""Typing and checking the raw leg table, and flight-level reports.

The raw table stores one row per passenger on a flight, as booked, with the
day as text and countries as delivered. ``clean_legs`` types it; the other
operators here need no passenger register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions import clean_country, day_of, has_time_suffix, leg_day, leg_route

LEG_KEY = ["passenger_id", "flight_id", "origin", "destination", "flight_date"]


def clean_legs(legs: DataFrame) -> DataFrame:
    """One typed row per raw leg row, repeats kept.

    Countries are trimmed with case kept and empty text read as null;
    ``flight_day`` is the valid day in the first ten characters of the
    trimmed text, else null.
    """
    return legs.select(
        "passenger_id",
        "flight_id",
        clean_country("origin").alias("origin"),
        clean_country("destination").alias("destination"),
        day_of("flight_date").alias("flight_day"),
        "loaded_at",
    )


def flight_days(legs: DataFrame) -> DataFrame:
    """(flight_id, flight_day) for rows with a flight id, day possibly null."""
    return (legs.where(F.col("flight_id").isNotNull())
            .select("flight_id", leg_day(legs).alias("flight_day")))


def distinct_flights(legs: DataFrame) -> DataFrame:
    """One row per flight id with the earliest valid day among its rows.

    Flights should have one day; where rows disagree, the earliest day makes
    the choice deterministic. A partial aggregate per map task keeps
    the shuffle to one row per flight and task.
    """
    return (flight_days(legs).groupBy("flight_id")
            .agg(F.min("flight_day").alias("flight_day")))


def flights_per_month(legs: DataFrame) -> DataFrame:
    """Distinct flights per month of the year, years merged.

    Every leg row counts, registered passenger or not. Flights without any
    valid day form one row with a null month.
    """
    return (distinct_flights(legs)
            .groupBy(F.month("flight_day").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_flights")))


def flights_per_year_month(legs: DataFrame) -> DataFrame:
    """Distinct flights per calendar month with the year kept apart."""
    return (distinct_flights(legs)
            .groupBy(F.year("flight_day").cast("int").alias("year"),
                     F.month("flight_day").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_flights")))


def approx_flights_per_month(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Flights per month from HyperLogLog distinct counts.

    Skips the per-flight shuffle of ``flights_per_month``: each month keeps
    one fixed-size sketch. A flight whose rows show two months counts in
    both. The default relative standard deviation is 1%.
    """
    return (flight_days(legs).where(F.col("flight_day").isNotNull())
            .groupBy(F.month("flight_day").cast("int").alias("month"))
            .agg(F.approx_count_distinct("flight_id", rsd).alias("n_flights")))


def flight_date_conflicts(legs: DataFrame) -> DataFrame:
    """Flights whose rows disagree on the day, which the reports assume
    never happens."""
    return (flight_days(legs).where(F.col("flight_day").isNotNull())
            .groupBy("flight_id")
            .agg(F.min("flight_day").alias("first_day"),
                 F.max("flight_day").alias("last_day"),
                 F.count_distinct("flight_day").alias("n_days"))
            .where(F.col("n_days") >= 2))


def late_legs(legs: DataFrame, min_days_late: int = 30) -> DataFrame:
    """Leg rows that arrived more than ``min_days_late`` days after their day.

    Whole days from midnight of the flight day to ``loaded_at``, rounded
    down, equal the calendar-day difference of the two.
    """
    typed = legs.select("passenger_id", "flight_id",
                        day_of("flight_date").alias("flight_day"), "loaded_at")
    days_late = F.datediff(F.to_date("loaded_at"), F.col("flight_day"))
    return (typed.where(F.col("flight_day").isNotNull())
            .withColumn("days_late", days_late.cast("int"))
            .where(F.col("days_late") > min_days_late))


def leg_routes(legs: DataFrame) -> DataFrame:
    """Each leg rendered as ``origin,destination,``; null if a country is missing."""
    return legs.select("passenger_id", "flight_id",
                       leg_route("origin", "destination").alias("route"))


def route_flight_counts(legs: DataFrame) -> DataFrame:
    """Leg rows and distinct flights per directed (origin, destination) pair."""
    routes = (legs.select("flight_id",
                          clean_country("origin").alias("origin"),
                          clean_country("destination").alias("destination"))
              .where(F.col("origin").isNotNull() & F.col("destination").isNotNull()))
    return (routes.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.count_distinct("flight_id").alias("n_flights")))


def _count_rows(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(check).alias("check"), "n_rows")


def validate_flight_legs(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Count rule violations in the leg table, one row per check.

    Row-level checks share one scan. Repeats, unknown passengers and day
    conflicts each need one aggregation, all pre-aggregated before any join
    so that a passenger holding many rows costs one row per map task.
    """
    origin, destination = F.col("origin"), F.col("destination")
    day = day_of("flight_date")
    missing = (clean_country(origin).isNull() | clean_country(destination).isNull())
    untrimmed = ((origin != F.trim(origin)) | (destination != F.trim(destination)))
    row_checks = legs.agg(
        F.count_if(F.col("flight_id").isNull()).alias("null_flight_id"),
        F.count_if(day.isNull()).alias("invalid_date"),
        F.count_if(has_time_suffix("flight_date")).alias("date_with_time"),
        F.count_if(missing).alias("missing_country"),
        F.count_if(F.coalesce(untrimmed, F.lit(False))).alias("untrimmed_country"),
    )
    names = ["null_flight_id", "invalid_date", "date_with_time",
             "missing_country", "untrimmed_country"]
    stacked = row_checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n_rows"))
        for n in names])).alias("c")).select("c.check", "c.n_rows")

    repeats = (legs.groupBy(*LEG_KEY).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
               .select(F.lit("repeated_row").alias("check"), "n_rows"))

    per_passenger = legs.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n"))
    registered = passengers.select("passenger_id").distinct()
    unknown = (per_passenger.join(registered, "passenger_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"))
               .select(F.lit("unknown_passenger").alias("check"), "n_rows"))

    per_flight = (legs.where(F.col("flight_id").isNotNull())
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_distinct(day).alias("n_days")))
    conflicting = (per_flight.where(F.col("n_days") > 1)
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"))
                   .select(F.lit("conflicting_day").alias("check"), "n_rows"))
    return stacked.unionByName(repeats).unionByName(unknown).unionByName(conflicting)


class LoadCheckFailed(Exception):
    """Raised when a leg load breaks a chosen limit."""


def assert_legs_valid(report: DataFrame, limits: dict[str, int]) -> None:
    """Fail a load when any chosen check counts more rows than its limit.

    ``report`` is the eight-row result of ``validate_flight_legs``; only
    those rows reach the driver.
    """
    counts = {r["check"]: r["n_rows"] for r in report.collect()}
    broken = {c: counts.get(c, 0) for c, limit in limits.items()
              if counts.get(c, 0) > limit}
    if broken:
        raise LoadCheckFailed(f"checks over their limits: {broken}")


def month_restatements(legs: DataFrame) -> DataFrame:
    """Each month's figures as they stood at the start of every later month of loading.

    ``as_of`` is the first day after a month in which rows were loaded; rows
    loaded before it are known. n_legs counts known rows by their own day.
    n_flights counts flights by the earliest of their known days, so that a late
    row can move a flight. Rows and flights without a day have a null month.

    Only changes are counted: when a row became known, and when a flight came to
    another month. They are then added up over the few dates of ``as_of``.
    """
    rows = legs.select("flight_id", leg_day(legs).alias("day"),
                       F.to_date(F.add_months(F.trunc(F.to_date("loaded_at"), "month"), 1)).alias("known"))
    # One row for each flight and date on which more of it became known.
    steps = (rows.groupBy("flight_id", "known", "day").agg(F.count(F.lit(1)).alias("n")))
    dates = F.array(*[F.lit(r.known) for r in rows.select("known").distinct().orderBy("known").collect()]).cast("array<date>")
    by_flight = Window.partitionBy("flight_id").orderBy("known")
    seen = (steps.where(F.col("flight_id").isNotNull()).groupBy("flight_id", "known").agg(F.min("day").alias("day"))
            .withColumn("now", F.trunc(F.min("day").over(by_flight), "month"))
            .withColumn("before", F.lag("now").over(by_flight)).withColumn("nth", F.row_number().over(by_flight)))
    moved = (F.col("nth") == 1) | ~F.col("now").eqNullSafe(F.col("before"))
    moves = F.array(F.struct(F.col("now").alias("month"), F.lit(1).alias("n")),
                    F.struct(F.col("before").alias("month"), F.when(F.col("nth") > 1, -1).otherwise(0).alias("n")))
    flights = (seen.where(moved).select("known", F.explode(moves).alias("m"))
               .select("known", "m.month", F.col("m.n").cast("long").alias("flights"), F.lit(0).cast("long").alias("rows")))
    changes = (steps.select("known", F.trunc("day", "month").alias("month"), F.lit(0).cast("long").alias("flights"),
                            F.col("n").alias("rows"))
               .unionByName(flights).groupBy("known", "month").agg(F.sum("flights").alias("flights"), F.sum("rows").alias("rows")))
    return (changes.select("month", "flights", "rows", F.explode(F.filter(dates, lambda d: d >= F.col("known"))).alias("as_of"))
            .groupBy("as_of", "month").agg(F.sum("flights").alias("n_flights"), F.sum("rows").alias("n_legs"))
            .where(F.col("n_legs") > 0)
            .select("as_of", F.year("month").alias("year"), F.month("month").alias("month"), "n_flights", "n_legs"))
