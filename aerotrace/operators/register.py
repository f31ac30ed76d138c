"""The passenger register and the bookings that join legs to it.

Ids may repeat in the register. Wherever a name is needed, the name pair
that sorts first wins (first name, then last name, by code points, a null
before any text), so every report names a passenger the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.functions import clean_country, day_of
from aerotrace.storage import stored


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """One row per passenger id with the name pair that sorts first.

    ``min`` over a struct compares fields in order with nulls first, which
    is exactly the rule; it runs as a partial aggregate.
    """
    return (passengers.groupBy("passenger_id")
            .agg(F.min(F.struct("first_name", "last_name")).alias("n"))
            .select("passenger_id", "n.first_name", "n.last_name"))


def registered(df: DataFrame, passengers: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose passenger_id is in the register, each row once.

    Without a register the rows are taken to be bookings, which are joined to it.

    A left-semi join never multiplies rows when an id repeats in the
    register, so the ids are not made distinct first: Spark can split the
    rows of a skewed passenger only if neither side was aggregated.
    """
    if passengers is None:
        return df
    return df.join(passengers.select("passenger_id"), "passenger_id", "left_semi")


def passenger_name_conflicts(passengers: DataFrame) -> DataFrame:
    """Ids registered more than once with different names."""
    pairs = (passengers.groupBy("passenger_id", "first_name", "last_name")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("passenger_id")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_names"))
            .where(F.col("n_names") >= 2))


def registered_legs(legs: DataFrame, passengers: DataFrame | None) -> DataFrame:
    """Leg rows whose passenger is registered, each row once."""
    return registered(legs, passengers)


def bookings(legs: DataFrame, passengers: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """Typed legs of registered passengers with their names, repeats kept.

    The names, one row per id, are written before the join, so that Spark can
    split the rows of a skewed passenger. ``more`` has one row per passenger_id
    with further columns, which come along with the names.
    """
    people = clean_passengers(passengers)
    if more is not None:
        people = people.join(more, "passenger_id", "left")
    typed = legs.select(
        "passenger_id", "flight_id",
        clean_country("origin").alias("origin"),
        clean_country("destination").alias("destination"),
        day_of("flight_date").alias("flight_day"))
    return typed.join(stored(people, "names"), "passenger_id", "inner")


def bookings_between(legs: DataFrame, passengers: DataFrame, start: str, end: str,
                     end_inclusive: bool = True) -> DataFrame:
    """Bookings whose day lies in [start, end], or [start, end) if not inclusive.

    Compares typed dates, so a time after the day does not move a booking
    out of range; a null day is in no range.
    """
    day = F.col("flight_day")
    upper = day <= F.to_date(F.lit(end)) if end_inclusive else day < F.to_date(F.lit(end))
    return bookings(legs, passengers).where((day >= F.to_date(F.lit(start))) & upper)


def silent_passengers(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Registered passengers who appear in no leg row."""
    flying = legs.select("passenger_id").distinct()
    return clean_passengers(passengers).join(flying, "passenger_id", "left_anti")


def unknown_passenger_legs(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Leg passengers missing from the register, with the rows reports drop.

    Counting happens before the anti-join, so a passenger with many rows
    reaches the join as one row.
    """
    per_passenger = (legs.groupBy("passenger_id")
                     .agg(F.count(F.lit(1)).alias("n_legs"),
                          F.count_distinct("flight_id").alias("n_flights")))
    return per_passenger.join(passengers.select("passenger_id"), "passenger_id", "left_anti")
