"""Booking counts per passenger and their rankings.

Counts are taken on the leg table before it meets the register: a passenger
with a huge share of rows (such as a placeholder id) collapses to one row per
map task in the partial aggregate, and only then joins the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace import HOME_COUNTRY
from aerotrace.functions import clean_country, day_of
from aerotrace.operators.ranking import top_k, top_k_per_group
from aerotrace.operators.register import clean_passengers, registered, registered_legs


def flyer_counts(legs: DataFrame, passengers: DataFrame | None) -> DataFrame:
    """Booking rows of every registered passenger who flew, with names.

    Repeated rows and rows with a null flight id count, as in the reports.
    Without a register, ``legs`` are bookings, which carry the names.
    """
    if passengers is None:
        return (legs.groupBy("passenger_id")
                .agg(F.count(F.lit(1)).alias("n_flights"), F.min(F.struct("first_name", "last_name")).alias("name"))
                .select("passenger_id", "n_flights", "name.first_name", "name.last_name"))
    counts = legs.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n_flights"))
    return (counts.join(clean_passengers(passengers), "passenger_id", "inner")
            .select("passenger_id", "n_flights", "first_name", "last_name"))


def frequent_flyers(legs: DataFrame, passengers: DataFrame, k: int | None = 100) -> DataFrame:
    """The ``k`` passengers with most bookings; ties go to the lower id.

    ``k=None`` ranks every passenger.
    """
    return top_k(flyer_counts(legs, passengers),
                 [F.desc("n_flights"), F.asc("passenger_id")], k)


def approx_top_flyers(legs: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest registered passengers, counted in bounded memory.

    Counting runs as a partial aggregate per task, which spills rather than
    growing without bound, and the ranking keeps ``k`` rows per task. Counts
    are exact, which is within any tolerance: a sketch would only save the
    per-passenger shuffle, and its error grows with the table while the
    counts of the busiest passengers do not.
    """
    return frequent_flyers(legs, passengers, k).select("passenger_id", "n_flights")


def top_flyers_per_month(legs: DataFrame, passengers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` registered passengers with most bookings in each calendar month."""
    dated = (registered_legs(legs, passengers)
             .select("passenger_id", day_of("flight_date").alias("day"))
             .where(F.col("day").isNotNull()))
    monthly = (dated.groupBy(F.year("day").cast("int").alias("year"),
                             F.month("day").cast("int").alias("month"),
                             "passenger_id")
               .agg(F.count(F.lit(1)).alias("n_flights")))
    ranked = top_k_per_group(monthly, ["year", "month"],
                             [F.desc("n_flights"), F.asc("passenger_id")], k,
                             key_col="passenger_id")
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"),
                         "passenger_id", "n_flights")


def flyer_count_quantiles(legs: DataFrame, passengers: DataFrame,
                          probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of bookings per registered passenger.

    ``percentile_approx`` keeps a bounded summary per task; its rank error is
    at most 1/accuracy of the population size.
    """
    counts = flyer_counts(legs, passengers)
    probs = F.array(*[F.lit(p) for p in probabilities])
    values = counts.agg(F.percentile_approx("n_flights", probs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(probs, F.col("i") + 1).alias("probability"),
        F.col("value").cast("bigint").alias("value"))


def approx_passengers_per_month(legs: DataFrame, passengers: DataFrame,
                                rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registered passengers per calendar month."""
    dated = (registered_legs(legs, passengers)
             .select("passenger_id", day_of("flight_date").alias("day"))
             .where(F.col("day").isNotNull()))
    return (dated.groupBy(F.year("day").cast("int").alias("year"),
                          F.month("day").cast("int").alias("month"))
            .agg(F.approx_count_distinct("passenger_id", rsd).alias("n_passengers")))


def passengers_per_month(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Exact distinct registered passengers flying in each calendar month."""
    dated = (registered_legs(legs, passengers)
             .select("passenger_id", day_of("flight_date").alias("day"))
             .where(F.col("day").isNotNull()))
    return (dated.groupBy(F.year("day").cast("int").alias("year"),
                          F.month("day").cast("int").alias("month"))
            .agg(F.count_distinct("passenger_id").alias("n_passengers")))


def countries_visited(legs: DataFrame, passengers: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Distinct countries each registered passenger has been in, and those other than home.

    Both ends of every booking count; the distinct count runs as an
    aggregation on (passenger, country), so a busy passenger costs one row
    per country and task before the shuffle.
    """
    ends = registered_legs(legs, passengers).select(
        "passenger_id", F.explode(F.array(clean_country("origin"),
                                          clean_country("destination"))).alias("country"))
    return (ends.groupBy("passenger_id")
            .agg(F.count_distinct("country").alias("n_countries"),
                 F.count_distinct(F.when(F.col("country") != home, F.col("country")))
                 .alias("n_away")))


def passenger_flights(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Distinct (passenger_id, flight_id) of registered passengers' bookings.

    The distinct runs before the join, so repeated bookings and a passenger
    with many rows reach the join as one row per flight.
    """
    distinct = (legs.where(F.col("flight_id").isNotNull())
                .select("passenger_id", "flight_id").distinct())
    return registered(distinct, passengers)


def active_passengers(legs: DataFrame, passengers: DataFrame, min_flights: int = 4) -> DataFrame:
    """Registered passengers with at least ``min_flights`` distinct flights."""
    return (passenger_flights(legs, passengers).groupBy("passenger_id")
            .agg(F.count(F.lit(1)).alias("n_flights"))
            .where(F.col("n_flights") >= min_flights))


__all__ = ["flyer_counts", "frequent_flyers", "approx_top_flyers", "top_flyers_per_month",
           "flyer_count_quantiles", "approx_passengers_per_month", "passengers_per_month",
           "countries_visited",
           "passenger_flights", "active_passengers"]
