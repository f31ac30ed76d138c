"""How many flights passengers will take, from those that they took so far.

A passenger's past number of flights is part habit, part chance, so repeating
it overrates those who flew much. How much of it is chance follows from how many
passengers have each number: if flights come at random around a steady habit,
those with x flights have a mean habit of (x + 1) * passengers(x + 1) / passengers(x).
A straight line through these points smooths them. The forecast is the number that
a passenger's flights are as likely to exceed as to miss, which keeps the mean
absolute error lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.functions import day_of


def expected_flights(legs: DataFrame, passengers: DataFrame, start: str, end: str) -> DataFrame:
    """passenger_id and expected_flights: flights expected from ``start`` to ``end``, both included.

    Only registered legs that were loaded before ``start`` and have a flight and
    a day before it are used; every passenger with such a leg has one row. The
    period just before ``start`` that is as long as the forecast one tells how
    busy such a period is.
    """
    first = F.lit(start).cast("date")
    day = day_of("flight_date")
    recent = day >= F.date_sub(first, F.datediff(F.lit(end).cast("date"), first) + 1)
    counts = (legs.where((F.col("loaded_at") < F.lit(start).cast("timestamp_ntz")) & (day < first)
                         & F.col("flight_id").isNotNull())
              .groupBy("passenger_id", "flight_id").agg(F.max(recent.cast("int")).alias("recent"))
              .groupBy("passenger_id").agg(F.count(F.lit(1)).alias("x"), F.sum("recent").alias("recent"))
              .join(passengers.select("passenger_id"), "passenger_id", "left_semi"))

    levels = counts.groupBy("x").agg(F.count(F.lit(1)).alias("n"), F.sum("recent").alias("recent"))
    following = levels.select((F.col("x") - 1).alias("x"), F.col("n").alias("more"))
    # Points are weighed by their certainty. A lone passenger with very many flights has no weight.
    weight = F.col("n") * F.col("more") / (F.col("n") + F.col("more")) / F.pow(F.col("x") + 1, F.lit(2))
    points = (levels.join(following, "x", "left")
              .select("n", "recent", "x", F.coalesce(weight, F.lit(0.0)).alias("w"),
                      F.coalesce((F.col("x") + 1) * F.col("more") / F.col("n"), F.lit(0.0)).alias("y")))
    s = points.agg(F.sum("w").alias("w"), F.sum(F.expr("w * x")).alias("x"), F.sum(F.expr("w * y")).alias("y"),
                   F.sum(F.expr("w * x * x")).alias("xx"), F.sum(F.expr("w * x * y")).alias("xy"),
                   F.sum("recent").alias("recent"), F.sum(F.expr("n * x")).alias("flights")).first()
    spread = (s.w * s.xx - s.x ** 2) if s.w else 0.0
    slope = (s.w * s.xy - s.x * s.y) / spread if spread > 1e-9 * (s.w or 0) * (s.xx or 0) else 1.0
    slope = min(max(slope, 0.0), 1.0)
    base = max((s.y - slope * s.x) / s.w, 0.0) if s.w else 0.0
    share = s.recent / s.flights if s.flights else 0.0
    mean = F.lit(share) * (F.lit(base) + F.lit(slope) * F.col("x"))
    # Few fly much more than their mean, so the median lies below it, by the third cumulant over six variances.
    median = F.round(mean - (1 + 2 * share * slope) / 6)
    return counts.select("passenger_id", F.greatest(F.lit(0.0), median).alias("expected_flights"))
