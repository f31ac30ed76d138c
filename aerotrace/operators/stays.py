"""Where passengers spend the nights between their flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions import clean_country, leg_day
from aerotrace.operators.register import registered


def nights_by_country(legs: DataFrame, passengers: DataFrame | None) -> DataFrame:
    """Nights that registered passengers spent in each country, per calendar month.

    On a travel day a passenger ends up where its last booking of the day goes
    (by flight, origin and destination) and stays until its next travel day.
    A night belongs to the date on which it begins. Nights after the last travel
    day are unknown. Columns: country, year, month, n_nights, n_passengers.

    Bookings first shrink to one row for each passenger and day, so the rows
    that are put in order for a passenger are bounded by the calendar.
    """
    flown = registered(legs.select("passenger_id", "flight_id", clean_country("origin").alias("origin"),
                                   clean_country("destination").alias("destination"), leg_day(legs).alias("day")),
                       passengers).where(F.col("day").isNotNull() & F.col("destination").isNotNull())
    ends = (flown.groupBy("passenger_id", "day")
            .agg(F.max(F.struct("flight_id", "origin", "destination")).alias("last"))
            .select("passenger_id", "day", F.col("last.destination").alias("country")))
    until = F.lead("day").over(Window.partitionBy("passenger_id").orderBy("day"))
    stays = ends.withColumn("until", until).where(F.col("until").isNotNull())
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    parts = stays.select("passenger_id", "country", "day", "until", F.explode(months).alias("month"))
    nights = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("day", "month"))
    return (parts.groupBy("country", "month", "passenger_id").agg(F.sum(nights).alias("n"))
            .groupBy("country", F.year("month").alias("year"), F.month("month").alias("month"))
            .agg(F.sum("n").alias("n_nights"), F.count(F.lit(1)).alias("n_passengers")))
