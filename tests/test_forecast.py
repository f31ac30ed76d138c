"""Forecasts use the past only and beat repeating it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerotrace.functions import day_of
from aerotrace.operators.forecast import expected_flights
from aerotrace.sources import tables
from tests.fixtures import LEG_SCHEMA, small_passengers

PERIOD = ("2017-08-01", "2017-12-31")


def test_forecast_beats_repeating_the_past_and_ignores_later_rows(spark, sf_odd):
    legs, people = tables.read_flight_legs(spark, sf_odd), tables.read_passengers(spark, sf_odd)
    day = day_of("flight_date")
    known = F.col("loaded_at") < F.lit(PERIOD[0]).cast("timestamp_ntz")

    def flights(rows, first, last, name):
        return rows.where(day.between(first, last)).groupBy("passenger_id").agg(F.countDistinct("flight_id").alias(name))

    forecast = expected_flights(legs, people, *PERIOD)
    both = (forecast.join(flights(legs.where(known), "2017-03-01", "2017-07-31", "past"), "passenger_id", "left")
            .join(flights(legs, *PERIOD, "actual"), "passenger_id", "left").fillna(0))
    row = both.agg(F.avg(F.abs(F.col("expected_flights") - F.col("actual"))).alias("error"),
                   F.avg(F.abs(F.col("past") - F.col("actual"))).alias("repeated"), F.min("expected_flights").alias("low")).first()
    assert row.error < 0.9 * row.repeated and row.low >= 0
    assert forecast.exceptAll(expected_flights(legs.where(known), people, *PERIOD)).isEmpty()


def test_few_or_no_rows_still_give_a_forecast(spark):
    early, late = dt.datetime(2017, 7, 1), dt.datetime(2017, 9, 1)
    rows = [(1, 10, "uk", "fr", "2017-06-01", early), (1, 10, "uk", "fr", "2017-06-01", early),
            (2, 11, "uk", "fr", "2017-06-01", late), (3, None, "uk", "fr", "2017-06-01", early),
            (4, 12, "uk", "fr", None, early), (99, 10, "uk", "fr", "2017-06-01", early)]
    legs, people = spark.createDataFrame(rows, LEG_SCHEMA), small_passengers(spark)
    assert [r.passenger_id for r in expected_flights(legs, people, *PERIOD).collect()] == [1]
    assert expected_flights(legs.limit(0), people, *PERIOD).isEmpty()
