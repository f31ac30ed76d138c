"""Small hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LEG_SCHEMA = ("passenger_id BIGINT, flight_id BIGINT, origin STRING, destination STRING, "
              "flight_date STRING, loaded_at TIMESTAMP_NTZ")

# passenger, flight, from, to, day
SMALL_LEGS = [
    (1, 15, "de", "cn", "2017-04-30"),
    (1, 10, "uk", "fr", "2017-01-01"),
    (1, 13, "uk", "fr", "2017-03-01"),
    (1, 11, "fr", "us", "2017-01-15"),
    (1, 14, "fr", "de", "2017-04-30"),
    (1, 12, "us", "uk", "2017-02-01"),
    (2, 10, "uk", "fr", "2017-01-01"),
    (2, 11, "fr", "us", "2017-01-15"),
    (2, 12, "us", "uk", "2017-02-01"),
    (3, 10, "uk", "fr", "2017-01-01"),
    (3, 11, "fr", "us", "2017-01-15"),
    (3, 12, "us", "uk", "2017-02-01"),
    (3, 16, "it", "sp", "2017-03-01"),
    (4, 10, "uk", "fr", "2017-01-01"),
    (4, 11, "fr", "us", "2017-01-15"),
    (4, 12, "us", "uk", "2017-02-01"),
    (4, 13, "uk", "fr", "2017-03-01"),
    (4, 14, "fr", "de", "2017-04-30"),
    (5, 17, "uk", "uk", "2017-05-05"),
    (6, 16, "it", "sp", "2017-03-01"),
    (6, 16, "it", "sp", "2017-03-01"),
    (6, 16, "it", "sp", "2017-03-01"),
    (8, 16, "it", "sp", "2017-03-01"),
    (8, 13, "uk", "fr", "2017-03-01"),
    (9, 10, "uk", "fr", "2017-01-01"),
    (9, 18, "cn", "us", "2018-01-10"),
]

# Invented names for the register; ids 1 to 8.
SMALL_PASSENGERS = [(i, f"First{i}", f"Last{i}") for i in range(1, 9)]


def small_legs(spark: SparkSession) -> DataFrame:
    loaded = dt.datetime(2018, 2, 1)
    return spark.createDataFrame([(*r, loaded) for r in SMALL_LEGS], LEG_SCHEMA)


def small_passengers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SMALL_PASSENGERS,
                                 "passenger_id BIGINT, first_name STRING, last_name STRING")
