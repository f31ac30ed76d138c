"""Readers for the stored tables of the travel data.

Each table is a parquet dataset named after the table inside one folder. The
readers only name the dataset; column pruning and filter pushdown reach the
parquet scan through Catalyst because every operator is a plain DataFrame
expression over the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_LEGS = "flight_legs"
PASSENGERS = "passengers"
TRAVEL_ROUTES = "travel_routes"
INBOUND_LINES = "inbound_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """passenger_id, flight_id, origin, destination, flight_date (text), loaded_at."""
    return read_table(spark, tables_dir, FLIGHT_LEGS)


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """passenger_id, first_name, last_name; ids may repeat."""
    return read_table(spark, tables_dir, PASSENGERS)


def read_travel_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """route_id, passenger_id, route (comma-separated countries)."""
    return read_table(spark, tables_dir, TRAVEL_ROUTES)


def read_inbound_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name, line_no, line, received_at: raw lines of delivered files."""
    return read_table(spark, tables_dir, INBOUND_LINES)
