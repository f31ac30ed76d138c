"""Passenger and flight-leg analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Nothing collects
rows to the driver; ordering, pairing and grouping are Spark joins,
aggregations and windows, written to stay balanced when one passenger or one
flight holds a large share of all rows.
"""

HOME_COUNTRY = "uk"
