"""Ready-made reports over a folder of stored tables.

Each function takes a session and the folder holding the parquet tables
(``flight_legs``, ``passengers``, ``travel_routes``, ``inbound_lines``) and
returns a DataFrame. Reports that order itineraries, repeat rounds or join
written lists run those parts at once; the rest runs when the caller acts on
the result. The operators they compose live in ``aerotrace.operators`` and accept any
DataFrames of the same shape, so the same reports run over CSV inputs,
partitioned tables or streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.operators import (cotravel, forecast, groups, ingest, itinerary, legs as leg_ops,
                                 plausibility, register, stays, traffic)
from aerotrace.plans import deliveries, prepared, reports
from aerotrace.session import keep_tasks_small, scratch_path, split_skewed_joins
from aerotrace.sources import csv_files, editions, inbound, tables
from aerotrace.storage import stored

JAN_APR = ("2017-01-01", "2017-04-30", 6)
AUG_DEC = ("2017-08-01", "2017-12-31", 8)


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_flight_legs(spark, tables_dir)


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    split_skewed_joins(spark)
    keep_tasks_small(spark)
    return (tables.read_flight_legs(spark, tables_dir),
            tables.read_passengers(spark, tables_dir))


# ---- leg table -----------------------------------------------------------

def clean_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.clean_legs(_legs(spark, tables_dir))


def distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.distinct_flights(_legs(spark, tables_dir))


def flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.flights_per_month(_legs(spark, tables_dir))


def flights_per_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.flights_per_year_month(_legs(spark, tables_dir))


def approx_flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.approx_flights_per_month(_legs(spark, tables_dir))


def flight_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.flight_date_conflicts(_legs(spark, tables_dir))


def late_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.late_legs(_legs(spark, tables_dir))


def leg_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.leg_routes(_legs(spark, tables_dir))


def route_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.route_flight_counts(_legs(spark, tables_dir))


def validate_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.validate_flight_legs(*_both(spark, tables_dir))


def month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_ops.month_restatements(_legs(spark, tables_dir))


def nights_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays.nights_by_country(*_both(spark, tables_dir))


def countries_reachable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.countries_reachable(_legs(spark, tables_dir))


# ---- register and bookings ----------------------------------------------

def clean_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.clean_passengers(tables.read_passengers(spark, tables_dir))


def passenger_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.passenger_name_conflicts(tables.read_passengers(spark, tables_dir))


def silent_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.silent_passengers(*_both(spark, tables_dir))


def unknown_passenger_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.unknown_passenger_legs(*_both(spark, tables_dir))


def bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.bookings(*_both(spark, tables_dir))


def bookings_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    start, end, _ = JAN_APR
    return register.bookings_between(*_both(spark, tables_dir), start, end)


def flyer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flyer_counts(*_both(spark, tables_dir))


def top_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.frequent_flyers(*_both(spark, tables_dir), k=100)


def flyer_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights expected of each passenger from August to December 2017, from what was known before."""
    return forecast.expected_flights(*_both(spark, tables_dir), "2017-08-01", "2017-12-31")


def approx_top_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_top_flyers(*_both(spark, tables_dir))


def top_flyers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_flyers_per_month(*_both(spark, tables_dir))


def flyer_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flyer_count_quantiles(*_both(spark, tables_dir))


def approx_passengers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_passengers_per_month(*_both(spark, tables_dir))


def passengers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.passengers_per_month(*_both(spark, tables_dir))


def countries_visited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.countries_visited(*_both(spark, tables_dir))


def passenger_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.passenger_flights(*_both(spark, tables_dir))


def active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.active_passengers(*_both(spark, tables_dir), min_flights=4)


# ---- co-travel -----------------------------------------------------------

def co_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.co_passengers(*_both(spark, tables_dir))


def together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together(*_both(spark, tables_dir))


def together_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together(*_both(spark, tables_dir), distinct=False)


def together_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together(*_both(spark, tables_dir), min_shared=4)


def together_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together(*_both(spark, tables_dir), min_flights=4)


def together_jan_apr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together_between(*_both(spark, tables_dir), *JAN_APR)


def together_aug_dec(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together_between(*_both(spark, tables_dir), *AUG_DEC)


def together_end_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together_between(*_both(spark, tables_dir), *JAN_APR, end_inclusive=False)


def together_common_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together_between(*_both(spark, tables_dir), *AUG_DEC, span="common_days")


def together_between_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together_between(*_both(spark, tables_dir), *JAN_APR, distinct=False,
                                     end_inclusive=False)


def together_between_common_days_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both date-range pair reports with the range end excluded and the span over common days."""
    legs, passengers = _both(spark, tables_dir)
    one, two = (cotravel.together_between(legs, passengers, *bounds, span="common_days", end_inclusive=False)
                .select(F.lit(f"flights-together-date-{i}").alias("report"), "*")
                for i, bounds in enumerate((JAN_APR, AUG_DEC), 1))
    return one.unionByName(two)


def together_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.together_by_month(*_both(spark, tables_dir))


def top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.top_pairs(cotravel.together(*_both(spark, tables_dir)))


def co_traveller_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.co_traveller_counts(cotravel.together(*_both(spark, tables_dir)))


def flight_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.flight_loads(*_both(spark, tables_dir))


def shared_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    legs, passengers = _both(spark, tables_dir)
    return cotravel.shared_days(cotravel.together(legs, passengers), legs, passengers)


def approx_co_travellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.approx_co_travellers(*_both(spark, tables_dir))


def travel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.travel_groups(cotravel.together(*_both(spark, tables_dir)))


def travel_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.travel_group_sizes(cotravel.together(*_both(spark, tables_dir)))


# ---- itineraries ---------------------------------------------------------

def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.visits(*_both(spark, tables_dir))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.trips(*_both(spark, tables_dir))


def trips_by_passenger_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.trips_by_month(*_both(spark, tables_dir))


def impossible_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plausibility.impossible_days(*_both(spark, tables_dir))


def first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.first_visits(*_both(spark, tables_dir)).select(
        "passenger_id", "pos", "country")


def longest_run_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.longest_run(*_both(spark, tables_dir), measure="distinct")


def longest_run_first_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.longest_run(*_both(spark, tables_dir), measure="first_visit")


def longest_run_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.longest_run(*_both(spark, tables_dir), measure="raw")


def top_longest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.top_longest_runs(
        itinerary.longest_run(*_both(spark, tables_dir), measure="distinct"))


def passenger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerotrace.operators import summary
    return summary.passenger_summary(*_both(spark, tables_dir))


def visits_from_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.visits_from_routes(tables.read_travel_routes(spark, tables_dir))


def route_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.route_runs(tables.read_travel_routes(spark, tables_dir))


def route_first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary.route_first_visits(tables.read_travel_routes(spark, tables_dir))


# ---- delivered files -----------------------------------------------------

def _inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_inbound_lines(spark, tables_dir)


def ingest_leg_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbound.parse_leg_lines(_inbound(spark, tables_dir))


def ingest_passenger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbound.parse_passenger_lines(_inbound(spark, tables_dir))


def inbound_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the deliveries into three fresh tables and return the rejects table."""
    out = scratch_path(spark, "inbound-load")
    ingest.load_inbound(_inbound(spark, tables_dir), f"{out}/legs", f"{out}/passengers",
                        f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def merge_inbound_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the delivered new legs to a copy of the leg table; returns what was appended."""
    legs = _legs(spark, tables_dir)
    copy = scratch_path(spark, "legs")
    legs.write.parquet(copy)
    parsed = inbound.parse_leg_lines(_inbound(spark, tables_dir))
    appended = stored(ingest.new_legs(parsed, legs), "appended-legs")
    ingest.append_new_legs(spark, parsed, copy, loaded_at="2018-02-01 00:00:00")
    return appended


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered files into fresh tables and account for every file."""
    return deliveries.load_deliveries(_inbound(spark, tables_dir), *_both(spark, tables_dir),
                                      scratch_path(spark, "load"))


def withdraw_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered files, then withdraw the last leg file and the last passenger file that had a valid row."""
    lines, (legs, passengers) = _inbound(spark, tables_dir), _both(spark, tables_dir)
    out = scratch_path(spark, "withdraw")
    deliveries.load_deliveries(lines, legs, passengers, f"{out}/loaded")
    valid = [inbound.parse_leg_lines(lines), inbound.parse_passenger_lines(lines)]
    last = [lines.join(rows.select("file_name"), "file_name", "left_semi")
            .agg(F.max(F.struct("received_at", "file_name")).alias("last")).first().last for rows in valid]
    return deliveries.withdraw_files(lines, legs, passengers, [row.file_name for row in last if row],
                                     f"{out}/loaded", f"{out}/left")


def reports_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines that the delivery adds, removes or changes."""
    legs, passengers = _both(spark, tables_dir)
    after, _, register = deliveries.loaded_tables(_inbound(spark, tables_dir), legs, passengers)
    out = scratch_path(spark, "reports-load")
    changed = reports.differing_lines(
        reports.written_lines(legs, passengers, f"{out}/before").drop("first_date", "last_date")
        .withColumns({c: F.lit(None).cast("date") for c in ("first_date", "last_date")}),
        reports.written_lines(after, register, f"{out}/after").drop("first_date", "last_date")
        .withColumns({c: F.lit(None).cast("date") for c in ("first_date", "last_date")}))
    return changed.select("report", "id_1", "id_2", F.col("value_1").alias("old_value"),
                          F.col("value_2").alias("new_value"))


def compare_report_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines on which the loop and the dataframe settings disagree."""
    legs, passengers = _both(spark, tables_dir)
    out = scratch_path(spark, "reports-compared")
    compared = [name for name in reports.REPORTS if name not in ("flights-per-month", "top-flyers")]
    loop, frame = (reports.written_lines(legs, passengers, f"{out}/{v}", reports.VARIANTS[v], compared)
                   for v in ("loop", "dataframe"))
    return reports.differing_lines(loop, frame).select(
        "report", "id_1", "id_2", F.col("value_1").alias("loop_value"), F.col("value_2").alias("dataframe_value"),
        *[F.col(f"{c}_{s}").alias(f"{v}_{c}") for s, v in ((1, "loop"), (2, "dataframe"))
          for c in ("first_date", "last_date")])


def export_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write register and legs as CSV for other programs, and read both back."""
    out = scratch_path(spark, "export")
    parts = []
    for name, table, header, types in (
            ("passengers", tables.read_passengers(spark, tables_dir), csv_files.PASSENGER_HEADER, csv_files.PASSENGER_TYPES),
            ("flightData", _legs(spark, tables_dir), csv_files.LEG_HEADER, csv_files.LEG_TYPES)):
        csv_files.write_csv(table.select(*header.values()), f"{out}/{name}.csv", list(header), quote_empty=False)
        parts.append(csv_files.read_csv_bound(spark, f"{out}/{name}.csv", header, types, line_breaks=True)
                     .select(F.lit(name).alias("file"), "*"))
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(
        "file", "passenger_id", "flight_id", "origin", "destination", "flight_date", "first_name", "last_name")


def upsert_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged register to a fresh table and return it."""
    merged = ingest.upsert_passengers(
        tables.read_passengers(spark, tables_dir),
        inbound.parse_passenger_lines(_inbound(spark, tables_dir)))
    out = scratch_path(spark, "register")
    ingest.write_register(merged, out)
    return spark.read.parquet(out)


def register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all names that passengers were ever registered under, and return it."""
    found = ingest.register_history(tables.read_passengers(spark, tables_dir),
                                    inbound.parse_passenger_lines(_inbound(spark, tables_dir)))
    return stored(found, "register-history")


# ---- report files --------------------------------------------------------

def _six(spark: SparkSession, tables_dir: str, variant: str) -> DataFrame:
    ready = prepared.prepare(*_both(spark, tables_dir), scratch_path(spark, "prepared"))
    return reports.run_reports(ready.legs, None, scratch_path(spark, f"reports-{variant}"),
                               reports.VARIANTS[variant], bookings=ready.bookings)


def six_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _six(spark, tables_dir, "default")


def six_reports_loop_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _six(spark, tables_dir, "loop")


def six_reports_dataframe_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _six(spark, tables_dir, "dataframe")


def prepare_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store typed legs by day and bookings by flight, and count what each day holds."""
    return prepared.rows_by_day(prepared.prepare(*_both(spark, tables_dir), scratch_path(spark, "prepared")))


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all six reports as one edition and read it as its readers do."""
    root = scratch_path(spark, "published")
    ready = prepared.prepare(*_both(spark, tables_dir), scratch_path(spark, "prepared"))
    reports.publish_reports(ready.legs, None, root, bookings=ready.bookings)
    return reports.read_lines(spark, editions.standing(spark, root))


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the frequent-flyer report as CSV and read it back by header name."""
    out = scratch_path(spark, "top-flyers")
    csv_files.write_report(top_flyers(spark, tables_dir), out,
                           ["Passenger ID", "Number of Flights", "First Name", "Last Name"],
                           [F.desc("n_flights"), F.asc("passenger_id")], single_file=True)
    return csv_files.read_report(
        spark, out, {"Passenger ID": "passenger_id", "Number of Flights": "n_flights",
                     "First Name": "first_name", "Last Name": "last_name"},
        {"passenger_id": "bigint", "n_flights": "bigint", "first_name": "string",
         "last_name": "string"})
