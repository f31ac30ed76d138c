"""Laws that hold between reports, and plans free of slow operators."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from aerotrace.operators import itinerary
from aerotrace.plans import jobs
from aerotrace.sources import tables


@pytest.fixture(scope="module")
def odd(spark, sf_small):
    return tables.read_flight_legs(spark, sf_small), tables.read_passengers(spark, sf_small)


def test_run_measures_are_ordered(odd):
    legs, people = odd
    joined = (itinerary.longest_run(legs, people, "first_visit").withColumnRenamed("longest_run", "f")
              .join(itinerary.longest_run(legs, people, "distinct")
                    .withColumnRenamed("longest_run", "d"), "passenger_id")
              .join(itinerary.longest_run(legs, people, "raw")
                    .withColumnRenamed("longest_run", "r"), "passenger_id"))
    assert joined.where("f > d or d > r").count() == 0


def test_monthly_counts_sum_to_distinct_flights(spark, sf_small):
    total = jobs.flights_per_month(spark, sf_small).agg(F.sum("n_flights")).first()[0]
    assert total == jobs.distinct_flights(spark, sf_small).count()


def test_results_ignore_input_order_and_partitioning(odd):
    legs, people = odd
    shuffled = legs.repartition(7, F.rand(seed=3))
    for measure in ("distinct", "first_visit", "raw"):
        a = itinerary.longest_run(legs, people, measure)
        b = itinerary.longest_run(shuffled, people, measure)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    a, b = itinerary.visits(legs, people), itinerary.visits(shuffled, people)
    assert a.exceptAll(b).count() == 0


def test_flight_loads_pairs_equal_co_passenger_rows(spark, sf_small):
    total = jobs.flight_loads(spark, sf_small).agg(F.sum("n_pairs")).first()[0]
    assert total == jobs.co_passengers(spark, sf_small).count()


def test_partner_counts_sum_to_twice_the_pairs(spark, sf_small):
    total = jobs.co_traveller_counts(spark, sf_small).agg(F.sum("n_partners")).first()[0]
    assert total == 2 * jobs.together(spark, sf_small).count()


def test_unknown_and_registered_rows_cover_the_leg_table(spark, sf_small):
    unknown = jobs.unknown_passenger_legs(spark, sf_small).agg(F.sum("n_legs")).first()[0]
    known = jobs.flyer_counts(spark, sf_small).agg(F.sum("n_flights")).first()[0]
    assert unknown + known == tables.read_flight_legs(spark, sf_small).count()


# A window whose specification starts with a sort order has no partition key.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]+ (ASC|DESC) NULLS")
SLOW = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", [
    "together", "together_rows", "together_jan_apr", "together_common_days", "together_by_month",
    "co_passengers", "shared_days", "visits", "trips", "longest_run_distinct", "first_visits",
    "flyer_counts", "top_flyers", "top_flyers_per_month", "route_runs", "ingest_leg_files",
    "validate_flight_legs", "approx_co_travellers"])
def test_plans_have_no_cross_join_python_or_global_window(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in SLOW), plan
    assert not UNPARTITIONED_WINDOW.search(plan), plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = jobs.flights_per_month(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "passenger_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_load_gate_fails_only_over_the_limit(spark, sf_small):
    from aerotrace.operators.legs import LoadCheckFailed, assert_legs_valid
    report = jobs.validate_flight_legs(spark, sf_small)
    counts = {r.check: r.n_rows for r in report.collect()}
    assert len(counts) == 8
    assert_legs_valid(report, {c: n for c, n in counts.items()})
    worst = max(counts, key=counts.get)
    with pytest.raises(LoadCheckFailed):
        assert_legs_valid(report, {worst: counts[worst] - 1})
