"""All versions of a passenger's names."""

from __future__ import annotations

import datetime as dt
from aerotrace.plans import jobs


def test_versions_in_force_are_the_merged_register(spark, sf_odd):
    history = jobs.register_history(spark, sf_odd)
    force = history.where("valid_to IS NULL").select("passenger_id", "first_name", "last_name")
    merged = jobs.upsert_passengers(spark, sf_odd)
    assert force.exceptAll(merged).count() == 0 and merged.exceptAll(force).count() == 0
    assert history.count() > force.count()
