"""Stored report tables and published editions."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from aerotrace.operators import legs_sql
from aerotrace.plans import jobs
from tests.oracle import assert_same, duck


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_rows_by_day(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(jobs.prepare_report_tables(spark, tables_dir), duck(tables_dir), legs_sql.PREPARED_DAYS)
