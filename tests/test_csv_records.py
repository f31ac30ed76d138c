"""Large CSV files with line breaks in fields are read by many tasks, record by record."""

from __future__ import annotations

import csv
import random

import pytest
from aerotrace.sources.csv_records import csv_records

HEADER = ["passengerId", "firstName", "lastName"]


def _write(path, rows, end="\n", names=HEADER):
    order = [HEADER.index(name) if name in HEADER else None for name in names]
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(names)
        out.writerows([row[i] if i is not None else "other" for i in order] for row in rows)


@pytest.fixture
def small_pieces(spark):
    """Cuts files into pieces of a few hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], "300")
    spark.conf.set(names[1], "1")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_an_open_quote_takes_in_the_rest_of_its_file_only(spark, tmp_path, small_pieces):
    lines = ["h", "1", '"2', *["3"] * 400]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text("h\n4\n")
    got = sorted(r.record for r in csv_records(spark, str(tmp_path)).collect() if not r.first)
    assert got == ["\n".join(lines[2:]), "1", "4"]
