"""Pseudonyms keep form and validity, link equal values and are one to one.

All persons' data here are made up for the test.
"""

from __future__ import annotations

import re

import pytest

from aerotrace.llm.pseudonyms import Pseudonyms, _luhn, _mod97, pseudonymise

KEY = b"a key for the test"
VALUES = ["jo.22@mail.example.com", "4539578763621486", "4539 5787 6362 1486", "3782 822463 10005",
          "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "193.195.198.107", "2021-03-04",
          "29.02.2020", "3/4/1999", "219-09-9999", "+1 (323) 555-9830", "323-555-9830", "+44 20 7946 0958",
          "+1 (045) 555-2210", "+1 (145) 555-2210", "+1 345-055-2210", "+10455552210"]
LEFT_ALONE = ["4539578763621487", "GB83 WEST 1234 5698 7654 32", "300.1.2.3", "2021-02-30", "000-12-3456",
              "version 4.0", "password=4539578763621486ab", "(123) 555-0000", "a@b", "3.4539578763621486"]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[0-9]", "0", text))


@pytest.mark.parametrize("value", VALUES)
def test_valid_values_change_within_their_form(value):
    names = Pseudonyms(KEY)
    new = names.replace(f"Call {value}, please")[5:-8]
    assert new != value and shape(new) == shape(value)
    assert names.replace(f"({value})") == f"({new})"
    assert Pseudonyms(b"another").replace(value) != new


@pytest.mark.parametrize("value", LEFT_ALONE)
def test_invalid_values_stay(value):
    assert Pseudonyms(KEY).replace(f"it is {value} here") == f"it is {value} here"


def test_pseudonyms_are_valid_and_linked_across_spellings():
    names = Pseudonyms(KEY)
    card = names.replace("4539578763621486")
    assert _luhn(card) == 0 and names.replace("4539-5787-6362-1486").replace("-", "") == card
    assert _mod97(names.replace("DE89 3704 0044 0532 0130 00").replace(" ", "")) == 1
    assert names.replace("GB82 WEST 1234 5698 7654 32 THE END").endswith("32 THE END") is False
    assert names.replace("GB82 WEST 1234 5698 7654 32 THE END").endswith(" THE END")
    assert names.replace("4539578763621486 4539578763621486") == f"{card} {card}"


def test_small_forms_are_permuted_one_to_one():
    names = Pseudonyms(KEY)
    octets = [f"{a}.{b}.1.2" for a in range(10) for b in range(10)]
    assert len({names.replace(o) for o in octets}) == 100
    days = [f"{d:02d}/{m:02d}/2001" for m in range(1, 13) for d in range(1, 29)]
    assert len({names.replace(d) for d in days}) == len(days)


def test_phone_numbers_of_all_areas_are_one_to_one():
    names = Pseudonyms(KEY)
    numbers = [f"+1 ({area:03d}) 555-2210" for area in range(1000)]
    assert len({names.replace(n) for n in numbers}) == 1000
    assert names.replace("+10455552210")[2:] == re.sub("[^0-9]", "", names.replace("+1 (045) 555-2210"))[1:]


def test_rows_columns_and_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (None, "", None), (2, "no data", "y"), (2, "no data", "y"),
         (3, "x" * 200_000 + " 4539578763621486 " + "y1" * 50_000, "z")], "doc_id long, text string, email string")
    got = pseudonymise(docs, KEY)
    assert got.columns == docs.columns
    rows = {(r.doc_id, r.email): r.text for r in got.collect()}
    assert rows[(1, "x")] is None and rows[(None, None)] == "" and rows[(2, "y")] == "no data"
    assert len(rows[(3, "z")]) == 300_018 and "4539578763621486" not in rows[(3, "z")]
    assert got.count() == 5 and pseudonymise(docs.limit(0), KEY).count() == 0
