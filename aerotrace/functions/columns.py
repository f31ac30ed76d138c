"""Typed views of the raw text columns of the leg table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A calendar day written as four-digit year, month and day, e.g. 2017-04-30.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# Blank, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """The text without white space at its ends."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def day_of(text: Column | str) -> Column:
    """The calendar day in the first ten characters of the trimmed text.

    Null when the text is null or those characters are not a valid
    ``yyyy-MM-dd`` day (``2017-02-30``, ``n/a``, ``30/04/2017``). Whatever
    follows the day, such as a time, is ignored; no time zone applies.
    """
    head = F.substring(trimmed(text), 1, 10)
    return F.when(head.rlike(DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def leg_day(legs: DataFrame) -> Column:
    """The day of a leg: flight_day in typed tables, else what flight_date says."""
    return F.col("flight_day") if "flight_day" in legs.columns else day_of("flight_date")


def has_time_suffix(text: Column | str) -> Column:
    """True when a valid day is followed by more text, such as a time."""
    return day_of(text).isNotNull() & (F.length(trimmed(text)) > 10)


def clean_country(text: Column | str) -> Column:
    """Trim white space, keep case, and read empty text as null."""
    country = trimmed(text)
    return F.when(country != "", country)


def leg_route(origin: Column | str, destination: Column | str) -> Column:
    """Render a leg as ``origin,destination,`` with a trailing comma.

    Null when either country is missing, since ``concat`` propagates nulls.
    """
    return F.concat(clean_country(origin), F.lit(","),
                    clean_country(destination), F.lit(","))


def null_safe_key(*cols: str) -> list[Column]:
    """Sort keys that place nulls first, for deterministic travel order."""
    return [F.col(c).asc_nulls_first() for c in cols]
