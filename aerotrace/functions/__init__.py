"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from aerotrace.functions.columns import (
    DAY_PATTERN,
    clean_country,
    day_of,
    has_time_suffix,
    leg_day,
    leg_route,
    null_safe_key,
    trimmed,
)

__all__ = [
    "DAY_PATTERN",
    "clean_country",
    "day_of",
    "has_time_suffix",
    "leg_day",
    "leg_route",
    "null_safe_key",
    "trimmed",
]
