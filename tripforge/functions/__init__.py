"""Scalar column expressions: durations, keys, first-match rules, dates."""

from tripforge.functions.expressions import (
    elapsed_seconds,
    exact_cast,
    first_match,
    format_duration,
    hour_start,
    instant_micros,
    is_unconvertible,
    month_start,
    null_safe_join_condition,
    pickup_date,
    surrogate_key,
    utc_date,
    wall_clock_micros,
)

__all__ = [
    "elapsed_seconds",
    "exact_cast",
    "first_match",
    "format_duration",
    "hour_start",
    "instant_micros",
    "is_unconvertible",
    "month_start",
    "null_safe_join_condition",
    "pickup_date",
    "surrogate_key",
    "utc_date",
    "wall_clock_micros",
]
