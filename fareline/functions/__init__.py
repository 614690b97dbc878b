"""Column expressions shared by every fareline job."""

from fareline.functions import expressions
from fareline.functions.expressions import (
    DEFAULT_END,
    DEFAULT_START,
    cents,
    duration_micros,
    exact_mean,
    fare_bucket,
    fare_bucket_order,
    from_units,
    half_even_div,
    hour_of_day,
    in_window,
    iso_weekday,
    month_start,
    payment_method,
    ratio_half_even,
    readable_size,
    round_half_even,
    trip_date,
    whole_miles,
    whole_seconds,
    yyyymm,
)

__all__ = [
    "expressions",
    "DEFAULT_END",
    "DEFAULT_START",
    "cents",
    "duration_micros",
    "exact_mean",
    "fare_bucket",
    "fare_bucket_order",
    "from_units",
    "half_even_div",
    "hour_of_day",
    "in_window",
    "iso_weekday",
    "month_start",
    "payment_method",
    "ratio_half_even",
    "readable_size",
    "round_half_even",
    "trip_date",
    "whole_miles",
    "whole_seconds",
    "yyyymm",
]
