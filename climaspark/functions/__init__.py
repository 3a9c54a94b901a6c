"""Column expressions: validation of delivered text, calendar, exact sums, geometry, kernels."""

from climaspark.functions.calendar import in_period, period_bounds, with_calendar
from climaspark.functions.exact import exact_mean, exact_sum, exact_total
from climaspark.functions.validity import (
    is_valid_date,
    is_valid_time,
    raw_date_in_range,
    second_of_day,
    valid_date,
    valid_time,
    valid_timestamp_ntz,
)

__all__ = [
    "exact_mean",
    "exact_sum",
    "exact_total",
    "in_period",
    "is_valid_date",
    "is_valid_time",
    "period_bounds",
    "raw_date_in_range",
    "second_of_day",
    "valid_date",
    "valid_time",
    "valid_timestamp_ntz",
    "with_calendar",
]
