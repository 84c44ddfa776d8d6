"""Scalar column expressions shared by the operators and reports."""

from daybook.functions.calendar import (
    MONTH_COLUMNS,
    MONTHS,
    SEASONS,
    month_name,
    season,
    season_rank,
    utc_date,
    year_range_condition,
)
from daybook.functions.labels import count_label, dollars, thousands, year_span
from daybook.functions.numeric import (
    nan_to_null,
    round_exact,
    round_scaled,
    safe_divide,
    sum_or_zero,
    sum_or_zero_long,
)

__all__ = [
    "MONTHS",
    "MONTH_COLUMNS",
    "SEASONS",
    "count_label",
    "dollars",
    "month_name",
    "nan_to_null",
    "round_exact",
    "round_scaled",
    "safe_divide",
    "season",
    "season_rank",
    "sum_or_zero",
    "sum_or_zero_long",
    "thousands",
    "utc_date",
    "year_range_condition",
    "year_span",
]
