"""Calendar expressions: month names, meteorological seasons, year ranges, UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.numeric import col_of

# English three-letter month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Lower-case column names for a wide month grid, January to December.
MONTH_COLUMNS = [m.lower() for m in MONTHS]

# Northern meteorological seasons in report order; December counts as Winter
# of its own calendar year.
SEASONS = ["Spring", "Summer", "Autumn", "Winter"]
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

MICROS_PER_DAY = 86_400_000_000


def month_name(month: Column | str) -> Column:
    """Month number 1..12 to ``Jan``..``Dec``; null for null or out-of-range.

    ``try_element_at`` keeps a null or bad index from raising under ANSI mode.
    """
    names = F.array(*[F.lit(m) for m in MONTHS])
    return F.try_element_at(names, col_of(month).cast("int"))


def season(month: Column | str) -> Column:
    m = col_of(month)
    expr = None
    for name in ["Winter", "Spring", "Summer", "Autumn"]:
        cond = m.isin(*SEASON_MONTHS[name])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_rank(season_col: Column | str) -> Column:
    """1 Spring, 2 Summer, 3 Autumn, 4 Winter; null for anything else."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), col_of(season_col))
    return F.when(pos > 0, pos.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def year_range_condition(day: Column | str, lo: int | None, hi: int | None) -> Column:
    """Inclusive calendar-year range written as a half-open range on the raw date.

    Written on the date column itself (not on ``year(day)``) so that Parquet
    can prune row groups with the pushed filter.
    """
    c = col_of(day)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(dt.date(int(lo), 1, 1)))
    if hi is not None:
        cond = cond & (c < F.lit(dt.date(int(hi) + 1, 1, 1)))
    return cond


def check_year_range(lo: int | None, hi: int | None) -> None:
    if lo is not None and hi is not None and int(lo) > int(hi):
        raise ValueError(f"year range is empty: lo={lo} > hi={hi}")
