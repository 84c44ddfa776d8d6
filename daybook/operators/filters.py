"""Row selection: year ranges, list membership and series selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import check_year_range, year_range_condition

ENERGY_SERIES = ("consumption", "wind", "solar", "wind_solar")
DEFAULT_SERIES = ("consumption", "wind", "solar")


def in_year_range(df: DataFrame, lo: int | None = None, hi: int | None = None,
                  day: str = "day") -> DataFrame:
    """Rows whose calendar year of ``day`` lies in ``lo..hi`` (inclusive; None = open)."""
    check_year_range(lo, hi)
    if lo is None and hi is None:
        return df
    return df.where(year_range_condition(day, lo, hi))


def membership(column: str, values: Sequence[str | None] | None) -> Column:
    """``column`` equals a list member exactly, or is null and the list holds None.

    ``None`` as the list means no filter; an empty list keeps nothing. For use in filters, where null
    counts as no: left plain, the condition reaches the scan.
    """
    if values is None:
        return F.lit(True)
    values = list(values)
    concrete = [v for v in values if v is not None]
    cond = F.col(column).isin(*concrete) if concrete else F.lit(False)
    if len(concrete) < len(values):
        cond = cond | F.col(column).isNull()
    return cond


def select_members(df: DataFrame, selection: dict[str, Sequence[str | None] | None]) -> DataFrame:
    """AND of ``membership`` over several columns."""
    cond = F.lit(True)
    for column, values in selection.items():
        cond = cond & membership(column, values)
    return df.where(cond)


def check_series(series: Sequence[str] | None, allowed: Sequence[str] = ENERGY_SERIES,
                 default: Sequence[str] = DEFAULT_SERIES) -> list[str]:
    """Validate a series list; ``None`` gives the default, ``[]`` stays empty."""
    if series is None:
        return list(default)
    chosen = [s.lower() for s in series]
    unknown = sorted(set(chosen) - set(allowed))
    if unknown:
        raise ValueError(f"unknown series {unknown}; choose from {list(allowed)}")
    seen: list[str] = []
    for s in chosen:
        if s not in seen:
            seen.append(s)
    return seen


def series_long(df: DataFrame, keys: Sequence[str], series: Sequence[str],
                name: str = "series", value: str = "value") -> DataFrame:
    """One row per input row and chosen series: ``(keys, series, value)``.

    Null values are kept. An empty series list gives an empty result with the
    same schema (``unpivot`` itself rejects an empty list).
    """
    keys = list(keys)
    if not series:
        return df.select(*keys, F.lit(None).cast("string").alias(name),
                         F.lit(None).cast("double").alias(value)).where(F.lit(False))
    return df.unpivot(keys, [F.col(s).cast("double").alias(s) for s in series], name, value)
