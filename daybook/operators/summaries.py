"""Grouped summaries: means, peaks, coverage, pivots and value domains.

Every mean skips nulls column by column, so each measure has its own
denominator. Aggregates run as Spark's partial and final hash aggregates:
rows are combined on the map side before the shuffle, so a hot key costs one
partial row per task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import MONTH_COLUMNS, month_name, season
from daybook.functions.numeric import mean_rounded


def with_calendar(df: DataFrame, day: str = "day") -> DataFrame:
    """Append ``year``, ``month``, ``month_name`` and ``season`` of ``day``."""
    month = F.month(day)
    return df.withColumns({
        "year": F.year(day),
        "month": month,
        "month_name": month_name(month),
        "season": season(month),
    })


def grouped_means(df: DataFrame, by: Sequence[str], measures: Sequence[str],
                  rounded: bool = True) -> DataFrame:
    """Mean of each measure per group; by default rounded half to even at 2 places. Without measures there are no rows.

    A mean that falls exactly halfway can round either way, since a sum of doubles depends on its order.
    """
    if not measures:
        return df.select(*by).where(F.lit(False))
    aggs = [(mean_rounded(m) if rounded else F.avg(m)).alias(m) for m in measures]
    return df.groupBy(*by).agg(*aggs)


def month_grid(cells: DataFrame, by: Sequence[str], value: str, month: str = "month") -> DataFrame:
    """Turn ``(by, month, value)`` cells into one row per ``by`` with columns ``jan``..``dec``.

    All twelve month columns are always present. Cells are unique per
    ``(by, month)``, so each column is a conditional aggregate over the cells:
    one hash aggregate and one shuffle, with no value discovery job.
    """
    grid = [F.max(F.when(F.col(month) == i + 1, F.col(value))).cast("double").alias(name)
            for i, name in enumerate(MONTH_COLUMNS)]
    return cells.groupBy(*by).agg(*grid)


def value_domains(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Distinct values of each dimension as ``(dimension, value)``, nulls included."""
    stacked = df.unpivot([], [F.col(d).cast("string").alias(d) for d in dimensions], "dimension", "value")
    return stacked.distinct()
