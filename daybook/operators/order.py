"""Presentation order for small summary tables.

Charts read summaries in key order (years ascending, Jan to Dec, Spring to
Winter). Sorting is a global range shuffle, so it belongs only on the final,
aggregated rows, never on fact tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_key_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending order of ``keys`` (nulls first, as SQL sorts them)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def in_listed_order(df: DataFrame, column: str, order: Sequence[str], then: Sequence[str] = ()) -> DataFrame:
    """Order by the position of ``column`` in ``order`` (unlisted values last), then by ``then``."""
    rank = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    position = F.when(rank > 0, rank).otherwise(F.lit(len(order) + 1))
    return df.orderBy(*[F.col(k) for k in then], position)
