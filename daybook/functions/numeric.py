"""Rounding, NaN handling and safe arithmetic as Spark column expressions.

Two rounding rules are in use by the reports:

* ``round_scaled`` scales by 10^n, rounds half to even with ``rint`` and scales
  back. 2.675 becomes 2.68 because 2.675 * 100 lands exactly on 267.5.
* ``round_exact`` rounds the exact binary value half to even, like Python's
  ``round``: 2.675 is stored as 2.67499999..., so it becomes 2.67.

Spark's own ``round`` (half up) and ``bround`` (half even on the shortest
decimal form) agree with neither, so they are not used for report figures.

Rounded *means* use ``mean_rounded``: ``round_scaled`` on the mean of the doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means "missing" in the sources; SQL aggregates need NULL instead."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_scaled(c: Column | str, digits: int = 2) -> Column:
    """``rint(x * 10^n) / 10^n``: half to even on the scaled value."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def round_exact(c: Column | str, digits: int = 1) -> Column:
    """Half to even on the exact binary value (Python ``round`` semantics).

    ``format_number`` formats the exact double with HALF_EVEN; the grouping
    commas are stripped before casting back to double.
    """
    text = F.format_number(col_of(c), digits)
    return F.regexp_replace(text, ",", "").cast("double")


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b`` that is null when ``b`` is 0 or null, even under ANSI mode."""
    return F.try_divide(col_of(a), col_of(b))


def sum_or_zero(c: Column | str) -> Column:
    """Sum of the non-null double values, 0.0 when there are none (never null)."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0.0))


def sum_or_zero_long(c: Column | str) -> Column:
    """Sum of the non-null integer values, 0 when there are none."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0).cast("bigint"))


def mean_rounded(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: mean of the non-null values, with ``round_scaled`` applied; null when there are none."""
    return round_scaled(F.avg(col_of(c)), digits)
