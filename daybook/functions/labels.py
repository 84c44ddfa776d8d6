"""Card labels: fixed decimals with thousands separators.

``format_number`` rounds the exact binary value half to even, which is what
Python's ``f"{x:,.1f}"`` does; ``format_string`` would round half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.numeric import col_of

EN_DASH = "–"


def thousands(c: Column | str, decimals: int) -> Column:
    """``1234.5 -> '1,234.5'`` with ``decimals`` places; null stays null."""
    return F.format_number(col_of(c), decimals)


def dollars(c: Column | str) -> Column:
    """``'$'`` followed by the whole-number amount, e.g. ``$1,234`` or ``$-1,234``."""
    return F.concat(F.lit("$"), F.format_number(col_of(c), 0))


def count_label(c: Column | str) -> Column:
    """An integer count with a comma every three digits."""
    return F.format_number(col_of(c).cast("bigint"), 0)


def year_span(start: Column | str, end: Column | str) -> Column:
    return F.concat(col_of(start).cast("string"), F.lit(EN_DASH), col_of(end).cast("string"))
