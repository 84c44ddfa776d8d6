"""Text folding for spotting spelling variants of the same dimension value."""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daybook.functions.numeric import col_of

# Ship this module's functions with the UDF itself, so Python workers do not
# need the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text_value(value: str | None) -> str | None:
    """Trim, lower-case and strip accents (canonical decomposition, marks removed)."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.strip().lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def _fold_text(values: pd.Series) -> pd.Series:
    return values.map(fold_text_value, na_action="ignore")


def fold_text(c: Column | str) -> Column:
    """Folded form of a string column.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF. Apply it to distinct values (an aggregated, small column),
    not to every row of a fact table.
    """
    return _fold_text(col_of(c))
