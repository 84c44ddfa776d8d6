"""Pick one row per key: the latest version of a keyed record.

Deliveries arrive with exact copies and corrections. The current version of a
key is the row with the greatest ordering tuple (for readings: revision, then
delivery time, then reading id). Structs compare field by field, so ``max_by``
with an ordering struct picks the winner in one grouped aggregate. It combines
partially before the shuffle, which also drops exact copies map-side, and has
no per-key collection: a key with many versions costs the same memory as one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``columns`` lists the columns to return (default: all). Each column is
    its own ``max_by`` over the same ordering struct, so a caller that uses
    only some columns lets Catalyst drop the others down to the scan. Ties on
    the full ``order`` tuple must be exact copies, or the pick among them is
    arbitrary.
    """
    keys = list(keys)
    wanted = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picks = [F.max_by(F.col(c), ordering).alias(c) for c in wanted]
    return df.groupBy(*keys).agg(*picks)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key where rows sharing a key are exact copies.

    ``dropDuplicates`` is a grouped aggregate with a partial step, so copies
    are removed on the map side before the shuffle.
    """
    return df.dropDuplicates(list(keys))
