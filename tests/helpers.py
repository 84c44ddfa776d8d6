"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalised(rows, digits: int = 6):
    return sorted((tuple(norm(v, digits) for v in r) for r in rows), key=_key)
