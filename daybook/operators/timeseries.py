"""Ordered operations on daily series: rolling windows, gaps and interpolation.

A window partitioned only by series key would put a whole series into one
task. Here each series is cut into fixed buckets of days. Rows are ordered and
windowed inside ``(key, bucket)`` partitions, and whatever crosses a bucket
edge is carried by a small per-bucket summary (one row per bucket) or by a
few context rows copied from the previous bucket. Task size is then bounded by
the bucket length, however long or hot one series is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 128


def _pos(day: str) -> F.Column:
    return F.unix_date(F.col(day))


def rolling_mean(df: DataFrame, keys: Sequence[str], day: str, value: str, days: int = 7,
                 bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Mean and count of non-null ``value`` over the calendar days ``day-(days-1) .. day``.

    Absent days are not filled; the window is by calendar distance. Returns the
    input rows' keys and day with ``days_used`` (int) and ``mean_<days>d``.
    """
    if bucket_days < days - 1:
        raise ValueError("bucket_days must cover the window")
    keys = list(keys)
    base = df.select(*keys, day, F.col(value).alias("_v"), _pos(day).alias("_p"))
    bucket = F.floor(F.col("_p") / bucket_days)
    # Each row belongs to its bucket; the last (days - 1) days of a bucket are
    # also copied into the next bucket as context rows. One pass, no union.
    near_end = F.col("_p") - bucket * bucket_days >= bucket_days - (days - 1)
    copies = F.when(near_end, F.array(F.struct(bucket.alias("_b"), F.lit(True).alias("_own")),
                                      F.struct((bucket + 1).alias("_b"), F.lit(False).alias("_own")))
                    ).otherwise(F.array(F.struct(bucket.alias("_b"), F.lit(True).alias("_own"))))
    rows = base.select(*keys, day, "_v", "_p", F.inline(copies))
    w = Window.partitionBy(*keys, "_b").orderBy("_p").rangeBetween(-(days - 1), 0)
    out = rows.select(*keys, day, "_own",
                      F.count("_v").over(w).cast("int").alias("days_used"),
                      F.avg("_v").over(w).alias(f"mean_{days}d"))
    return out.where("_own").drop("_own")


def gap_summary(df: DataFrame, keys: Sequence[str], day: str,
                bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Per key: first and last day, days present, days missing and longest run of missing days.

    ``df`` must hold at most one row per (key, day). Gaps inside a bucket come
    from a windowed ``lag`` within the bucket; gaps across bucket edges come
    from the per-bucket first and last days.
    """
    keys = list(keys)
    base = df.select(*keys, _pos(day).alias("_p")).withColumn("_b", F.floor(F.col("_p") / bucket_days))
    w = Window.partitionBy(*keys, "_b").orderBy("_p")
    inner = base.withColumn("_gap", F.col("_p") - F.lag("_p").over(w) - 1)
    per_bucket = inner.groupBy(*keys, "_b").agg(
        F.min("_p").alias("_first"), F.max("_p").alias("_last"),
        F.count("*").alias("_n"), F.coalesce(F.max("_gap"), F.lit(0)).alias("_inner_gap"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.withColumn("_edge_gap", F.col("_first") - F.lag("_last").over(wb) - 1)
    summary = per_bucket.groupBy(*keys).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("days_present"),
        F.greatest(F.max("_inner_gap"), F.coalesce(F.max("_edge_gap"), F.lit(0))).alias("longest_gap"))
    return summary.select(
        *keys,
        F.date_from_unix_date(F.col("_first").cast("int")).alias("first_day"),
        F.date_from_unix_date(F.col("_last").cast("int")).alias("last_day"),
        F.col("days_present").cast("bigint").alias("days_present"),
        (F.col("_last") - F.col("_first") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
        F.col("longest_gap").cast("bigint").alias("longest_gap"))


def calendar_days(spans: DataFrame, keys: Sequence[str], first: str, last: str,
                  day: str = "day") -> DataFrame:
    """One row per key and calendar day from ``first`` to ``last`` inclusive.

    ``spans`` has one row per key; each row expands to its own day count.
    """
    return spans.select(*keys, F.explode(F.sequence(F.col(first), F.col(last))).alias(day))


def interpolate_daily(df: DataFrame, keys: Sequence[str], day: str, value: str,
                      bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Fill every calendar day between each key's first and last row.

    Days with a non-null value keep it (``filled`` false). Other days take the
    straight line between the nearest earlier and nearest later non-null days
    (``filled`` true), or null when one side has none.
    """
    keys = list(keys)
    spans = df.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    grid = calendar_days(spans, keys, "_first", "_last", day)
    present = df.where(F.col(value).isNotNull()).select(*keys, day, F.col(value).cast("double").alias("_v"))
    rows = grid.join(present, keys + [day], "left")
    rows = rows.withColumn("_p", _pos(day)).withColumn("_b", F.floor(F.col("_p") / bucket_days))
    point = F.when(F.col("_v").isNotNull(), F.struct(F.col("_p").alias("p"), F.col("_v").alias("v")))
    rows = rows.withColumn("_pt", point)

    w = Window.partitionBy(*keys, "_b").orderBy("_p")
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("_prev_in", F.last("_pt", ignorenulls=True).over(before)) \
               .withColumn("_next_in", F.first("_pt", ignorenulls=True).over(after))

    buckets = rows.groupBy(*keys, "_b").agg(F.max("_pt").alias("_last_pt"), F.min("_pt").alias("_first_pt"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    buckets = buckets.select(
        *keys, "_b",
        F.last("_last_pt", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_out"),
        F.first("_first_pt", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias("_next_out"))
    rows = rows.join(buckets, keys + ["_b"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_out"))
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_out"))
    line = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_p") - prev["p"]) / (nxt["p"] - prev["p"])
    return rows.select(
        *keys, day,
        F.when(F.col("_v").isNotNull(), F.col("_v")).otherwise(line).alias("value"),
        F.col("_v").isNull().alias("filled"))


def change_from_previous(df: DataFrame, keys: Sequence[str], period: str, measures: Sequence[str],
                         suffix: str = "_growth") -> DataFrame:
    """``x / x(period - 1) - 1`` per key; null when that period is absent, a value is null or the previous is 0.

    Works on aggregated rows (one per key and period).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period)
    out = df.withColumn("_prev_period", F.lag(period).over(w))
    for m in measures:
        prev = F.when(F.col("_prev_period") == F.col(period) - 1, F.lag(m).over(w))
        out = out.withColumn(f"{m}{suffix}", F.try_divide(F.col(m), prev) - 1)
    return out.drop("_prev_period")
