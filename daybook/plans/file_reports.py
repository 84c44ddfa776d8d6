"""Reports over readings loaded from CSV files, alone or together with delivered readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import month_name, season
from daybook.functions.numeric import round_exact, round_scaled, safe_divide
from daybook.operators.filters import check_series, series_long
from daybook.plans.energy import KEY, THREE


def summaries(rows: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Every summary of the chosen series in one long table: ``site_id, summary, bucket, series, value``.

    ``year``, ``month`` and ``season`` hold means rounded to 2 places, ``year_month`` unrounded means, and
    ``average`` and ``peak`` the mean and the largest value to 1 place. All are added up from monthly sums,
    so the rows themselves are shuffled once.
    """
    monthly = series_long(rows, KEY, check_series(series)).groupBy(
        "site_id", "series", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("value").alias("total"), F.count("value").alias("n"), F.max("value").alias("largest"))
    buckets = {
        "year": F.col("year").cast("string"),
        "month": month_name("month"),
        "season": season("month"),
        "year_month": F.format_string("%04d-%02d", "year", "month"),
        "average": F.lit("all"),
        "peak": F.lit("all"),
    }
    placed = monthly.select("site_id", "series", "total", "n", "largest", F.inline(F.array(*[
        F.struct(F.lit(name).alias("summary"), bucket.alias("bucket")) for name, bucket in buckets.items()])))
    found = placed.groupBy("site_id", "summary", "bucket", "series").agg(
        safe_divide(F.sum("total"), F.sum("n")).alias("mean"), F.max("largest").alias("largest"))
    value = (F.when(F.col("summary") == "year_month", F.col("mean"))
             .when(F.col("summary") == "average", round_exact("mean", 1))
             .when(F.col("summary") == "peak", round_exact("largest", 1))
             .otherwise(round_scaled("mean")))
    return found.select("site_id", "summary", "bucket", "series", value.alias("value"))


def backfill(current: DataFrame, file_rows: DataFrame) -> DataFrame:
    """One series per site: delivered values first, loaded files filling what they lack.

    Of several file rows for a day, the one of the newest file, then the last line, counts. ``filled`` says
    how many of consumption, wind and solar came from the file.
    """
    newest = (file_rows.where(F.col("site_id").isNotNull()).groupBy(*KEY)
              .agg(F.max(F.struct("file_id", "line_no", *THREE)).alias("file")))
    both = current.select(*KEY, *THREE, "wind_solar").join(newest, KEY, "full_outer")
    filled = sum(((F.col(m).isNull() & F.col(f"file.{m}").isNotNull()).cast("int") for m in THREE), F.lit(0))
    merged = both.select(*KEY, *[F.coalesce(F.col(m), F.col(f"file.{m}")).alias(m) for m in THREE],
                         F.col("wind_solar").alias("delivered"), filled.alias("filled"))
    return merged.select(*KEY, *THREE, F.coalesce(F.col("delivered"), F.col("wind") + F.col("solar")).alias("wind_solar"), "filled")
