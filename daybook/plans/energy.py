"""Energy reports over delivered daily readings.

``energy_daily`` holds deliveries: exact copies, corrections with a higher
revision and late arrivals. Everything here starts from ``current_readings``:
one row per (site, day), the latest revision, with NaN turned into null.
Functions take and return lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.calendar import season_rank, utc_date
from daybook.functions.labels import count_label, thousands, year_span
from daybook.functions.numeric import (
    mean_rounded,
    nan_to_null,
    round_exact,
    round_scaled,
    safe_divide,
)
from daybook.operators.composition import energy_mix, stack_series, two_way_split
from daybook.operators.filters import (
    DEFAULT_SERIES,
    ENERGY_SERIES,
    check_series,
    in_year_range,
    series_long,
)
from daybook.operators.latest import latest_per_key
from daybook.operators.stats import approx_quantiles, correlation_matrix, histogram, sigma_clip
from daybook.operators.summaries import grouped_means, month_grid, with_calendar
from daybook.operators.timeseries import (
    change_from_previous,
    gap_summary,
    interpolate_daily,
    rolling_mean,
)

KEY = ["site_id", "day"]
MEASURES = ["consumption", "wind", "solar", "wind_solar"]
THREE = ["consumption", "wind", "solar"]
VERSION_ORDER = ["revision", "received_at", "reading_id"]
READING_COLUMNS = ["site_id", "day", "reading_id", "revision", "received_at", *MEASURES]


# ---------------------------------------------------------------- current readings

def current_readings(daily: DataFrame) -> DataFrame:
    """One row per (site_id, day): highest revision, then latest received_at, then highest reading_id.

    Exact copies count once; NaN in a measure becomes null. Re-running, adding
    copies or feeding rows in any order gives the same rows, since the pick is
    a maximum over the whole key.
    """
    best = latest_per_key(daily, KEY, VERSION_ORDER, columns=READING_COLUMNS)
    return best.select(*KEY, "reading_id", "revision", "received_at",
                       *[nan_to_null(m).alias(m) for m in MEASURES])


def readings_as_of(daily: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current readings as they stood at ``as_of``: only rows received by then count."""
    return current_readings(daily.where(F.col("received_at") <= F.lit(as_of)))


def report_restatement(daily: DataFrame, delay_days: int = 31) -> DataFrame:
    """Per site, year and measure: the mean published ``delay_days`` after the year's end, and the one of today.

    The published report knew what had been received by then, UTC. ``new_days`` had no value yet, and
    ``changed_days`` had another one or have lost it. Both means are added up from the same rows in one pass, so
    a year in which no day differs has a change of exactly 0.
    """
    published_on = F.unix_date(F.make_date(F.year("day") + 1, F.lit(1), F.lit(1))) + delay_days
    known = daily.where(F.unix_micros("received_at") <= published_on.cast("bigint") * 86_400_000_000)
    before = current_readings(known).select(*KEY, F.struct(*THREE).alias("before"))
    now = current_readings(daily).select(*KEY, F.struct(*THREE).alias("now"))
    days = now.join(before, KEY, "left").select("site_id", F.year("day").alias("year"), F.inline(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"before.{m}").alias("old"), F.col(f"now.{m}").alias("new")) for m in THREE])))
    new, old = F.col("new"), F.col("old")
    return (days.where(new.isNotNull() | old.isNotNull()).groupBy("site_id", "year", "measure").agg(
        mean_rounded("old").alias("published"), mean_rounded("new").alias("current"),
        F.count_if(old.isNull()).alias("new_days"), F.count_if(old.isNotNull() & ~old.eqNullSafe(new)).alias("changed_days"))
        .select("site_id", "year", "measure", "published", "current", (F.col("current") - F.col("published")).alias("change"),
                "new_days", "changed_days"))


def calendar_enrich(current: DataFrame) -> DataFrame:
    """Current readings with year, month, month_name and season of their day."""
    return with_calendar(current).select(
        *KEY, "year", "month", "month_name", "season", *MEASURES)


# ---------------------------------------------------------------- calendar roll-ups

def yearly_means(current: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Per site and calendar year, mean of each measure's non-null values, rounded half to even at 2 places.

    ``wind_solar`` averages the supplied column, not wind + solar.
    """
    rows = current.withColumn("year", F.year("day"))
    return grouped_means(rows, ["site_id", "year"], check_series(series, default=MEASURES))


def month_profile(current: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Per site and month of year (all years pooled): mean of days, rounded half to even at 2 places."""
    rows = with_calendar(current)
    return grouped_means(rows, ["site_id", "month", "month_name"], check_series(series, default=MEASURES))


def seasonal_means(current: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Per site and meteorological season (all years pooled), with ``season_rank`` 1 Spring .. 4 Winter."""
    rows = with_calendar(current)
    chosen = check_series(series)
    means = grouped_means(rows, ["site_id", "season"], chosen)
    return means.select("site_id", "season", season_rank("season").alias("season_rank"), *chosen)


def season_year(current: DataFrame, year: int | None = None) -> DataFrame:
    """Per site, calendar year and season; December stays in its own year's Winter."""
    rows = in_year_range(current, year, year)
    rows = with_calendar(rows)
    means = grouped_means(rows, ["site_id", "year", "season"], THREE)
    return means.select("site_id", "year", "season", season_rank("season").alias("season_rank"), *THREE)


def heatmap_cells(current: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Per site, year and month in ``lo..hi``: the unrounded mean consumption."""
    rows = in_year_range(current, lo, hi).withColumns({"year": F.year("day"), "month": F.month("day")})
    return grouped_means(rows, ["site_id", "year", "month"], ["consumption"], rounded=False)


def heatmap_wide(current: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Year-by-month grid per site: columns ``jan``..``dec`` (all twelve always present)."""
    return month_grid(heatmap_cells(current, lo, hi), ["site_id", "year"], "consumption")


def renewables_stack(current: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Yearly wind and solar means stacked with Solar at the bottom; years without wind are dropped."""
    rows = in_year_range(current, lo, hi).withColumn("year", F.year("day"))
    means = grouped_means(rows, ["site_id", "year"], ["wind", "solar"]).where(F.col("wind").isNotNull())
    long = series_long(means, ["site_id", "year"], ["solar", "wind"])
    long = long.withColumn("series", F.initcap("series"))
    stacked = stack_series(long, ["site_id", "year"], "series", "value", ["Solar", "Wind"])
    return stacked.select("site_id", "year", "series", "value", "base", "top")


def mix_shares(current: DataFrame) -> DataFrame:
    """Per site: Wind, Solar and Other (the rest of consumption) with each slice's share."""
    means = current.groupBy("site_id").agg(*[F.avg(m).alias(m) for m in THREE])
    return energy_mix(means, ["site_id"]).select("site_id", "label", "value", "share")


def wind_solar_split(current: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Per site in ``lo..hi``: mean wind and solar (exactly rounded), their total and shares."""
    rows = in_year_range(current, lo, hi)
    means = rows.groupBy("site_id").agg(F.avg("wind").alias("wind"), F.avg("solar").alias("solar"))
    return two_way_split(means, ["site_id"], "wind", "solar")


def value_histogram(current: DataFrame, lo: int | None = None, hi: int | None = None,
                    series: Sequence[str] | None = None, target_bins: int = 40) -> DataFrame:
    """Per site and series: days per equal-width bin (about ``target_bins`` bins of a round width)."""
    chosen = check_series(series, ENERGY_SERIES, DEFAULT_SERIES)
    rows = in_year_range(current, lo, hi)
    long = series_long(rows, ["site_id"], chosen)
    return histogram(long, ["site_id", "series"], "value", target_bins)


def timeseries_long(current: DataFrame, lo: int | None = None, hi: int | None = None,
                    series: Sequence[str] | None = None) -> DataFrame:
    """Raw daily values of the chosen series in ``lo..hi``; nulls kept, no filling."""
    chosen = check_series(series, ENERGY_SERIES, DEFAULT_SERIES)
    rows = in_year_range(current, lo, hi)
    return series_long(rows, KEY, chosen)


def year_domain(current: DataFrame) -> DataFrame:
    """Calendar years present, with the number of reporting sites and of readings.

    Counted in two steps (per site and year, then per year) instead of a
    distinct count, so no year's rows are gathered in one place.
    """
    per_site = current.groupBy(F.year("day").alias("year"), "site_id").agg(F.count("*").alias("n"))
    return per_site.groupBy("year").agg(F.count("*").alias("sites"), F.sum("n").cast("bigint").alias("days"))


# ---------------------------------------------------------------- key figures

def site_kpis(current: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Per site: mean and peak of each measure (exactly rounded to 1 place), year span and day count."""
    aggs = []
    for m in check_series(series):
        aggs += [round_exact(F.avg(m), 1).alias(f"avg_{m}"), round_exact(F.max(m), 1).alias(f"max_{m}")]
    aggs += [F.min(F.year("day")).alias("year_start"), F.max(F.year("day")).alias("year_end"),
             F.count("*").alias("total_days")]
    return current.groupBy("site_id").agg(*aggs)


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Card labels for ``site_kpis``: one decimal with thousands separators, year span, day count."""
    figures = ["avg_consumption", "max_consumption", "avg_wind", "max_wind", "avg_solar", "max_solar"]
    return kpis.select(
        "site_id",
        *[thousands(f, 1).alias(f"{f}_label") for f in figures],
        year_span("year_start", "year_end").alias("year_span"),
        count_label("total_days").alias("days_label"))


def site_correlation(current: DataFrame) -> DataFrame:
    """Per site, Pearson correlation of consumption, wind and solar (pairwise complete days)."""
    return correlation_matrix(current, THREE, ["site_id"])


def consumption_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: approximate median, 90th and 99th percentile of daily consumption, with exact n."""
    return approx_quantiles(current, ["site_id"], "consumption",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def consumption_sigma_clip(current: DataFrame, k: float = 3.0) -> DataFrame:
    """Per site: mean and spread of consumption after iterative ``k``-sigma clipping."""
    out = sigma_clip(current.select("site_id", "consumption"), ["site_id"], "consumption", k)
    return out.select("site_id", "kept", "clipped", "rounds", "mean", "stddev")


# ---------------------------------------------------------------- quality and history

def coverage_gaps(current: DataFrame) -> DataFrame:
    """Per site: first and last day, days present and missing, and the longest missing run."""
    return gap_summary(current, ["site_id"], "day")


def late_deliveries(daily: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per site and year: first deliveries (revision 1), how many came after ``lag_days``, worst delay.

    Delay is whole days from the reading's day to the UTC date of delivery.
    Exact copies share a reading_id and are counted once.
    """
    first = daily.where(F.col("revision") == 1).dropDuplicates(["reading_id"])
    first = first.select("site_id", F.year("day").alias("year"),
                         F.datediff(utc_date("received_at"), F.col("day")).alias("delay"))
    return first.groupBy("site_id", "year").agg(
        F.count("*").alias("readings"),
        F.count(F.when(F.col("delay") > lag_days, 1)).alias("late"),
        F.max("delay").cast("int").alias("max_delay"))


def revision_audit(daily: DataFrame) -> DataFrame:
    """Site days with more than one distinct revision: first and current consumption and the change."""
    version = F.struct(*[F.col(c) for c in VERSION_ORDER], nan_to_null("consumption").alias("consumption"))
    per_day = daily.groupBy(*KEY).agg(
        F.count_distinct("revision").alias("revisions"),
        F.min(version).alias("_first"), F.max(version).alias("_current"))
    out = per_day.where(F.col("revisions") > 1).select(
        *KEY, "revisions",
        F.col("_first.consumption").alias("first_consumption"),
        F.col("_current.consumption").alias("current_consumption"))
    return out.withColumn("change", F.col("current_consumption") - F.col("first_consumption"))


def spike_days(current: DataFrame, factor: float = 5.0) -> DataFrame:
    """Readings whose consumption exceeds ``factor`` times the site's (positive) median."""
    medians = current.groupBy("site_id").agg(F.median("consumption").alias("site_median"))
    rows = current.select("site_id", "day", "consumption").join(medians, "site_id")
    spikes = rows.where((F.col("site_median") > 0)
                        & (F.col("consumption") > F.lit(float(factor)) * F.col("site_median")))
    return spikes.select("site_id", "day", "consumption", "site_median",
                         (F.col("consumption") / F.col("site_median")).alias("ratio"))


def rolling_week(current: DataFrame) -> DataFrame:
    """Per reading: mean consumption over the seven calendar days ending that day."""
    return rolling_mean(current, ["site_id"], "day", "consumption", days=7)


def gap_fill(current: DataFrame) -> DataFrame:
    """Every calendar day of each site's window with consumption, gaps linearly interpolated."""
    return interpolate_daily(current, ["site_id"], "day", "consumption")


def growth_rate(current: DataFrame) -> DataFrame:
    """Per site and year: unrounded mean wind and solar and their change from the previous calendar year."""
    rows = current.withColumn("year", F.year("day"))
    means = grouped_means(rows, ["site_id", "year"], ["wind", "solar"], rounded=False)
    out = change_from_previous(means, ["site_id"], "year", ["wind", "solar"])
    return out.select("site_id", "year", "wind", "solar", "wind_growth", "solar_growth")


def site_consistency(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Current readings that contradict their site's record, one row per broken rule.

    A reading of an unknown site breaks only ``unknown_site``; the other rules
    need the site's record.
    """
    record = sites.select("site_id", "opened_on", "wind_from", "solar_from", F.lit(True).alias("_known"))
    rows = current.select("site_id", "day", "wind", "solar").join(record, "site_id", "left")
    known = F.col("_known").isNotNull()
    rules = F.array(
        F.when(~known, F.lit("unknown_site")),
        F.when(known & (F.col("day") < F.col("opened_on")), F.lit("before_opening")),
        F.when(known & F.col("wind").isNotNull()
               & (F.col("wind_from").isNull() | (F.col("day") < F.col("wind_from"))), F.lit("wind_before_start")),
        F.when(known & F.col("solar").isNotNull()
               & (F.col("solar_from").isNull() | (F.col("day") < F.col("solar_from"))), F.lit("solar_before_start")),
    )
    return rows.select("site_id", "day", F.explode(F.array_compact(rules)).alias("rule"))


VALIDATION_RULES = [
    "repeated_row", "superseded", "nan_measure", "missing_consumption",
    "negative_measure", "wind_solar_mismatch", "renewables_above_consumption",
]


def current_rule_flags(current: DataFrame) -> dict[str, F.Column]:
    """Data-quality rules checked on each current reading."""
    c, w, s, ws = (F.col(m) for m in MEASURES)
    below_zero = [F.coalesce(m < 0, F.lit(False)) for m in (c, w, s, ws)]
    return {
        "missing_consumption": c.isNull(),
        "negative_measure": below_zero[0] | below_zero[1] | below_zero[2] | below_zero[3],
        "wind_solar_mismatch": F.coalesce(F.abs(ws - (w + s)) > 0.001, F.lit(False)),
        "renewables_above_consumption": F.coalesce((w + s) > c, F.lit(False)),
    }


def readings_validation(daily: DataFrame) -> DataFrame:
    """Count readings breaking each data-quality rule; all seven rules, 0 when none.

    One grouped pass per (site, day) gives the row count, the distinct
    readings, the NaN rows and the current reading of each key (a reading_id
    belongs to one site day); a global sum then adds them up.
    """
    any_nan = F.coalesce(F.isnan("consumption") | F.isnan("wind") | F.isnan("solar")
                         | F.isnan("wind_solar"), F.lit(False))
    version = F.struct(*[F.col(c) for c in VERSION_ORDER], *[nan_to_null(m).alias(m) for m in MEASURES])
    per_key = daily.groupBy(*KEY).agg(
        F.count("*").alias("_rows"), F.count_distinct("reading_id").alias("_distinct"),
        F.count(F.when(any_nan, 1)).alias("_nan"), F.max(version).alias("_cur"))
    current = per_key.select("_rows", "_distinct", "_nan", *[F.col(f"_cur.{m}").alias(m) for m in MEASURES])
    flags = current_rule_flags(current)
    counts = current.agg(
        F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_row"),
        F.sum(F.col("_distinct") - 1).alias("superseded"),
        F.sum("_nan").alias("nan_measure"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()])
    filled = counts.select(*[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in VALIDATION_RULES])
    return filled.unpivot([], VALIDATION_RULES, "rule", "rows")


def validation_review(current: DataFrame) -> DataFrame:
    """Offending current readings with the name of each rule they break."""
    flags = current_rule_flags(current)
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))
    return current.select(*READING_COLUMNS, F.explode(names).alias("rule"))


# ---------------------------------------------------------------- pooled and grouped views

def national_daily_series(current: DataFrame) -> DataFrame:
    """One pooled series: per day, sites reporting and the sums of each measure."""
    daily = current.groupBy("day").agg(
        F.count("*").alias("sites_reporting"),
        *[F.sum(m).alias(m) for m in THREE])
    return daily.withColumn("wind_solar", F.col("wind") + F.col("solar"))


def national_yearly_means(series: DataFrame) -> DataFrame:
    """Yearly mean of the pooled daily series, rounded half to even at 2 places, with the day count."""
    rows = series.withColumn("year", F.year("day"))
    return rows.groupBy("year").agg(F.count("*").alias("days"), *[mean_rounded(m).alias(m) for m in MEASURES])


def site_zones(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Sites with their zone; sites whose zone_id is null or unknown are left out.

    ``zones`` is a fixed reference list (a few dozen rows), so it is broadcast.
    """
    return sites.select("site_id", "zone_id").where(F.col("zone_id").isNotNull()).join(
        F.broadcast(zones.select("zone_id", "zone_code", "country_code")), "zone_id")


def zone_daily_totals(current: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and day: sites reporting and the sums of consumption, wind and solar."""
    rows = current.join(site_zones(sites, zones), "site_id")
    return rows.groupBy("zone_id", "zone_code", "day").agg(
        F.count("*").alias("sites_reporting"), *[F.sum(m).alias(m) for m in THREE])


def zone_yearly_means(current: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and year: reporting sites and mean daily consumption, wind and solar.

    Sums and counts are first taken per site and year, then combined per zone,
    which also yields the distinct site count without a distinct aggregate.
    """
    rows = current.withColumn("year", F.year("day"))
    per_site = rows.groupBy("site_id", "year").agg(
        *[F.sum(m).alias(f"_s_{m}") for m in THREE], *[F.count(m).alias(f"_n_{m}") for m in THREE])
    joined = per_site.join(site_zones(sites, zones), "site_id")
    return joined.groupBy("zone_id", "year").agg(
        F.count("*").alias("sites"),
        *[round_scaled(safe_divide(F.sum(f"_s_{m}"), F.sum(f"_n_{m}"))).alias(m) for m in THREE])


def country_renewable_share(current: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Per country and year, over site days reporting all three measures: sums and renewable share."""
    complete = current.where(F.col("consumption").isNotNull() & F.col("wind").isNotNull()
                             & F.col("solar").isNotNull())
    rows = complete.join(site_zones(sites, zones), "site_id").withColumn("year", F.year("day"))
    out = rows.groupBy("country_code", "year").agg(
        F.count("*").alias("site_days"), *[F.sum(m).alias(m) for m in THREE])
    return out.withColumn("renewable_share",
                          F.try_divide(F.col("wind") + F.col("solar"), F.col("consumption")))


def site_renewable_top(current: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` sites with the largest renewable share (ties by site_id).

    The ranking filter lets Spark keep only the top ``k`` per year inside each
    task before the shuffle (window group limit).
    """
    complete = current.where(F.col("consumption").isNotNull() & F.col("wind").isNotNull()
                             & F.col("solar").isNotNull())
    per_site = complete.groupBy("site_id", F.year("day").alias("year")).agg(
        F.count("*").alias("days"), F.sum("consumption").alias("_c"),
        (F.sum("wind") + F.sum("solar")).alias("_r"))
    shares = per_site.where(F.col("_c") > 0).withColumn("share", F.col("_r") / F.col("_c"))
    w = Window.partitionBy("year").orderBy(F.col("share").desc(), F.col("site_id").asc())
    ranked = shares.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "site_id", "share", "days")
