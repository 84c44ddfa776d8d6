"""Reference SQL (DuckDB dialect) for the energy reports.

Each constant states what a report returns as a plain SQL query over the
stored tables registered as views under their own names. Tests run them in
DuckDB and compare with the Spark plans. Rounding rules are spelled out the
same way: means are rounded half to even on the value scaled to hundredths, and ``printf('%.Nf', x)::DOUBLE`` rounds the exact
binary value.
"""

from __future__ import annotations


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Delivery times are returned as plain UTC timestamps (no zone attached).
CURRENT_READINGS = f"""
SELECT site_id, day, reading_id, revision, make_timestamp(epoch_us(received_at)) AS received_at,
       {_nan('consumption')}, {_nan('wind')}, {_nan('solar')}, {_nan('wind_solar')}
FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, day
                               ORDER BY revision DESC, received_at DESC, reading_id DESC) AS rn
  FROM energy_daily
) WHERE rn = 1
"""

_CUR = f"WITH cur AS ({CURRENT_READINGS})\n"


def _mean2(x: str) -> str:
    """Mean of ``x``, scaled to hundredths and rounded half to even."""
    return f"round_even(avg({x}) * 100, 0) / 100"


def _exact(x: str, n: int) -> str:
    return f"CAST(printf('%.{n}f', {x}) AS DOUBLE)"


READINGS_AS_OF = f"""
SELECT site_id, day, reading_id, revision, make_timestamp(epoch_us(received_at)) AS received_at,
       {_nan('consumption')}, {_nan('wind')}, {_nan('solar')}, {_nan('wind_solar')}
FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, day
                               ORDER BY revision DESC, received_at DESC, reading_id DESC) AS rn
  FROM energy_daily
) WHERE rn = 1
"""

CALENDAR_ENRICH = _CUR + """
SELECT site_id, day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       strftime(day, '%b') AS month_name,
       CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) IN (3, 4, 5) THEN 'Spring'
            WHEN month(day) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       consumption, wind, solar, wind_solar
FROM cur
"""

YEARLY_MEANS = _CUR + f"""
SELECT site_id, CAST(year(day) AS INTEGER) AS year,
       {_mean2('consumption')} AS consumption, {_mean2('wind')} AS wind,
       {_mean2('solar')} AS solar, {_mean2('wind_solar')} AS wind_solar
FROM cur GROUP BY 1, 2
"""

MONTH_PROFILE = _CUR + f"""
SELECT site_id, CAST(month(day) AS INTEGER) AS month, strftime(min(day), '%b') AS month_name,
       {_mean2('consumption')} AS consumption, {_mean2('wind')} AS wind,
       {_mean2('solar')} AS solar, {_mean2('wind_solar')} AS wind_solar
FROM cur GROUP BY 1, 2
"""

_SEASON = """CASE WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) IN (3, 4, 5) THEN 'Spring'
            WHEN month(day) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END"""
_SEASON_RANK = """CAST(CASE season WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Autumn' THEN 3
            ELSE 4 END AS INTEGER)"""

SEASONAL_MEANS = _CUR + f"""
SELECT site_id, season, {_SEASON_RANK} AS season_rank, consumption, wind, solar FROM (
  SELECT site_id, {_SEASON} AS season,
         {_mean2('consumption')} AS consumption, {_mean2('wind')} AS wind,
         {_mean2('solar')} AS solar
  FROM cur GROUP BY 1, 2)
"""

SEASON_YEAR = _CUR + f"""
SELECT site_id, year, season, {_SEASON_RANK} AS season_rank, consumption, wind, solar FROM (
  SELECT site_id, CAST(year(day) AS INTEGER) AS year, {_SEASON} AS season,
         {_mean2('consumption')} AS consumption, {_mean2('wind')} AS wind,
         {_mean2('solar')} AS solar
  FROM cur GROUP BY 1, 2, 3)
"""

HEATMAP_CELLS = _CUR + """
SELECT site_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       avg(consumption) AS consumption
FROM cur GROUP BY 1, 2, 3
"""

_MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

HEATMAP_WIDE = _CUR + "SELECT site_id, year, " + ", ".join(
    f"max(CASE WHEN month = {i + 1} THEN consumption END) AS {m}" for i, m in enumerate(_MONTH_NAMES)
) + """
FROM (SELECT site_id, CAST(year(day) AS INTEGER) AS year, month(day) AS month, avg(consumption) AS consumption
      FROM cur GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

RENEWABLES_STACK = _CUR + f"""
, y AS (
  SELECT site_id, CAST(year(day) AS INTEGER) AS year,
         {_mean2('wind')} AS wind, {_mean2('solar')} AS solar
  FROM cur GROUP BY 1, 2)
SELECT site_id, year, 'Solar' AS series, solar AS value, 0.0 AS base, coalesce(solar, 0.0) AS top
FROM y WHERE wind IS NOT NULL
UNION ALL
SELECT site_id, year, 'Wind', wind, coalesce(solar, 0.0), coalesce(solar, 0.0) + wind
FROM y WHERE wind IS NOT NULL
"""

MIX_SHARES = _CUR + f"""
, m AS (SELECT site_id, avg(consumption) AS c, avg(wind) AS w, avg(solar) AS s FROM cur GROUP BY 1)
, v AS (
  SELECT site_id, 'Wind' AS label, {_exact('w', 2)} AS value FROM m
  UNION ALL SELECT site_id, 'Solar', {_exact('s', 2)} FROM m
  UNION ALL SELECT site_id, 'Other',
    CASE WHEN c IS NULL OR w IS NULL OR s IS NULL OR {_exact('c - w - s', 2)} <= 0 THEN 0.0
         ELSE {_exact('c - w - s', 2)} END FROM m)
SELECT site_id, label, value,
       CASE WHEN value >= 0 AND sum(CASE WHEN value >= 0 THEN value END) OVER (PARTITION BY site_id) <> 0
            THEN value / sum(CASE WHEN value >= 0 THEN value END) OVER (PARTITION BY site_id) END AS share
FROM v
"""

WIND_SOLAR_SPLIT = _CUR + f"""
, m AS (SELECT site_id, {_exact('avg(wind)', 2)} AS wind, {_exact('avg(solar)', 2)} AS solar FROM cur GROUP BY 1)
SELECT site_id, wind, solar, wind + solar AS total,
       CASE WHEN wind + solar <> 0 AND wind >= 0 AND solar >= 0 THEN wind / (wind + solar) END AS wind_share,
       CASE WHEN wind + solar <> 0 AND wind >= 0 AND solar >= 0 THEN solar / (wind + solar) END AS solar_share
FROM m
"""

VALUE_HISTOGRAM = _CUR + """
, v AS (
  SELECT site_id, 'consumption' AS series, consumption AS value FROM cur WHERE consumption IS NOT NULL
  UNION ALL SELECT site_id, 'wind', wind FROM cur WHERE wind IS NOT NULL
  UNION ALL SELECT site_id, 'solar', solar FROM cur WHERE solar IS NOT NULL)
, b AS (SELECT site_id, series, (max(value) - min(value)) / 40.0 AS d, max(value) = min(value) AS flat
        FROM v GROUP BY 1, 2)
, e AS (SELECT *, floor(log10(d)) AS k FROM b)
, u AS (SELECT *, CASE WHEN k >= 0 THEN pow(10.0, k) ELSE 1.0 / pow(10.0, -k) END AS unit FROM e)
, w AS (
  SELECT site_id, series,
         CASE WHEN flat THEN 1.0
              WHEN d / unit < 2 THEN (CASE WHEN k >= 0 THEN 2.0 * pow(10.0, k) ELSE 2.0 / pow(10.0, -k) END)
              WHEN d / unit < 5 THEN (CASE WHEN k >= 0 THEN 5.0 * pow(10.0, k) ELSE 5.0 / pow(10.0, -k) END)
              ELSE (CASE WHEN k >= 0 THEN 10.0 * pow(10.0, k) ELSE 10.0 / pow(10.0, -k) END) END AS width
  FROM u)
SELECT site_id, series, bin, bin * width AS bin_start, (bin + 1) * width AS bin_end, width,
       count(*) AS days
FROM (SELECT v.site_id, v.series, w.width, CAST(floor(v.value / w.width) AS BIGINT) AS bin
      FROM v JOIN w USING (site_id, series))
GROUP BY site_id, series, bin, width
"""

TIMESERIES_LONG = _CUR + """
SELECT site_id, day, 'consumption' AS series, consumption AS value FROM cur
UNION ALL SELECT site_id, day, 'wind', wind FROM cur
UNION ALL SELECT site_id, day, 'solar', solar FROM cur
"""

YEAR_DOMAIN = _CUR + """
SELECT CAST(year(day) AS INTEGER) AS year, count(DISTINCT site_id) AS sites, count(*) AS days
FROM cur GROUP BY 1
"""

SITE_KPIS = _CUR + f"""
SELECT site_id,
       {_exact('avg(consumption)', 1)} AS avg_consumption, {_exact('max(consumption)', 1)} AS max_consumption,
       {_exact('avg(wind)', 1)} AS avg_wind, {_exact('max(wind)', 1)} AS max_wind,
       {_exact('avg(solar)', 1)} AS avg_solar, {_exact('max(solar)', 1)} AS max_solar,
       CAST(min(year(day)) AS INTEGER) AS year_start, CAST(max(year(day)) AS INTEGER) AS year_end,
       count(*) AS total_days
FROM cur GROUP BY 1
"""

KPI_LABELS = f"""
WITH k AS ({SITE_KPIS})
SELECT site_id,
       format('{{:,.1f}}', avg_consumption) AS avg_consumption_label,
       format('{{:,.1f}}', max_consumption) AS max_consumption_label,
       format('{{:,.1f}}', avg_wind) AS avg_wind_label,
       format('{{:,.1f}}', max_wind) AS max_wind_label,
       format('{{:,.1f}}', avg_solar) AS avg_solar_label,
       format('{{:,.1f}}', max_solar) AS max_solar_label,
       CAST(year_start AS VARCHAR) || '–' || CAST(year_end AS VARCHAR) AS year_span,
       format('{{:,}}', total_days) AS days_label
FROM k
"""

_PAIRS = [("consumption", "wind"), ("consumption", "solar"), ("wind", "solar")]


def _corr_cells(group: str) -> str:
    parts = []
    cols = ["consumption", "wind", "solar"]
    for a in cols:
        parts.append(
            f"SELECT {group} '{a}' AS a, '{a}' AS b, CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 "
            f"THEN 1.0 END AS r FROM cur {'GROUP BY site_id' if group else ''}")
    for a, b in _PAIRS:
        r = (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
             f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")
        for x, y in ((a, b), (b, a)):
            parts.append(f"SELECT {group} '{x}' AS a, '{y}' AS b, {r} AS r FROM cur "
                         f"{'GROUP BY site_id' if group else ''}")
    return "\nUNION ALL\n".join(parts)


SITE_CORRELATION = _CUR + _corr_cells("site_id,")

COVERAGE_GAPS = _CUR + """
SELECT site_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days_present,
       CAST(max(day) - min(day) + 1 - count(*) AS BIGINT) AS days_missing,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM (SELECT site_id, day, day - lag(day) OVER (PARTITION BY site_id ORDER BY day) - 1 AS gap FROM cur)
GROUP BY site_id
"""

LATE_DELIVERIES = """
SELECT site_id, CAST(year(day) AS INTEGER) AS year, count(*) AS readings,
       count(*) FILTER (WHERE delay > 7) AS late, CAST(max(delay) AS INTEGER) AS max_delay
FROM (
  SELECT DISTINCT reading_id, site_id, day,
         CAST(DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) - day AS INTEGER) AS delay
  FROM energy_daily WHERE revision = 1)
GROUP BY 1, 2
"""

REVISION_AUDIT = f"""
WITH d AS (SELECT DISTINCT reading_id, site_id, day, revision, received_at, {_nan('consumption')}
           FROM energy_daily),
r AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, day ORDER BY revision, received_at, reading_id) AS lo,
            row_number() OVER (PARTITION BY site_id, day
                               ORDER BY revision DESC, received_at DESC, reading_id DESC) AS hi,
            count(DISTINCT revision) OVER (PARTITION BY site_id, day) AS revisions
  FROM d)
SELECT f.site_id, f.day, f.revisions, f.consumption AS first_consumption,
       c.consumption AS current_consumption, c.consumption - f.consumption AS change
FROM r f JOIN r c ON f.site_id = c.site_id AND f.day = c.day AND c.hi = 1
WHERE f.lo = 1 AND f.revisions > 1
"""

SPIKE_DAYS = _CUR + """
, m AS (SELECT site_id, median(consumption) AS site_median FROM cur GROUP BY 1)
SELECT cur.site_id, day, consumption, site_median, consumption / site_median AS ratio
FROM cur JOIN m USING (site_id)
WHERE site_median > 0 AND consumption > 5.0 * site_median
"""

ROLLING_WEEK = _CUR + """
SELECT site_id, day, CAST(count(consumption) OVER w AS INTEGER) AS days_used, avg(consumption) OVER w AS mean_7d
FROM cur
WINDOW w AS (PARTITION BY site_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

GAP_FILL = _CUR + """
, span AS (SELECT site_id, min(day) AS lo, max(day) AS hi FROM cur GROUP BY 1)
, grid AS (SELECT site_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
, g AS (
  SELECT grid.site_id, grid.day, c.consumption AS v,
         CAST(grid.day - DATE '1970-01-01' AS BIGINT) AS p
  FROM grid LEFT JOIN cur c ON c.site_id = grid.site_id AND c.day = grid.day AND c.consumption IS NOT NULL)
, n AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN p END IGNORE NULLS) OVER
      (PARTITION BY site_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    last_value(v IGNORE NULLS) OVER
      (PARTITION BY site_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN p END IGNORE NULLS) OVER
      (PARTITION BY site_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
    first_value(v IGNORE NULLS) OVER
      (PARTITION BY site_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM g)
SELECT site_id, day,
       CASE WHEN v IS NOT NULL THEN v ELSE pv + (nv - pv) * (p - pp) / (np - pp) END AS value,
       v IS NULL AS filled
FROM n
"""

GROWTH_RATE = _CUR + """
, y AS (SELECT site_id, CAST(year(day) AS INTEGER) AS year, avg(wind) AS wind, avg(solar) AS solar
        FROM cur GROUP BY 1, 2)
SELECT y.site_id, y.year, y.wind, y.solar,
       CASE WHEN p.wind <> 0 THEN y.wind / p.wind - 1 END AS wind_growth,
       CASE WHEN p.solar <> 0 THEN y.solar / p.solar - 1 END AS solar_growth
FROM y LEFT JOIN y p ON p.site_id = y.site_id AND p.year = y.year - 1
"""

SITE_CONSISTENCY = _CUR + """
, j AS (SELECT cur.site_id, cur.day, cur.wind, cur.solar, s.site_id IS NOT NULL AS known,
               s.opened_on, s.wind_from, s.solar_from
        FROM cur LEFT JOIN sites s USING (site_id))
SELECT site_id, day, 'unknown_site' AS rule FROM j WHERE NOT known
UNION ALL SELECT site_id, day, 'before_opening' FROM j WHERE known AND day < opened_on
UNION ALL SELECT site_id, day, 'wind_before_start' FROM j
  WHERE known AND wind IS NOT NULL AND (wind_from IS NULL OR day < wind_from)
UNION ALL SELECT site_id, day, 'solar_before_start' FROM j
  WHERE known AND solar IS NOT NULL AND (solar_from IS NULL OR day < solar_from)
"""

READINGS_VALIDATION = _CUR + """
, raw AS (SELECT count(*) AS n, count(DISTINCT reading_id) AS d,
                 count(*) FILTER (WHERE isnan(consumption) OR isnan(wind) OR isnan(solar)
                                  OR isnan(wind_solar)) AS nan_rows
          FROM energy_daily)
, c AS (SELECT count(*) AS n,
               count(*) FILTER (WHERE consumption IS NULL) AS missing,
               count(*) FILTER (WHERE consumption < 0 OR wind < 0 OR solar < 0 OR wind_solar < 0) AS negative,
               count(*) FILTER (WHERE abs(wind_solar - (wind + solar)) > 0.001) AS mismatch,
               count(*) FILTER (WHERE wind + solar > consumption) AS above
        FROM cur)
SELECT 'repeated_row' AS rule, CAST(raw.n - raw.d AS BIGINT) AS rows FROM raw
UNION ALL SELECT 'superseded', CAST(raw.d - c.n AS BIGINT) FROM raw, c
UNION ALL SELECT 'nan_measure', CAST(nan_rows AS BIGINT) FROM raw
UNION ALL SELECT 'missing_consumption', CAST(missing AS BIGINT) FROM c
UNION ALL SELECT 'negative_measure', CAST(negative AS BIGINT) FROM c
UNION ALL SELECT 'wind_solar_mismatch', CAST(mismatch AS BIGINT) FROM c
UNION ALL SELECT 'renewables_above_consumption', CAST(above AS BIGINT) FROM c
"""

_REVIEW_COLUMNS = "site_id, day, reading_id, revision, received_at, consumption, wind, solar, wind_solar"

VALIDATION_REVIEW = _CUR + f"""
SELECT {_REVIEW_COLUMNS}, 'missing_consumption' AS rule FROM cur WHERE consumption IS NULL
UNION ALL SELECT {_REVIEW_COLUMNS}, 'negative_measure' FROM cur
  WHERE consumption < 0 OR wind < 0 OR solar < 0 OR wind_solar < 0
UNION ALL SELECT {_REVIEW_COLUMNS}, 'wind_solar_mismatch' FROM cur WHERE abs(wind_solar - (wind + solar)) > 0.001
UNION ALL SELECT {_REVIEW_COLUMNS}, 'renewables_above_consumption' FROM cur WHERE wind + solar > consumption
"""

NATIONAL_DAILY_SERIES = _CUR + """
SELECT day, count(DISTINCT site_id) AS sites_reporting, sum(consumption) AS consumption,
       sum(wind) AS wind, sum(solar) AS solar, sum(wind) + sum(solar) AS wind_solar
FROM cur GROUP BY 1
"""

NATIONAL_YEARLY_MEANS = f"""
WITH s AS ({NATIONAL_DAILY_SERIES})
SELECT CAST(year(day) AS INTEGER) AS year, count(*) AS days,
       {_mean2('consumption')} AS consumption, {_mean2('wind')} AS wind,
       {_mean2('solar')} AS solar, {_mean2('wind_solar')} AS wind_solar
FROM s GROUP BY 1
"""

_ZONED = _CUR + """
, zc AS (SELECT cur.*, z.zone_id, z.zone_code, z.country_code
         FROM cur JOIN sites s ON s.site_id = cur.site_id JOIN zones z ON z.zone_id = s.zone_id)
"""

ZONE_DAILY_TOTALS = _ZONED + """
SELECT zone_id, zone_code, day, count(DISTINCT site_id) AS sites_reporting,
       sum(consumption) AS consumption, sum(wind) AS wind, sum(solar) AS solar
FROM zc GROUP BY 1, 2, 3
"""

ZONE_YEARLY_MEANS = _ZONED + f"""
SELECT zone_id, CAST(year(day) AS INTEGER) AS year, count(DISTINCT site_id) AS sites,
       {_mean2('consumption')} AS consumption, {_mean2('wind')} AS wind,
       {_mean2('solar')} AS solar
FROM zc GROUP BY 1, 2
"""

COUNTRY_RENEWABLE_SHARE = _ZONED + """
SELECT country_code, CAST(year(day) AS INTEGER) AS year, count(*) AS site_days,
       sum(consumption) AS consumption, sum(wind) AS wind, sum(solar) AS solar,
       CASE WHEN sum(consumption) <> 0 THEN (sum(wind) + sum(solar)) / sum(consumption) END AS renewable_share
FROM zc WHERE consumption IS NOT NULL AND wind IS NOT NULL AND solar IS NOT NULL
GROUP BY 1, 2
"""

SITE_RENEWABLE_TOP = _CUR + """
, s AS (SELECT site_id, CAST(year(day) AS INTEGER) AS year, count(*) AS days,
               (sum(wind) + sum(solar)) / sum(consumption) AS share
        FROM cur WHERE consumption IS NOT NULL AND wind IS NOT NULL AND solar IS NOT NULL
        GROUP BY 1, 2 HAVING sum(consumption) > 0)
SELECT year, CAST(rank AS INTEGER) AS rank, site_id, share, days FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY share DESC, site_id) AS rank FROM s)
WHERE rank <= 10
"""

QUERIES = {
    "energy_report_refresh": SITE_KPIS,
    "energy_readings_current": CURRENT_READINGS,
    "energy_readings_as_of": READINGS_AS_OF,
    "energy_calendar_enrich": CALENDAR_ENRICH,
    "energy_yearly_means": YEARLY_MEANS,
    "energy_month_profile": MONTH_PROFILE,
    "energy_seasonal_means": SEASONAL_MEANS,
    "energy_season_year": SEASON_YEAR,
    "energy_heatmap_cells": HEATMAP_CELLS,
    "energy_heatmap_wide": HEATMAP_WIDE,
    "energy_renewables_stack": RENEWABLES_STACK,
    "energy_mix_shares": MIX_SHARES,
    "energy_wind_solar_split": WIND_SOLAR_SPLIT,
    "energy_value_histogram": VALUE_HISTOGRAM,
    "energy_timeseries_long": TIMESERIES_LONG,
    "energy_year_domain": YEAR_DOMAIN,
    "energy_site_kpis": SITE_KPIS,
    "energy_kpi_labels": KPI_LABELS,
    "energy_site_correlation": SITE_CORRELATION,
    "energy_coverage_gaps": COVERAGE_GAPS,
    "energy_late_deliveries": LATE_DELIVERIES,
    "energy_revision_audit": REVISION_AUDIT,
    "energy_spike_days": SPIKE_DAYS,
    "energy_rolling_week": ROLLING_WEEK,
    "energy_gap_fill": GAP_FILL,
    "renewables_growth_rate": GROWTH_RATE,
    "energy_site_consistency": SITE_CONSISTENCY,
    "energy_readings_validation": READINGS_VALIDATION,
    "energy_validation_review": VALIDATION_REVIEW,
    "national_daily_series": NATIONAL_DAILY_SERIES,
    "national_yearly_means": NATIONAL_YEARLY_MEANS,
    "zone_daily_totals": ZONE_DAILY_TOTALS,
    "zone_yearly_means": ZONE_YEARLY_MEANS,
    "country_yearly_renewable_share": COUNTRY_RENEWABLE_SHARE,
    "site_renewable_top": SITE_RENEWABLE_TOP,
}
