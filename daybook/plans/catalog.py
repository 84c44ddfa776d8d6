"""Named report queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``<base>/<table>.parquet``) plus optional parameters, and returns a lazy
DataFrame with the report's columns in order. Reports over readings or sales
lines also take one CSV file (``...csv``) instead of the folder. These are the entry points a
scheduler or notebook calls; the plan modules hold the logic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import SEASONS
from daybook.operators.filters import in_year_range
from daybook.operators.order import in_key_order, in_listed_order
from daybook.plans import customers, energy, file_reports, grid, ingest, models, nightly, reports, sales, upsert
from daybook.session import ensure_checkpoint_dir, job_dir
from daybook.sources import csv_files, inputs, landed_csv, tables
from daybook.sources.ledger import LoadLedger

# ---------------------------------------------------------------- energy


def energy_current(spark: SparkSession, base: str) -> DataFrame:
    """Current readings: one row per site and day, latest revision, NaN as null. A CSV file is site 0."""
    if csv_files.is_csv(base):
        return csv_files.read_energy_csv(spark, base).withColumn("site_id", F.lit(0).cast("bigint"))
    return energy.current_readings(tables.energy_daily(spark, base))


def _current_once(spark: SparkSession, base: str, *columns: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """A few columns of current readings, kept in the shared folder for reports that pass over them several times."""
    ensure_checkpoint_dir(spark)
    return in_year_range(energy_current(spark, base), lo, hi).select("site_id", "day", *columns).checkpoint()


# Part of the stored table's folder name: a change to the merge rules starts a fresh table.
CURRENT_TABLE_VERSION = "v3"


def energy_readings_current(spark: SparkSession, base: str) -> DataFrame:
    """Upsert new deliveries into the stored current-readings table and return it.

    One current reading per site and day. Only files that came since the last run are merged; when
    earlier files were replaced, the table is built anew.
    """
    def merge(folder: str, files: list[str]) -> None:
        upsert.upsert_readings(spark, spark.read.parquet(*files), folder)

    root = job_dir(spark, f"current_readings_{CURRENT_TABLE_VERSION}", base)
    table = upsert.current_table(spark, inputs.follow(spark, root, [tables.table_path(base, "energy_daily")], merge))
    return energy_current(spark, base).limit(0) if table is None else table


def energy_readings_as_of(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Current readings as they stood at ``as_of``; by default after all deliveries."""
    return energy.readings_as_of(tables.energy_daily(spark, base), as_of) if as_of else energy_current(spark, base)


def energy_calendar_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Current readings with calendar year, month, month name and season."""
    return energy.calendar_enrich(energy_current(spark, base))


def energy_yearly_means(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                        series: Sequence[str] | None = None) -> DataFrame:
    """Per site and year: mean daily consumption, wind, solar and supplied wind+solar."""
    return in_key_order(energy.yearly_means(in_year_range(energy_current(spark, base), lo, hi), series), ["site_id", "year"])


def energy_month_profile(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                         series: Sequence[str] | None = None) -> DataFrame:
    """Per site and month of year: mean of days across all years."""
    return in_key_order(energy.month_profile(in_year_range(energy_current(spark, base), lo, hi), series), ["site_id", "month"])


def energy_seasonal_means(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                          series: Sequence[str] | None = None) -> DataFrame:
    """Per site and meteorological season: mean consumption, wind and solar, Spring to Winter."""
    means = energy.seasonal_means(in_year_range(energy_current(spark, base), lo, hi), series)
    return in_listed_order(means, "season", SEASONS, ["site_id"])


def energy_season_year(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Per site, year and season (optionally one year): mean consumption, wind and solar."""
    return energy.season_year(energy_current(spark, base), year)


def energy_heatmap_cells(spark: SparkSession, base: str, lo: int | None = None,
                         hi: int | None = None) -> DataFrame:
    """Per site, year and month in a year range: unrounded mean consumption."""
    return energy.heatmap_cells(energy_current(spark, base), lo, hi)


def energy_heatmap_wide(spark: SparkSession, base: str, lo: int | None = None,
                        hi: int | None = None) -> DataFrame:
    """Year-by-month grid of mean consumption per site, columns jan..dec."""
    return in_key_order(energy.heatmap_wide(energy_current(spark, base), lo, hi), ["site_id", "year"])


def energy_renewables_stack(spark: SparkSession, base: str, lo: int | None = None,
                            hi: int | None = None) -> DataFrame:
    """Yearly wind and solar means stacked (solar at the bottom), years without wind left out."""
    return energy.renewables_stack(energy_current(spark, base), lo, hi)


def energy_mix_shares(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Per site: wind, solar and the rest of consumption, with each slice's share."""
    return energy.mix_shares(in_year_range(energy_current(spark, base), lo, hi))


def energy_wind_solar_split(spark: SparkSession, base: str, lo: int | None = None,
                            hi: int | None = None) -> DataFrame:
    """Per site in a year range: mean wind and solar, their total and shares."""
    return energy.wind_solar_split(energy_current(spark, base), lo, hi)


def energy_value_histogram(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                           series: Sequence[str] | None = None) -> DataFrame:
    """Per site and series: days per equal-width bin of daily values."""
    current = _current_once(spark, base, *energy.MEASURES, lo=lo, hi=hi)
    return energy.value_histogram(current, series=series)


def energy_timeseries_long(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                           series: Sequence[str] | None = None) -> DataFrame:
    """Daily values of the chosen series per site, one row per site, day and series."""
    return energy.timeseries_long(energy_current(spark, base), lo, hi, series)


def energy_year_domain(spark: SparkSession, base: str) -> DataFrame:
    """Calendar years present, with reporting sites and readings per year."""
    return in_key_order(energy.year_domain(energy_current(spark, base)), ["year"])


def energy_site_kpis(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                     series: Sequence[str] | None = None) -> DataFrame:
    """Per site: mean and peak consumption, wind and solar, year span and day count."""
    return energy.site_kpis(in_year_range(energy_current(spark, base), lo, hi), series)


def energy_kpi_labels(spark: SparkSession, base: str) -> DataFrame:
    """Card labels of the per-site key figures."""
    return energy.kpi_labels(energy_site_kpis(spark, base))


def energy_site_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Per site: Pearson correlation matrix of consumption, wind and solar."""
    return energy.site_correlation(energy_current(spark, base))


def energy_consumption_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per site: approximate median, 90th and 99th percentile of consumption."""
    return energy.consumption_quantiles(energy_current(spark, base))


def energy_sigma_clip(spark: SparkSession, base: str, k: float = 3.0) -> DataFrame:
    """Per site: mean and spread of consumption after iterative three-sigma clipping."""
    return energy.consumption_sigma_clip(energy_current(spark, base), k)


def energy_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per site: reporting window, days present and missing, longest missing run."""
    return energy.coverage_gaps(energy_current(spark, base))


def energy_late_deliveries(spark: SparkSession, base: str, lag_days: int = 7) -> DataFrame:
    """Per site and year: first deliveries that arrived late, and the worst delay."""
    return energy.late_deliveries(tables.energy_daily(spark, base), lag_days)


def energy_revision_audit(spark: SparkSession, base: str) -> DataFrame:
    """Site days whose reading was corrected: first and current consumption."""
    return energy.revision_audit(tables.energy_daily(spark, base))


def energy_spike_days(spark: SparkSession, base: str, factor: float = 5.0) -> DataFrame:
    """Readings far above the site's median daily consumption."""
    return energy.spike_days(_current_once(spark, base, "consumption"), factor)


def energy_rolling_week(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: mean consumption over the seven calendar days ending that day."""
    return energy.rolling_week(energy_current(spark, base))


def energy_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Every calendar day of each site's window, gaps filled by straight lines."""
    return energy.gap_fill(_current_once(spark, base, "consumption"))


def renewables_growth_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per site and year: wind and solar means and their change from the year before."""
    return energy.growth_rate(energy_current(spark, base))


def energy_site_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Current readings that contradict their site's record, one row per broken rule."""
    return energy.site_consistency(energy_current(spark, base), tables.sites(spark, base))


def energy_readings_validation(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts of the daily load; also writes the dated report and the review table."""
    root = job_dir(spark, "energy_validation", base)
    written = reports.write_readings_validation(spark, tables.energy_daily(spark, base), root)
    return written["report"].select("rule", "rows")


def energy_validation_review(spark: SparkSession, base: str) -> DataFrame:
    """Current readings that break a data-quality rule, one row per reading and rule."""
    return energy.validation_review(energy_current(spark, base))


def national_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """One pooled daily series over all sites, with sites reporting."""
    return energy.national_daily_series(energy_current(spark, base))


def national_yearly_means(spark: SparkSession, base: str) -> DataFrame:
    """Yearly means of the pooled daily series."""
    return energy.national_yearly_means(national_daily_series(spark, base))


def zone_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per grid zone and day: sums of consumption, wind and solar and sites reporting."""
    return energy.zone_daily_totals(energy_current(spark, base), tables.sites(spark, base),
                                    tables.zones(spark, base))


def zone_storage_need(spark: SparkSession, base: str) -> DataFrame:
    """Per grid zone: the store that would let it run on wind and solar alone, and the spell that needs it."""
    current, sites = _current_once(spark, base, *energy.THREE), tables.sites(spark, base)
    totals = energy.zone_daily_totals(current, sites, tables.zones(spark, base))
    return grid.storage_need(totals, energy.spike_days(current).join(sites.select("site_id", "zone_id"), "site_id"))


def energy_report_restatement(spark: SparkSession, base: str, delay_days: int = 31) -> DataFrame:
    """Yearly means as first published against today's, with the readings behind the difference."""
    return energy.report_restatement(tables.energy_daily(spark, base), delay_days)


def zone_yearly_means(spark: SparkSession, base: str) -> DataFrame:
    """Per zone and year: mean site-day consumption, wind and solar, and sites."""
    return energy.zone_yearly_means(energy_current(spark, base), tables.sites(spark, base),
                                    tables.zones(spark, base))


def country_yearly_renewable_share(spark: SparkSession, base: str) -> DataFrame:
    """Per country and year: share of consumption covered by wind and solar."""
    return energy.country_renewable_share(energy_current(spark, base), tables.sites(spark, base),
                                          tables.zones(spark, base))


def site_renewable_top(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per year: the sites with the highest renewable share."""
    return energy.site_renewable_top(energy_current(spark, base), k)


def energy_capacity_factors(spark: SparkSession, base: str) -> DataFrame:
    """Per site, month and source: the share of installed wind or solar capacity that was used."""
    return grid.capacity_factors(energy_current(spark, base), tables.sites(spark, base))


def energy_late_deliveries_local(spark: SparkSession, base: str, lag_days: int = 7) -> DataFrame:
    """Late first deliveries, trial readings included, by the local calendar of each site's zone."""
    columns = ["reading_id", "site_id", "day", "revision", "received_at"]
    deliveries = tables.energy_daily(spark, base).select(columns).unionByName(tables.energy_trial(spark, base).select(columns))
    return grid.late_deliveries_local(deliveries, tables.sites(spark, base), tables.zones(spark, base), lag_days)


def zone_mix_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per grid zone and year: mean daily wind, solar and the rest of consumption, with shares."""
    return grid.zone_mix_shares(zone_daily_totals(spark, base))


def zone_low_renewable_spells(spark: SparkSession, base: str, max_share: float = 0.1) -> DataFrame:
    """Spells of consecutive days on which wind and solar cover little of a zone's consumption."""
    return grid.low_renewable_spells(zone_daily_totals(spark, base), max_share)


def country_daily_files(spark: SparkSession, base: str) -> DataFrame:
    """Write one daily CSV file per country, in the layout the energy file loads expect; returns their lines."""
    days = grid.country_days(energy_current(spark, base), tables.sites(spark, base), tables.zones(spark, base))
    return reports.write_country_files(spark, days, job_dir(spark, "country_files", base))


# ---------------------------------------------------------------- sales

Selection = Sequence[str | None] | None


def sales_clean(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean sales lines: one row per line_id, NaN money values as null. Every line of a CSV file counts."""
    if csv_files.is_csv(base):
        return csv_files.read_sales_csv(spark, base)
    return sales.clean_lines(tables.order_lines(spark, base), columns)


def order_lines_clean(spark: SparkSession, base: str) -> DataFrame:
    """Remove re-sent copies and normalise NaN money values; writes the clean table and reads it back.

    Each run writes a new folder and then switches readers to it, so tables returned earlier stay readable.
    """
    return reports.write_table(spark, sales_clean(spark, base), job_dir(spark, "order_lines_clean", base), "clean_lines")


def sales_filtered_lines(spark: SparkSession, base: str, regions: Selection = None,
                         categories: Selection = None) -> DataFrame:
    """Clean sales lines in the chosen regions and categories."""
    lines = sales.filtered_lines(sales_clean(spark, base, sales.SELECTED_COLUMNS), regions, categories)
    return lines.select(*sales.SELECTED_COLUMNS)


def _selected(spark: SparkSession, base: str, regions: Selection, categories: Selection, *needed: str) -> DataFrame:
    columns = ["line_id", "region", "category", *needed]
    return sales.filtered_lines(sales_clean(spark, base, columns), regions, categories)


def sales_filter_domains(spark: SparkSession, base: str) -> DataFrame:
    """Distinct region and category values for the selection lists."""
    return sales.filter_domains(sales_clean(spark, base))


def sales_kpis(spark: SparkSession, base: str, regions: Selection = None,
               categories: Selection = None) -> DataFrame:
    """Total sales, total profit and line count for a selection."""
    return sales.kpis(_selected(spark, base, regions, categories, "sales", "profit"))


def sales_kpi_labels(spark: SparkSession, base: str, regions: Selection = None,
                     categories: Selection = None) -> DataFrame:
    """Dollar and count labels for the headline sales figures."""
    return sales.kpi_labels(sales_kpis(spark, base, regions, categories))


def sales_daily_trend(spark: SparkSession, base: str, regions: Selection = None,
                      categories: Selection = None) -> DataFrame:
    """Total sales per order date for a selection."""
    return sales.daily_trend(_selected(spark, base, regions, categories, "order_date", "sales"))


def sales_by_category(spark: SparkSession, base: str, regions: Selection = None,
                      categories: Selection = None) -> DataFrame:
    """Total sales per category for a selection."""
    return sales.by_category(_selected(spark, base, regions, categories, "sales"))


def profit_by_segment(spark: SparkSession, base: str, regions: Selection = None,
                      categories: Selection = None) -> DataFrame:
    """Net profit per segment for a selection, with shares of the positive total."""
    return sales.profit_by_segment(_selected(spark, base, regions, categories, "segment", "profit"))


def sales_correlation(spark: SparkSession, base: str, regions: Selection = None,
                      categories: Selection = None) -> DataFrame:
    """Correlation matrix of sales, profit and quantity for a selection."""
    return sales.correlation(_selected(spark, base, regions, categories, "sales", "profit", "quantity"))


def sales_monthly_by_region_pivot(spark: SparkSession, base: str, regions: Selection = None,
                                  categories: Selection = None) -> DataFrame:
    """Year-by-month grid of total sales for a selection."""
    return sales.monthly_pivot(_selected(spark, base, regions, categories, "order_date", "sales"))


def sales_monthly_region(spark: SparkSession, base: str) -> DataFrame:
    """Sales, profit and lines per month and region."""
    return sales.monthly_region(sales_clean(spark, base))


def sales_yearly_segment_category(spark: SparkSession, base: str) -> DataFrame:
    """Yearly sales, profit and quantity per segment and category, with margin."""
    return sales.yearly_segment_category(sales_clean(spark, base))


def sales_customer_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: orders, lines, sales, profit, first and last order."""
    return sales.customer_totals(sales_clean(spark, base))


def sales_top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The products with the highest sales in each category."""
    return sales.top_products(sales_clean(spark, base), k)


def sales_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per order: customer, date, lines, quantity, sales and profit."""
    return sales.order_totals(sales_clean(spark, base))


def sales_loss_share(spark: SparkSession, base: str) -> DataFrame:
    """Per segment and category: loss-making lines, their loss and share."""
    return sales.loss_share(sales_clean(spark, base))


def sales_ship_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per ship mode and year: mean and largest days from order to shipment."""
    return sales.ship_delay(sales_clean(spark, base))


def sales_returns_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per year and category: returned lines, sales and units."""
    return sales.returns_summary(sales_clean(spark, base))


def sales_late_loads(spark: SparkSession, base: str, lag_days: int = 30) -> DataFrame:
    """Per order month: lines loaded long after the order, and their sales."""
    return sales.late_loads(sales_clean(spark, base), lag_days)


def sales_region_spelling(spark: SparkSession, base: str) -> DataFrame:
    """Region spellings that differ only by case, spaces or accents."""
    return sales.region_spelling(sales_clean(spark, base))


def sales_region_folded_totals(spark: SparkSession, base: str) -> DataFrame:
    """Sales, profit and lines per region with spelling variants folded together."""
    return sales.region_folded_totals(sales_clean(spark, base))


def sales_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Per region: daily sales with a year-to-date running total."""
    return sales.running_total(sales_clean(spark, base))


def sales_distinct_customers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct customers per region and year."""
    return sales.distinct_customers(sales_clean(spark, base))


def sales_value_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per category: approximate quartiles and 99th percentile of line sales."""
    return sales.value_quantiles(sales_clean(spark, base))


def sales_customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per year of first order and later year: customers who ordered again and what they spent."""
    return customers.retention(sales_clean(spark, base, ["line_id", "customer_code", "order_date", "sales"]))


def sales_customer_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every customer from 1 to 5 by how recently, how often and for how much they bought."""
    return customers.scores(sales_clean(spark, base, ["line_id", "customer_code", "order_code", "order_date", "sales"]))


def sales_next_products(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Products to suggest to each customer: those that most often share an order with what they have."""
    return customers.next_products(sales_clean(spark, base, ["line_id", "customer_code", "order_code", "product_code", "quantity"]), top)


def sales_product_pairs(spark: SparkSession, base: str, min_orders: int = 1) -> DataFrame:
    """Products bought together: orders holding both and how far that exceeds chance."""
    lines = sales_clean(spark, base, ["line_id", "order_code", "product_code", "quantity"])
    return customers.product_pairs(lines, min_orders)


# ---------------------------------------------------------------- landed CSV files

# Part of the load folder name: a change to the parsing rules gets a fresh
# ledger instead of trusting files loaded under the old rules.
LANDED_LOAD_VERSION = "v3"


def landed_tables(spark: SparkSession, base: str) -> ingest.LandedTables:
    """Run the landed-file load for ``base`` into the shared folder; return the committed tables."""
    def load(folder: str, files: list[str]) -> None:
        ingest.load_landed_files(spark, tables.landed_files(spark, base), tables.landed_lines(spark, base), folder)

    root = job_dir(spark, f"landed_csv_{LANDED_LOAD_VERSION}", base)
    landed = [tables.table_path(base, name) for name in ("landed_files", "landed_lines")]
    return ingest.committed_tables(LoadLedger(spark, inputs.follow(spark, root, landed, load)))


def energy_csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed daily readings loaded from landed energy CSV files (load runs first, once per file)."""
    return landed_tables(spark, base).energy


def sales_csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed sales lines loaded from landed sales CSV extracts (load runs first, once per file)."""
    return landed_tables(spark, base).sales


def energy_csv_yearly_means(spark: SparkSession, base: str) -> DataFrame:
    """Per site and year: means over readings loaded from landed CSV files."""
    return ingest.csv_yearly_means(energy_csv_ingest(spark, base))


def energy_csv_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Loaded CSV consumption against current delivered readings, per site and day."""
    return ingest.csv_reconcile(energy_csv_ingest(spark, base), energy_current(spark, base))


def energy_csv_report(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                      series: Sequence[str] | None = None) -> DataFrame:
    """The full energy report from landed CSV files: every summary for one year range and series list."""
    root = job_dir(spark, "energy_csv_report", base)
    return reports.refresh_file_report(spark, energy_csv_ingest(spark, base), root, lo, hi, series)["summaries"]


def energy_series_backfill(spark: SparkSession, base: str) -> DataFrame:
    """One daily series per site: delivered readings, with landed CSV files filling what they lack."""
    merged = file_reports.backfill(energy_current(spark, base), energy_csv_ingest(spark, base))
    return reports.write_table(spark, merged, job_dir(spark, "energy_series", base), "series")


def energy_nightly_load(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                        series: Sequence[str] | None = None) -> DataFrame:
    """The nightly run: load files and readings, merge them, refresh every energy summary, account for each row.

    Files are loaded once each, with rejected lines and files set aside. The merged series and the summaries are
    switched in together, so a restart finds either the last complete night or the new one.
    """
    loaded, current = landed_tables(spark, base), energy_readings_current(spark, base)
    root = job_dir(spark, "nightly_load", base)
    merged = reports.write_table(spark, file_reports.backfill(current, loaded.energy), root, "series")
    reports.refresh_current_report(spark, merged, root, lo, hi, series)
    accounts = nightly.account(tables.energy_daily(spark, base), current, tables.landed_files(spark, base),
                               tables.landed_lines(spark, base), loaded, merged)
    return reports.write_table(spark, accounts, root, "accounts")


def ingested_sales_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Sales and line count per order date over loaded CSV sales lines."""
    return ingest.ingested_daily_trend(sales_csv_ingest(spark, base))


def sales_csv_kpis(spark: SparkSession, base: str, regions: Selection = None,
                   categories: Selection = None) -> DataFrame:
    """Headline figures over loaded CSV sales rows; also writes the selection's report tables."""
    root = job_dir(spark, "sales_csv_report", base)
    written = reports.refresh_sales_report(spark, sales_csv_ingest(spark, base), root, regions, categories,
                                           report="sales_csv")
    return written["kpis"]


def landed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Data lines of landed files that could not be loaded, with the reason."""
    return landed_tables(spark, base).quarantine


def landed_rejected_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed files whose header lacks a required column, naming the missing columns."""
    return landed_tables(spark, base).rejected_files


def landed_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: header check and data, loaded and bad line counts."""
    files, lines = tables.landed_files(spark, base), tables.landed_lines(spark, base)
    return landed_csv.file_report(files, lines, ingest.parsed_lines(files, lines))


# ---------------------------------------------------------------- report refreshes


def energy_report_refresh(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                          series: Sequence[str] | None = None) -> DataFrame:
    """Refresh every energy summary table for the parameters; return the per-site key figures."""
    root = job_dir(spark, "energy_report", base)
    written = reports.refresh_current_report(spark, energy_current(spark, base), root, lo, hi, series)
    return written["site_kpis"]


def sales_report_refresh(spark: SparkSession, base: str, regions: Selection = None,
                         categories: Selection = None) -> DataFrame:
    """Refresh the sales report tables for a selection; return the headline figures."""
    root = job_dir(spark, "sales_report", base)
    written = reports.refresh_sales_report(spark, sales_clean(spark, base), root, regions, categories)
    return written["kpis"]


# ---------------------------------------------------------------- models


def order_loss_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Probability of a loss for lines ordered in 2016-2017, from a model trained on earlier lines."""
    return models.loss_classifier(sales_clean(spark, base))


def site_profile_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Sites grouped by the shape of their month-of-year consumption profile."""
    return models.site_clusters(_current_once(spark, base, "consumption"), k)


def consumption_forecast(spark: SparkSession, base: str, horizon: int = 28) -> DataFrame:
    """Each site's daily consumption forecast for the next ``horizon`` days."""
    return models.consumption_forecast(_current_once(spark, base, "consumption"), horizon)


def energy_daily_anomaly_model(spark: SparkSession, base: str, threshold: float = 6.0) -> DataFrame:
    """Site days a per-site weekday and season model finds implausible."""
    return models.anomaly_days(energy_current(spark, base), threshold)
