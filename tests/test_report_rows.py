"""Zone, national, delivery and sales reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import normalised

from daybook.plans import energy, sales

NEW_YEAR, NEXT_DAY, NEXT_YEAR = dt.date(2010, 1, 1), dt.date(2010, 1, 2), dt.date(2011, 1, 1)


@pytest.fixture(scope="module")
def sites(spark):
    # Site 4 has no zone and site 5 one that is not listed.
    return spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None), (5, 99)], "site_id long, zone_id long")


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(10, "N1", "AA"), (20, "S1", "AA")], "zone_id long, zone_code string, country_code string")


@pytest.fixture(scope="module")
def current(spark):
    return spark.createDataFrame([
        (1, NEW_YEAR, 10.0, 1.0, 1.0),
        (1, NEXT_DAY, 20.0, None, 2.0),
        (2, NEW_YEAR, 30.0, 6.0, 0.0),
        (3, NEW_YEAR, 40.0, 2.0, 2.0),
        (3, NEXT_YEAR, None, 3.0, None),
        (4, NEW_YEAR, 100.0, 50.0, 50.0),
        (5, NEXT_YEAR, 8.0, 1.0, 1.0),
    ], "site_id long, day date, consumption double, wind double, solar double")


def rows_of(frame, *columns):
    return normalised(frame.select(*columns).collect())


def test_zone_days_add_their_sites(current, sites, zones):
    found = energy.zone_daily_totals(current, sites, zones)
    assert rows_of(found, "zone_code", "day", "sites_reporting", "consumption", "wind", "solar") == normalised([
        ("N1", NEW_YEAR, 2, 40.0, 7.0, 1.0), ("N1", NEXT_DAY, 1, 20.0, None, 2.0),
        ("S1", NEW_YEAR, 1, 40.0, 2.0, 2.0), ("S1", NEXT_YEAR, 1, None, 3.0, None)])


def test_zone_years_are_means_over_site_days(current, sites, zones):
    found = energy.zone_yearly_means(current, sites, zones)
    assert rows_of(found, "zone_id", "year", "sites", "consumption", "wind", "solar") == normalised([
        (10, 2010, 2, 20.0, 3.5, 1.0), (20, 2010, 1, 40.0, 2.0, 2.0), (20, 2011, 1, None, 3.0, None)])


def test_national_series_and_its_yearly_means(current):
    series = energy.national_daily_series(current)
    assert rows_of(series, "day", "sites_reporting", "consumption", "wind", "solar", "wind_solar") == normalised([
        (NEW_YEAR, 4, 180.0, 59.0, 53.0, 112.0), (NEXT_DAY, 1, 20.0, None, 2.0, None), (NEXT_YEAR, 2, 8.0, 4.0, 1.0, 5.0)])
    means = energy.national_yearly_means(series)
    assert rows_of(means, "year", "days", "consumption", "wind", "solar", "wind_solar") == normalised([
        (2010, 2, 100.0, 59.0, 27.5, 112.0), (2011, 1, 8.0, 4.0, 1.0, 5.0)])


def test_country_share_counts_complete_site_days_only(current, sites, zones):
    found = energy.country_renewable_share(current, sites, zones)
    assert rows_of(found, "country_code", "year", "site_days", "consumption", "renewable_share") == normalised([
        ("AA", 2010, 3, 80.0, 0.15)])


def test_top_sites_break_ties_by_id(current):
    found = energy.site_renewable_top(current, k=3)
    # Sites 1 and 2 both reach a fifth, site 3 a tenth.
    assert rows_of(found, "year", "rank", "site_id", "share", "days") == normalised([
        (2010, 1, 4, 1.0, 1), (2010, 2, 1, 0.2, 1), (2010, 3, 2, 0.2, 1), (2011, 1, 5, 0.25, 1)])


def test_late_deliveries_and_revisions(spark):
    def at(day, hour=0):
        return dt.datetime(2010, 1, day, hour, tzinfo=dt.timezone.utc)

    daily = spark.createDataFrame([
        (1, 1, NEW_YEAR, 5.0, 1, at(8, 23)),   # seven days: still in time
        (2, 1, NEXT_DAY, 6.0, 1, at(10)),      # eight days: late
        (2, 1, NEXT_DAY, 6.0, 1, at(10)),      # the same delivery again
        (3, 1, NEW_YEAR, 7.5, 2, at(20)),      # a correction is no first delivery
    ], "reading_id long, site_id long, day date, consumption double, revision int, received_at timestamp")
    assert rows_of(energy.late_deliveries(daily), "site_id", "year", "readings", "late", "max_delay") == [(1, 2010, 2, 1, 8)]
    assert rows_of(energy.revision_audit(daily), "site_id", "day", "revisions", "first_consumption", "current_consumption",
                   "change") == [(1, NEW_YEAR, 2, 5.0, 7.5, 2.5)]


def test_returns_delays_and_running_totals(spark):
    lines = spark.createDataFrame([
        ("A", "Air", "West", "Toys", NEW_YEAR, dt.date(2010, 1, 4), 10.0, 1),
        ("A", "Air", "West", "Toys", NEW_YEAR, dt.date(2010, 1, 6), 5.0, 2),
        ("B", "Air", "West", "Toys", NEXT_DAY, NEXT_DAY, -4.0, -2),
        ("C", "Sea", "West", "Toys", NEXT_YEAR, None, -1.0, -1),
        ("D", "Sea", None, None, NEXT_YEAR, NEXT_YEAR, 3.0, None),
    ], "order_code string, ship_mode string, region string, category string, order_date date, ship_date date, "
       "sales double, quantity long")
    assert rows_of(sales.ship_delay(lines), "ship_mode", "year", "orders", "mean_delay", "max_delay") == normalised([
        ("Air", 2010, 2, 2.5, 5), ("Sea", 2011, 1, 0.0, 0)])
    assert rows_of(sales.returns_summary(lines), "year", "category", "return_lines", "returned_sales", "returned_units") == \
        normalised([(2010, "Toys", 1, 4.0, 2), (2011, "Toys", 1, 1.0, 1)])
    assert rows_of(sales.running_total(lines), "region", "order_date", "sales", "year_to_date") == normalised([
        ("West", NEW_YEAR, 15.0, 15.0), ("West", NEXT_DAY, -4.0, 11.0), ("West", NEXT_YEAR, -1.0, -1.0)])
