"""Small hand-made tables with hand-worked results, read from CSV files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from daybook.plans import energy, sales
from daybook.sources.csv_files import read_energy_csv, read_sales_csv

# Made-up daily readings for the test: a year without wind, a year without solar,
# a skipped year, a leap day and all four seasons.
ENERGY_CSV = """Date,Consumption,Wind,Solar,Wind+Solar
2009-12-31,1000,,,
2010-01-01,1200,100,,
2010-03-01,1100,50,,
2012-02-29,1500,150,30,180
2012-06-15,1000,40,160,200
2012-09-01,1100,,90,
2012-12-01,1400,200,10,210
2012-12-31,1300,260,20,280
"""

# Made-up sales lines for the test: US dates, a missing region, a missing segment,
# a missing profit and a loss-making segment.
SALES_CSV = """Order Date,Region,Category,Segment,Sales,Profit,Quantity
11/8/2016,South,Furniture,Consumer,200.5,40,2
11/8/2016,South,Technology,Consumer,100,-10,1
6/12/2016,West,Furniture,Corporate,50,-30,5
6/12/2016,West,Technology,Home Office,400,90,3
1/3/2017,,Furniture,Corporate,80,,4
1/3/2017,West,Furniture,,20,5,1
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def current(spark, tmp_path_factory):
    path = _write(str(tmp_path_factory.mktemp("energy")), "daily.csv", ENERGY_CSV)
    return read_energy_csv(spark, path).withColumn("site_id", F.lit(1).cast("bigint")).cache()


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    path = _write(str(tmp_path_factory.mktemp("sales")), "sales.csv", SALES_CSV)
    return read_sales_csv(spark, path).cache()


def by(rows, key):
    return {r[key]: r for r in rows}


def test_site_kpis(current):
    k = energy.site_kpis(current).collect()[0]
    assert (k.avg_consumption, k.avg_wind, k.avg_solar) == (1200.0, 133.3, 62.0)
    assert (k.max_consumption, k.max_wind, k.max_solar) == (1500.0, 260.0, 160.0)
    assert (k.year_start, k.year_end, k.total_days) == (2009, 2012, 8)


def test_yearly_means(current):
    y = by(energy.yearly_means(current).collect(), "year")
    assert sorted(y) == [2009, 2010, 2012]
    assert (y[2009].consumption, y[2009].wind, y[2009].solar, y[2009].wind_solar) == (1000.0, None, None, None)
    assert (y[2010].consumption, y[2010].wind, y[2010].solar) == (1150.0, 75.0, None)
    assert (y[2012].consumption, y[2012].wind, y[2012].solar, y[2012].wind_solar) == (1260.0, 162.5, 62.0, 217.5)


def test_month_profile(current):
    m = by(energy.month_profile(current).collect(), "month")
    assert len(m) == 6
    assert (m[12].month_name, m[12].consumption, m[12].wind, m[12].solar, m[12].wind_solar) == (
        "Dec", 1233.33, 230.0, 15.0, 245.0)


def test_seasonal_means(current):
    s = by(energy.seasonal_means(current).collect(), "season")
    assert (s["Spring"].consumption, s["Spring"].wind, s["Spring"].solar) == (1100.0, 50.0, None)
    assert (s["Summer"].consumption, s["Summer"].wind, s["Summer"].solar) == (1000.0, 40.0, 160.0)
    assert (s["Autumn"].consumption, s["Autumn"].wind, s["Autumn"].solar) == (1100.0, None, 90.0)
    assert (s["Winter"].consumption, s["Winter"].wind, s["Winter"].solar) == (1280.0, 177.5, 20.0)
    assert [r.season for r in sorted(s.values(), key=lambda r: r.season_rank)] == [
        "Spring", "Summer", "Autumn", "Winter"]


def test_heatmap(current):
    cells = {(r.year, r.month): r.consumption for r in energy.heatmap_cells(current).collect()}
    assert len(cells) == 7
    assert cells[(2009, 12)] == 1000.0 and cells[(2012, 12)] == 1350.0
    wide = by(energy.heatmap_wide(current).collect(), "year")
    assert wide[2012].dec == 1350.0 and wide[2012].jan is None and wide[2009].dec == 1000.0
    assert energy.heatmap_wide(current).columns[2:] == [
        "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def test_renewables_stack(current):
    rows = {(r.year, r.series): r for r in energy.renewables_stack(current).collect()}
    assert {y for y, _ in rows} == {2010, 2012}
    assert rows[(2010, "Solar")].top == 0.0 and rows[(2010, "Wind")].top == 75.0
    assert rows[(2012, "Solar")].top == 62.0 and rows[(2012, "Wind")].top == 224.5
    assert rows[(2012, "Wind")].base == 62.0


def test_mix_shares(current):
    m = by(energy.mix_shares(current).collect(), "label")
    assert (m["Wind"].value, m["Solar"].value, m["Other"].value) == (133.33, 62.0, 1004.67)
    assert round(m["Wind"].share, 6) == 0.111108
    assert round(m["Solar"].share, 6) == 0.051667
    assert round(m["Other"].share, 6) == 0.837225
    assert abs(sum(r.share for r in m.values()) - 1.0) < 1e-12


def test_wind_solar_split(current):
    all_years = energy.wind_solar_split(current, 2012, 2012).collect()[0]
    assert (all_years.wind, all_years.solar, all_years.total) == (162.5, 62.0, 224.5)
    early = energy.wind_solar_split(current, 2009, 2010).collect()[0]
    assert (early.wind, early.solar, early.total, early.wind_share) == (75.0, None, None, None)


def test_histogram_on_wind(current):
    rows = energy.value_histogram(current, series=["wind"]).collect()
    assert {r.width for r in rows} == {10.0}
    assert sorted(r.bin_start for r in rows) == [40.0, 50.0, 100.0, 150.0, 200.0, 260.0]
    assert all(r.days == 1 for r in rows)


def test_sales_kpis_and_labels(lines):
    k = sales.kpis(lines).collect()[0]
    assert (k.total_sales, k.total_profit, k.orders) == (850.5, 95.0, 6)
    assert sales.kpi_labels(sales.kpis(lines)).collect()[0].sales_label == "$850"
    west = sales.kpis(sales.filtered_lines(lines, ["West"], ["Furniture"])).collect()[0]
    assert (west.total_sales, west.total_profit, west.orders) == (70.0, -25.0, 2)


def test_sales_trend_and_category(lines):
    trend = {str(r.order_date): r.sales for r in sales.daily_trend(lines).collect()}
    assert trend == {"2016-06-12": 450.0, "2016-11-08": 300.5, "2017-01-03": 100.0}
    cats = {r.category: r.sales for r in sales.by_category(lines).collect()}
    assert cats == {"Furniture": 350.5, "Technology": 500.0}


def test_profit_by_segment(lines):
    seg = {r.segment: (r.profit, r.share) for r in sales.profit_by_segment(lines).collect()}
    assert seg == {"Home Office": (90.0, 0.75), "Consumer": (30.0, 0.25), "Corporate": (-30.0, None)}


def test_sales_correlation(lines):
    r = {(x.a, x.b): x.r for x in sales.correlation(lines).collect()}
    assert round(r[("sales", "profit")], 6) == 0.929949
    assert round(r[("sales", "quantity")], 6) == 0.020025
    assert round(r[("profit", "quantity")], 6) == -0.104405
    assert all(r[(c, c)] == 1.0 for c in ("sales", "profit", "quantity"))
    assert all(r[(a, b)] == r[(b, a)] for a, b in r)
