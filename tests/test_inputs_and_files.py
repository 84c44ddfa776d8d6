"""Stored results follow their input files, reports run on a CSV file, and file-based reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import tables_dir
from helpers import normalised

from daybook.plans import catalog, file_reports
from daybook.sources.tables import stored

READING = ("reading_id long, site_id long, day date, consumption double, wind double, solar double, "
           "wind_solar double, revision int, received_at timestamp")


def reading(number: int, site: int, consumption: float) -> tuple:
    return (number, site, dt.date(2012, 1, number), consumption, 1.0, 2.0, 3.0, 1, dt.datetime(2012, 2, 1))


def test_current_readings_follow_added_and_replaced_files(spark, scratch):
    table = f"{scratch}/energy_daily.parquet"

    def deliver(rows: list, mode: str) -> None:
        spark.createDataFrame(rows, READING).coalesce(1).write.mode(mode).parquet(table)

    def current() -> list:
        return sorted((r.site_id, r.consumption) for r in catalog.energy_readings_current(spark, scratch).collect())

    deliver([reading(1, 1, 5.0)], "overwrite")
    assert current() == [(1, 5.0)]
    deliver([reading(2, 2, 6.0)], "append")
    assert current() == current() == [(1, 5.0), (2, 6.0)]
    deliver([reading(3, 3, 7.0)], "overwrite")
    assert current() == [(3, 7.0)]


def test_a_damaged_table_is_not_taken_for_a_missing_one(spark, scratch):
    assert stored(spark, f"{scratch}/nothing") is None
    os.makedirs(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/part-0.parquet", "w") as file:
        file.write("deliberately not a Parquet file, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        stored(spark, f"{scratch}/damaged").collect()


def test_clean_lines_of_an_earlier_run_stay_readable(spark):
    first = catalog.order_lines_clean(spark, tables_dir("sf0.001"))
    again = catalog.order_lines_clean(spark, tables_dir("sf0.001"))
    assert first.count() == again.count() > 0


def test_reports_run_on_one_csv_file(spark, scratch):
    # Made-up file contents for the test.
    with open(f"{scratch}/power.csv", "w") as file:
        file.write("Date,Consumption,Wind,Solar\n2010-01-01,10,2,1\n2010-01-02,20,4,\n2011-07-01,40,8,3\n")
    with open(f"{scratch}/sales.csv", "w") as file:
        file.write("Order Date,Region,Category,Segment,Sales,Profit,Quantity\n"
                   "1/2/2016,West,Tables,Home,1.5,0.5,2\n1/2/2016,West,Tables,Home,1.5,0.5,2\n1/3/2016,East,Lamps,Home,4,-1,1\n")
    means = catalog.energy_yearly_means(spark, f"{scratch}/power.csv", hi=2010, series=["wind"])
    assert [tuple(r) for r in means.collect()] == [(0, 2010, 3.0)]
    assert catalog.energy_value_histogram(spark, f"{scratch}/power.csv", series=["solar"]).count() == 2
    assert tuple(catalog.sales_kpis(spark, f"{scratch}/sales.csv", regions=["West"]).first()) == (3.0, 1.0, 2)


@pytest.mark.parametrize("report", ["yearly_means", "month_profile", "seasonal_means", "site_kpis"])
def test_summaries_follow_years_and_series(spark, report):
    base, query = tables_dir("sf0.001"), getattr(catalog, f"energy_{report}")
    wide, narrow = query(spark, base, 2010, 2011), query(spark, base, 2010, 2011, ["solar"])
    assert not [c for c in narrow.columns if "wind" in c or "consumption" in c]
    assert normalised(narrow.collect()) == normalised(wide.select(narrow.columns).collect())


def test_file_report_follows_years_and_series(spark):
    base = tables_dir("sf0.001")
    rows = catalog.energy_csv_report(spark, base, 2009, 2012, ["wind", "consumption"])
    years = {(r.site_id, r.bucket): r.value for r in rows.where("summary = 'year' AND series = 'wind'").collect()}
    means = catalog.energy_csv_yearly_means(spark, base).where("year BETWEEN 2009 AND 2012").collect()
    assert years == {(r.site_id, str(r.year)): r.wind for r in means}
    assert {r.series for r in rows.select("series").distinct().collect()} <= {"wind", "consumption"}
    assert catalog.energy_csv_report(spark, base, series=[]).count() == 0
    with pytest.raises(ValueError):
        catalog.energy_csv_report(spark, base, 2012, 2009)


def test_files_fill_only_what_deliveries_lack(spark):
    day = dt.date(2012, 1, 1)
    current = spark.createDataFrame([(1, day, 5.0, None, 2.0, None), (2, day, None, None, None, 9.0)],
                                    "site_id long, day date, consumption double, wind double, solar double, wind_solar double")
    files = spark.createDataFrame([(7, 1, 1, day, 1.0, 1.0, 1.0), (8, 1, 1, day, 6.0, 4.0, 3.0), (8, 2, None, day, 1.0, 1.0, 1.0),
                                   (8, 3, 3, day, 1.0, None, 1.0)],
                                  "file_id long, line_no int, site_id long, day date, consumption double, wind double, solar double")
    found = sorted(tuple(r) for r in file_reports.backfill(current, files).collect())
    assert found == [(1, day, 5.0, 4.0, 2.0, 6.0, 1), (2, day, None, None, None, 9.0, 0), (3, day, 1.0, None, 1.0, None, 2)]


def test_country_files_load_again(spark, scratch):
    lines = catalog.country_daily_files(spark, tables_dir("sf0.001"))
    country = lines.first().country_code
    path = f"{scratch}/country.csv"
    with open(path, "w") as file:
        file.writelines(r.line + "\n" for r in lines.where(lines.country_code == country).orderBy("line_no").collect())
    assert catalog.energy_current(spark, path).count() == lines.where(lines.country_code == country).count() - 1
