"""Edge cases: rounding ties, missing values, empty selections and lists, pushdown."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions import month_name, round_exact, round_scaled
from daybook.operators.filters import check_series, in_year_range, membership, series_long
from daybook.plans import energy, sales
from daybook.sources.csv_files import MissingColumnsError, read_energy_csv, read_sales_csv


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (0.125,)], "x double")
    rows = df.select(round_scaled("x", 2).alias("a"), round_exact("x", 2).alias("b")).collect()
    assert [r.a for r in rows] == [2.68, 2.66, 0.12]
    assert [r.b for r in rows] == [2.67, 2.67, 0.12]


def test_month_name_of_null_and_out_of_range(spark):
    df = spark.createDataFrame([(1,), (12,), (None,), (13,)], "m int")
    assert [r.n for r in df.select(month_name("m").alias("n")).collect()] == ["Jan", "Dec", None, None]


def test_membership_rules(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "r string")

    def kept(values):
        return sorted((r.r for r in df.where(membership("r", values)).collect()), key=str)

    assert kept(None) == sorted(["a", "b", None], key=str)
    assert kept([]) == []
    assert kept(["a"]) == ["a"]
    assert kept(["a", None]) == sorted(["a", None], key=str)


def test_empty_series_list_gives_empty_result_with_schema(spark):
    df = spark.createDataFrame([(1, 2.0)], "site_id long, consumption double")
    out = series_long(df, ["site_id"], [])
    assert out.columns == ["site_id", "series", "value"] and out.count() == 0
    with pytest.raises(ValueError):
        check_series(["hydro"])


def test_year_range_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "d")
    spark.createDataFrame([(dt.date(2010, 1, 1), 1.0)], "day date, v double").write.parquet(path)
    plan = in_year_range(spark.read.parquet(path), 2009, 2011)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2009-01-01), LessThan(day,2012-01-01)]" in plan
    with pytest.raises(ValueError):
        in_year_range(spark.read.parquet(path), 2012, 2010)


def test_range_edges_include_new_year_and_new_years_eve(spark):
    df = spark.createDataFrame([(dt.date(2009, 12, 31),), (dt.date(2010, 1, 1),), (dt.date(2010, 12, 31),),
                                (dt.date(2011, 1, 1),)], "day date")
    assert [r.day.year for r in in_year_range(df, 2010, 2010).collect()] == [2010, 2010]


def test_sums_of_nothing_are_zero_and_null_keys_are_dropped(spark):
    lines = spark.createDataFrame(
        [(None, "West", "A", "S", None, None, 1), (dt.date(2016, 1, 1), "West", None, None, None, 5.0, 2)],
        "order_date date, region string, category string, segment string, sales double, profit double, "
        "quantity long")
    k = sales.kpis(lines).collect()[0]
    assert (k.total_sales, k.total_profit, k.orders) == (0.0, 5.0, 2)
    assert [r.order_date for r in sales.daily_trend(lines).collect()] == [dt.date(2016, 1, 1)]
    assert sales.daily_trend(lines).collect()[0].sales == 0.0
    empty = sales.kpis(lines.where(F.lit(False))).collect()[0]
    assert (empty.total_sales, empty.total_profit, empty.orders) == (0.0, 0.0, 0)


def test_negative_profit_segment_has_no_share(spark):
    lines = spark.createDataFrame([("A", -5.0), ("B", 0.0)], "segment string, profit double")
    rows = {r.segment: r.share for r in sales.profit_by_segment(lines).collect()}
    assert rows == {"A": None, "B": None}


def test_mix_with_renewables_above_consumption(spark):
    cur = spark.createDataFrame([(1, dt.date(2010, 1, 1), 10.0, 8.0, 5.0)],
                                "site_id long, day date, consumption double, wind double, solar double")
    m = {r.label: (r.value, r.share) for r in energy.mix_shares(cur).collect()}
    assert m["Other"] == (0.0, 0.0)
    assert m["Wind"][1] == pytest.approx(8 / 13)


def test_missing_and_reordered_csv_columns(spark, tmp_path):
    # Made-up files for the test: reordered headers, a quoted thousands separator, NA and NaN.
    p = tmp_path / "e.csv"
    p.write_text('Solar,Date,Wind,Consumption\n1,2010-01-01,NA,"1,000"\n')
    with pytest.raises(Exception):
        read_energy_csv(spark, str(p)).collect()
    p.write_text("Solar,Date,Wind,Consumption\n1,2010-01-01,NA,1000\n2,2010-01-02,3,NaN\n")
    rows = read_energy_csv(spark, str(p)).collect()
    assert [(r.consumption, r.wind, r.solar, r.wind_solar) for r in rows] == [
        (1000.0, None, 1.0, None), (None, 3.0, 2.0, 5.0)]
    q = tmp_path / "s.csv"
    q.write_text("Order Date,Region,Sales\n1/2/2016,West,1\n")
    with pytest.raises(MissingColumnsError) as err:
        read_sales_csv(spark, str(q))
    assert err.value.missing == ["Category", "Profit", "Quantity", "Segment"]


def test_unparseable_date_fails_the_read(spark, tmp_path):
    # Made-up file for the test: a day-first date and a quoted field with doubled quotes.
    p = tmp_path / "s.csv"
    p.write_text('Order Date,Region,Category,Segment,Sales,Profit,Quantity\n31/12/2016,"W, ""x""",C,S,1,1,1\n')
    with pytest.raises(Exception):
        read_sales_csv(spark, str(p)).collect()
    rows = read_sales_csv(spark, str(p), strict=False).collect()
    assert rows[0].order_date is None and rows[0].region == 'W, "x"'
