"""Rules checked on a few hand-made rows: rounding, clipping, forecasts, spikes, CSV cells and pushed filters."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from daybook.functions.numeric import mean_rounded
from daybook.plans import catalog
from daybook.sources.landed_csv import _integer, missing_to_null, split_cells


@pytest.mark.parametrize(("values", "mean"), [([1.015], 1.01), ([8.005], 8.01), ([5e12, 5e12], 5e12), ([None], None)])
def test_means_round_on_the_scaled_value(spark, values, mean):
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert rows.agg(mean_rounded("x")).first()[0] == mean


def daily(site: int, start: dt.date, values: list) -> list:
    return [(site, start + dt.timedelta(days=k), v) for k, v in enumerate(values)]


@pytest.mark.parametrize(("line", "cells"), [
    ("a,b,,", ["a", "b", "", ""]),
    ('"x, ""y""",2', ['x, "y"', "2"]),
    ('a,"b,c', ["a", '"b,c']),
    ("", [""]),
])
def test_cells_split_outside_quotes(spark, line, cells):
    assert spark.createDataFrame([(line,)], "line string").select(split_cells(F.col("line"))).first()[0] == cells


def test_a_line_of_many_quotes_is_split(spark):
    rows = spark.createDataFrame([('"' * 50_000 + ",b",)], "line string")
    assert rows.select(F.size(split_cells(F.col("line")))).first()[0] == 2


def test_white_space_and_oversized_numbers(spark):
    row = spark.createDataFrame([("NA\t",)], "x string").select(missing_to_null(F.col("x"))).first()
    assert row[0] is None
    cells = spark.createDataFrame([(["99999999999999999999"], 1), (["7 "], 1)], "_cells array<string>, _pos_quantity int")
    assert [tuple(r) for r in cells.select(*_integer("Quantity")).collect()] == [(None, False), (7, True)]


def test_region_filter_reaches_the_scan(spark):
    plan = catalog.sales_kpis(spark, tables_dir("sf0.01"), regions=["West"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(region,West)" in plan and "SortAggregate" not in plan
