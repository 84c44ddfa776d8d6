"""The physical plans have the shape large tables need."""

from __future__ import annotations

import re

import pytest
from conftest import tables_dir

from daybook.plans import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(text: str) -> list[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)", text)
    return [s for s in schemas]


@pytest.fixture(scope="module")
def base():
    return tables_dir("sf0.01")


def test_year_range_pushed_to_scan(spark, base):
    text = plan(catalog.energy_heatmap_cells(spark, base, 2010, 2012))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2010-01-01), LessThan(day,2013-01-01)]" in text


def test_unused_measures_are_not_read(spark, base):
    text = plan(catalog.energy_heatmap_cells(spark, base))
    [schema] = read_schema(text)
    assert "consumption" in schema and "wind" not in schema and "solar" not in schema


def test_sales_kpis_read_only_needed_columns(spark, base):
    text = plan(catalog.sales_kpis(spark, base))
    for schema in read_schema(text):
        assert "product_name" not in schema and "customer_name" not in schema


@pytest.mark.parametrize("name", ["energy_yearly_means", "energy_value_histogram", "sales_daily_trend",
                                  "sales_customer_totals", "energy_rolling_week", "energy_gap_fill",
                                  "zone_daily_totals", "sales_correlation"])
def test_no_python_in_hot_paths(spark, base, name):
    text = plan(getattr(catalog, name)(spark, base))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_top_k_limits_before_the_shuffle(spark, base):
    for name in ("sales_top_products", "site_renewable_top"):
        text = plan(getattr(catalog, name)(spark, base))
        assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregates_combine_before_the_shuffle(spark, base):
    text = plan(catalog.sales_customer_totals(spark, base))
    assert text.count("partial_") >= 2


def test_no_cross_joins(spark, base):
    for name in ("energy_readings_validation", "sales_correlation", "energy_site_correlation",
                 "energy_mix_shares", "profit_by_segment"):
        text = plan(getattr(catalog, name)(spark, base))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
