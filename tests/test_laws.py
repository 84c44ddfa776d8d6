"""Laws the reports must obey whatever the data: order, copies, partitioning, sums, symmetry."""

from __future__ import annotations

import pytest
from conftest import tables_dir
from helpers import normalised
from pyspark.sql import functions as F

from daybook.plans import energy, sales
from daybook.sources import tables


@pytest.fixture(scope="module")
def daily(spark):
    return tables.energy_daily(spark, tables_dir("odd"))


@pytest.fixture(scope="module")
def current(daily):
    return energy.current_readings(daily)


def test_current_readings_ignore_copies_order_and_partitioning(daily, current):
    expected = normalised(current.collect())
    copies = daily.unionByName(daily.sample(fraction=0.3, seed=11))
    shuffled = copies.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert normalised(energy.current_readings(shuffled).collect()) == expected
    first, second = daily.randomSplit([0.5, 0.5], seed=2)
    merged = energy.current_readings(energy.current_readings(first).unionByName(
        energy.current_readings(second)))
    assert normalised(merged.collect()) == expected


def test_histogram_days_add_up(current):
    hist = energy.value_histogram(current).groupBy("site_id", "series").agg(F.sum("days").alias("days"))
    counts = energy.timeseries_long(current).where(F.col("value").isNotNull()).groupBy("site_id", "series") \
        .agg(F.count("*").alias("days"))
    assert normalised(hist.collect()) == normalised(counts.collect())


def test_shares_add_up_to_one(current, spark):
    mix = energy.mix_shares(current).groupBy("site_id").agg(F.sum("share").alias("total"))
    for row in mix.collect():
        assert row.total is None or row.total == pytest.approx(1.0)
    clean = sales.clean_lines(tables.order_lines(spark, tables_dir("odd")))
    shares = [r.share for r in sales.profit_by_segment(clean).collect() if r.share is not None]
    assert sum(shares) == pytest.approx(1.0)


def test_correlation_is_symmetric_with_unit_diagonal(current):
    r = {(x.site_id, x.a, x.b): x.r for x in energy.site_correlation(current).collect()}
    for (site, a, b), value in r.items():
        assert value == r[(site, b, a)]
        assert value is None or -1.0 <= value <= 1.0
        if a == b:
            assert value in (None, 1.0)


def test_stack_top_is_the_sum_below(current):
    rows = energy.renewables_stack(current).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault((r.site_id, r.year), {})[r.series] = r
    for parts in by_year.values():
        solar, wind = parts["Solar"], parts["Wind"]
        assert solar.base == 0.0 and wind.base == solar.top
        assert wind.top == pytest.approx((solar.value or 0.0) + wind.value)


def test_empty_inputs_give_empty_reports(spark, daily):
    nothing = energy.current_readings(daily.where(F.lit(False)))
    for build in (energy.yearly_means, energy.month_profile, energy.seasonal_means, energy.heatmap_wide,
                  energy.renewables_stack, energy.mix_shares, energy.value_histogram, energy.site_kpis,
                  energy.coverage_gaps, energy.rolling_week, energy.gap_fill, energy.national_daily_series):
        assert build(nothing).count() == 0
    lines = sales.clean_lines(tables.order_lines(spark, tables_dir("odd"))).where(F.lit(False))
    k = sales.kpis(lines).collect()
    assert [(r.total_sales, r.total_profit, r.orders) for r in k] == [(0.0, 0.0, 0)]
    assert all(r.r is None for r in sales.correlation(lines).collect())
