"""Approximate and iterative reports checked against exact brute force in pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from conftest import tables_dir

from daybook.plans import catalog


def _rank_ok(values: np.ndarray, q: float, got: float) -> bool:
    """``got`` is a value whose 1-based rank lies within q·n ± 0.01·n, rounded outward."""
    n = len(values)
    lo = max(1, math.floor(q * n - 0.01 * n))
    hi = min(n, math.ceil(q * n + 0.01 * n))
    ordered = np.sort(values)
    return bool(np.any(ordered[lo - 1:hi] == got))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_consumption_quantiles_within_rank_tolerance(spark, name):
    base = tables_dir(name)
    cur = catalog.energy_current(spark, base).select("site_id", "consumption").toPandas()
    got = catalog.energy_consumption_quantiles_approx(spark, base).toPandas()
    for row in got.itertuples():
        vals = cur.loc[(cur.site_id == row.site_id) & cur.consumption.notna(), "consumption"].to_numpy()
        assert row.n == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, getattr(row, col)), (row.site_id, col)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sales_quantiles_within_rank_tolerance(spark, name):
    base = tables_dir(name)
    clean = catalog.sales_clean(spark, base).select("category", "sales").toPandas()
    got = catalog.sales_value_quantiles_approx(spark, base).toPandas()
    assert set(got.category) == set(clean.category.dropna())
    for row in got.itertuples():
        vals = clean.loc[(clean.category == row.category) & clean.sales.notna(), "sales"].to_numpy()
        assert row.n == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            assert _rank_ok(vals, q, getattr(row, col)), (row.category, col)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_customers_close_and_exact_when_small(spark, name):
    base = tables_dir(name)
    clean = catalog.sales_clean(spark, base).select("region", "order_date", "customer_code").toPandas()
    clean = clean.dropna(subset=["region", "order_date"])
    clean["year"] = pd.to_datetime(clean.order_date).dt.year
    exact = clean.groupby(["region", "year"]).agg(c=("customer_code", "nunique"), n=("customer_code", "size"))
    got = catalog.sales_distinct_customers_approx(spark, base).toPandas().set_index(["region", "year"])
    assert set(got.index) == set(exact.index)
    for key, row in exact.iterrows():
        est = got.loc[key, "customers"]
        assert got.loc[key, "lines"] == row.n
        if row.c < 100:
            assert est == row.c
        else:
            assert abs(est - row.c) <= 0.05 * row.c


def _clip(values: np.ndarray, k: float = 3.0):
    kept = values.copy()
    rounds = 0
    while len(kept):
        mean, sd = kept.mean(), kept.std()
        keep = np.abs(kept - mean) <= k * sd
        if keep.all():
            break
        rounds += 1
        kept = kept[keep]
    return kept, rounds


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sigma_clip_matches_brute_force(spark, name):
    base = tables_dir(name)
    cur = catalog.energy_current(spark, base).select("site_id", "consumption").toPandas()
    got = catalog.energy_sigma_clip(spark, base).toPandas().set_index("site_id")
    for site, group in cur.dropna().groupby("site_id"):
        kept, rounds = _clip(group.consumption.to_numpy())
        row = got.loc[site]
        assert (row.kept, row.clipped, row.rounds) == (len(kept), len(group) - len(kept), rounds)
        assert row["mean"] == pytest.approx(kept.mean(), rel=1e-9)
        assert row["stddev"] == pytest.approx(kept.std(), rel=1e-6, abs=1e-9)
