"""Bucketed windows give the same answers as plain per-series computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from daybook.operators.timeseries import gap_summary, interpolate_daily, rolling_mean


@pytest.fixture(scope="module")
def series(spark):
    rng = np.random.default_rng(5)
    rows = []
    for site in (1, 2, 3):
        start = dt.date(2011, 12, 20) + dt.timedelta(days=int(site * 3))
        for i in range(160):
            if rng.random() < 0.25:
                continue  # absent day
            value = None if rng.random() < 0.2 else float(rng.integers(0, 1000))
            rows.append((site, start + dt.timedelta(days=i), value))
    rows.append((4, dt.date(2012, 1, 1), None))  # a site with a single, empty day
    pdf = pd.DataFrame(rows, columns=["site_id", "day", "v"])
    return pdf, spark.createDataFrame(rows, "site_id long, day date, v double")


@pytest.mark.parametrize("bucket", [7, 10, 128])
def test_rolling_mean_matches_pandas(series, bucket):
    pdf, df = series
    got = rolling_mean(df, ["site_id"], "day", "v", days=7, bucket_days=bucket).toPandas()
    for row in got.itertuples():
        window = pdf[(pdf.site_id == row.site_id) & (pdf.day > row.day - dt.timedelta(days=7))
                     & (pdf.day <= row.day)].v.dropna()
        assert row.days_used == len(window)
        if len(window):
            assert row.mean_7d == pytest.approx(window.mean())
        else:
            assert row.mean_7d is None or np.isnan(row.mean_7d)
    assert len(got) == len(pdf)


@pytest.mark.parametrize("bucket", [3, 10, 128])
def test_gap_summary_matches_pandas(series, bucket):
    pdf, df = series
    got = gap_summary(df, ["site_id"], "day", bucket_days=bucket).toPandas().set_index("site_id")
    for site, group in pdf.groupby("site_id"):
        days = sorted(group.day)
        gaps = [(b - a).days - 1 for a, b in zip(days, days[1:])]
        row = got.loc[site]
        assert (row.first_day, row.last_day, row.days_present) == (days[0], days[-1], len(days))
        assert row.days_missing == (days[-1] - days[0]).days + 1 - len(days)
        assert row.longest_gap == max(gaps + [0])


@pytest.mark.parametrize("bucket", [5, 10, 128])
def test_interpolation_matches_pandas(series, bucket):
    pdf, df = series
    got = interpolate_daily(df, ["site_id"], "day", "v", bucket_days=bucket).toPandas()
    for site, group in pdf.groupby("site_id"):
        full = pd.Series(group.set_index("day").v.astype(float))
        full.index = pd.to_datetime(full.index)
        full = full.reindex(pd.date_range(full.index.min(), full.index.max(), freq="D"))
        known = full.dropna()
        mine = got[got.site_id == site].set_index("day").sort_index()
        assert len(mine) == len(full)
        for day, value in full.items():
            row = mine.loc[day.date()]
            if not np.isnan(value):
                assert (row.value, row.filled) == (value, False)
                continue
            assert row.filled
            before, after = known[:day], known[day:]
            if len(before) == 0 or len(after) == 0:
                assert row.value is None or np.isnan(row.value)
            else:
                (d0, v0), (d1, v1) = (before.index[-1], before.iloc[-1]), (after.index[0], after.iloc[0])
                assert row.value == pytest.approx(v0 + (v1 - v0) * (day - d0).days / (d1 - d0).days)
