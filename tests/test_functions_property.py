"""Scalar expressions agree with plain Python on many generated values, ties included."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.functions import month_name, round_exact, round_scaled, season, season_rank
from daybook.functions.labels import dollars, thousands


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(17)
    xs = [round(rng.uniform(-5000, 5000), 3) for _ in range(1500)]  # many halves on a 0.001 grid
    xs += [k / 1000 + 0.005 for k in range(-200, 200, 7)]
    xs += [1234567.5, -1234.5, 0.125, 2.675, 2.665, 0.0, -0.004]
    return xs, spark.createDataFrame([(x,) for x in xs], "x double")


def test_round_exact_is_python_round(values):
    xs, df = values
    got = [r.v for r in df.select(round_exact("x", 2).alias("v")).collect()]
    assert got == [round(x, 2) + 0.0 for x in xs]


def test_round_scaled_is_rint_of_scaled(values):
    xs, df = values
    got = [r.v for r in df.select(round_scaled("x", 2).alias("v")).collect()]
    assert got == [float(np.rint(x * 100.0) / 100.0) for x in xs]


def test_labels_match_python_format(values):
    xs, df = values
    rows = df.select(thousands("x", 1).alias("t"), dollars("x").alias("d")).collect()
    assert [r.t for r in rows] == [f"{x:,.1f}" for x in xs]
    assert [r.d for r in rows] == [f"${x:,.0f}" for x in xs]


def _width(lo: float, hi: float, bins: int = 40) -> float:
    if hi == lo:
        return 1.0
    d = (hi - lo) / bins
    k = math.floor(math.log10(d))
    for c in (2.0, 5.0, 10.0):
        w = c * 10.0 ** k if k >= 0 else c / 10.0 ** (-k)
        if w > d:
            return w
    return 10.0 ** (k + 1)


def test_calendar_lookups(spark):
    df = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    rows = df.select("m", month_name("m").alias("n"), season("m").alias("s"),
                     season_rank(season("m")).alias("r")).collect()
    names = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    expected_season = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
                       6: "Summer", 7: "Summer", 8: "Summer", 9: "Autumn", 10: "Autumn", 11: "Autumn"}
    rank = {"Spring": 1, "Summer": 2, "Autumn": 3, "Winter": 4}
    for r in rows:
        assert r.n == names[r.m - 1] and r.s == expected_season[r.m] and r.r == rank[r.s]
