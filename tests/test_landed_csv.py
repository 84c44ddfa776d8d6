"""Landed CSV loads checked against a plain-Python parser that follows the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from conftest import tables_dir

from daybook.plans import catalog
from daybook.sources import tables

MISSING = {"", "NA", "NaN", "n/a", "null"}
DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")


def cells(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True, skipinitialspace=False))


def missing(v: str) -> bool:
    return v.strip() in MISSING


def number(v: str, pattern=DECIMAL, cast=float):
    if missing(v):
        return None, True
    t = v.strip()
    return (cast(t), True) if pattern.match(t) else (None, False)


def iso_date(v: str):
    t = v.strip()
    if missing(v) or not re.match(r"^\d{4}-\d{2}-\d{2}$", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def us_date(v: str):
    t = v.strip()
    m = re.match(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", t)
    if missing(v) or not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def brute_force(base: str):
    files = pq.read_table(tables.table_path(base, "landed_files")).to_pylist()
    lines = pq.read_table(tables.table_path(base, "landed_lines")).to_pylist()
    by_file: dict[int, dict[int, str]] = {}
    for ln in lines:
        by_file.setdefault(ln["file_id"], {})[ln["line_no"]] = ln["line"]
    energy, sales = [], []
    for f in files:
        text = by_file.get(f["file_id"], {})
        if 1 not in text:
            continue
        header = cells(text[1])
        pos = {h: i for i, h in reversed(list(enumerate(header)))}
        body = [(n, t) for n, t in sorted(text.items()) if n > 1 and t.strip() != ""]
        if f["kind"] == "energy":
            if not {"Date", "Consumption", "Wind", "Solar"} <= set(pos):
                continue
            for n, t in body:
                c = cells(t)
                if len(c) != len(header):
                    continue
                day = iso_date(c[pos["Date"]])
                vals = {k: number(c[pos[h]]) for k, h in (("consumption", "Consumption"), ("wind", "Wind"),
                                                            ("solar", "Solar"))}
                if "Wind+Solar" in pos:
                    vals["wind_solar"] = number(c[pos["Wind+Solar"]])
                if day is None or not all(ok for _, ok in vals.values()):
                    continue
                w, s = vals["wind"][0], vals["solar"][0]
                ws = vals["wind_solar"][0] if "wind_solar" in vals else (w + s if w is not None and s is not None
                                                                         else None)
                energy.append((f["file_id"], n, f["site_id"], day, vals["consumption"][0], w, s, ws))
        elif f["kind"] == "sales":
            required = ["Order Date", "Region", "Category", "Segment", "Sales", "Profit", "Quantity"]
            if not set(required) <= set(pos):
                continue
            for n, t in body:
                c = cells(t)
                if len(c) != len(header):
                    continue

                def text_cell(h):
                    return None if h not in pos or missing(c[pos[h]]) else c[pos[h]]

                day = us_date(c[pos["Order Date"]])
                sv, sok = number(c[pos["Sales"]])
                pv, pok = number(c[pos["Profit"]])
                qv, qok = number(c[pos["Quantity"]], INTEGER, int)
                if day is None or not (sok and pok and qok):
                    continue
                sales.append((f["file_id"], n, text_cell("Order ID"), day, text_cell("Customer ID"),
                              text_cell("Segment"), text_cell("Region"), text_cell("Category"),
                              text_cell("Product Name"), sv, qv, pv))
    return energy, sales


def test_file_report_adds_up(spark):
    base = tables_dir("odd")
    report = catalog.landed_file_report(spark, base).collect()
    energy, sales = brute_force(base)
    loaded = {}
    for r in energy + sales:
        loaded[r[0]] = loaded.get(r[0], 0) + 1
    for r in report:
        assert r.loaded_lines == loaded.get(r.file_id, 0)
        assert r.bad_lines == r.data_lines - r.loaded_lines
        assert r.header_ok == (len(r.missing_columns) == 0)
        assert r.missing_columns == sorted(r.missing_columns)
