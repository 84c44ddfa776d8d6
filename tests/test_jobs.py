"""Jobs that write: exactly-once loads, report refreshes and streaming upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import tables_dir
from helpers import normalised
from pyspark.sql import functions as F
from daybook.plans import catalog, energy, sales
from daybook.sources import tables
from daybook.streaming.readings import READING_SCHEMA, readings_tables, start_readings_stream
from daybook.streaming.sales import daily_totals, start_sales_totals_stream


def test_energy_report_from_one_csv_file(spark, scratch):
    path = os.path.join(scratch, "power.csv")
    with open(path, "w") as file:
        file.write("Date,Consumption,Wind,Solar\n2010-01-01,10,NA\t,1\n2010-01-02,30,2,3\n2011-07-01,5,5,5\n")
    kpis = catalog.energy_report_refresh(spark, path, hi=2010).collect()
    assert [(row.site_id, row.avg_consumption, row.max_wind, row.total_days) for row in kpis] == [(0, 20.0, 2.0, 2)]


def test_nightly_load_accounts_for_every_row(spark, tmp_path):
    # Made-up deliveries and files: each outcome occurs, some more than once.
    moment, day = dt.datetime(2011, 1, 1), dt.date(2010, 1, 1)
    reading = (1, 1, day, 5.0, None, 1.0, None, 1, moment)
    readings = [reading, reading, (2, 1, day, 6.0, None, 1.0, None, 2, moment), (3, 2, day, 5.0, 1.0, 1.0, 2.0, 1, moment)]
    files = [(1, "a.csv", "energy", 1, moment, 1), (2, "b.csv", "energy", 1, moment, 1), (3, "c.csv", "energy", None, moment, 1),
             (4, "d.csv", "energy", 2, moment, 1), (5, "e.csv", "sales", None, moment, 1)]
    header = "Date,Consumption,Wind,Solar"
    lines = {1: [header, "2010-01-01,9,9,9", "2010-01-02,1,1,1", "\t ", "2010-01-03,x,1,1"], 2: [header, "2010-01-01,8,8,8"],
             3: [header, "2010-01-01,1,1,1"], 4: [header, "2010-01-01,7,7,7"], 5: ["Order ID", "1"]}
    lines[6] = ["of no file"]
    files.append((7, "g.csv", "energy", 1, moment, 1))
    lines[7] = ["Date,Wind", "2010-01-01,1", ""]
    for name, rows, schema in (
            ("energy_daily", readings, READING_SCHEMA),
            ("landed_files", files, "file_id long, path string, kind string, site_id long, landed_at timestamp, size_bytes long"),
            ("landed_lines", [(k, n + 1, line) for k, text in lines.items() for n, line in enumerate(text)], "file_id long, line_no int, line string")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = {"current": 2, "copy": 1, "superseded": 1, "header": 5, "rejected_file": 2, "blank": 1, "rejected_line": 1, "no_site": 1,
                "passed_over": 1, "filled": 2, "not_needed": 1}
    for _ in range(2):
        assert {row.outcome: row.rows for row in catalog.energy_nightly_load(spark, str(tmp_path)).collect()} == expected


def _reading(rid, site, day, c, w, s, ws, rev, received):
    return (rid, site, day, c, w, s, ws, rev, received)


def _landing(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_readings_stream_equals_batch_and_survives_restart(spark, scratch):
    d1, d2 = dt.date(2012, 12, 31), dt.date(2013, 1, 1)
    t = dt.datetime(2013, 1, 2, 6, 0)
    nan = float("nan")
    # Made-up deliveries: a correction, an older revision arriving late, an exact copy and a NaN.
    batches = [
        [_reading(1, 10, d1, 100.0, 5.0, 1.0, 6.0, 1, t), _reading(2, 10, d2, 90.0, nan, 2.0, None, 1, t)],
        [_reading(3, 10, d1, 120.0, 5.0, 1.0, 6.0, 3, t + dt.timedelta(days=3)),
         _reading(2, 10, d2, 90.0, nan, 2.0, None, 1, t)],
        [_reading(4, 10, d1, 110.0, 5.0, 1.0, 6.0, 2, t + dt.timedelta(days=2)),
         _reading(5, 11, d2, 50.0, None, None, None, 1, t + dt.timedelta(days=400)),
         _reading(6, 12, d1, 70.0, 3.0, None, None, 1, t)],
        [_reading(7, 12, d1, 75.0, None, None, None, 2, t + dt.timedelta(days=1))],
    ]
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "job")
    schema = READING_SCHEMA
    _landing(spark, landing, batches[:2], schema)

    # Made-up site and zone records: site 11 has no zone and is left out of zone totals.
    sites = spark.createDataFrame([(10, 1), (11, None), (12, 1)], "site_id long, zone_id long")
    zones = spark.createDataFrame([(1, "Z1", "QA")], "zone_id long, zone_code string, country_code string")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        # Snapshots every two batches, so reads start from a snapshot part of the time.
        start_readings_stream(stream, root, sites, zones, snapshot_every=2).awaitTermination()
        return readings_tables(spark, root, snapshot_every=2)

    store = run()
    _landing(spark, landing, batches[2:], schema)
    store = run()
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    expected = energy.current_readings(everything)
    assert normalised(store.current_readings().collect()) == normalised(expected.collect())
    assert normalised(store.yearly_means().collect()) == normalised(energy.yearly_means(expected).collect())
    assert normalised(store.zone_daily_totals().collect()) == normalised(
        energy.zone_daily_totals(expected, sites, zones).collect())
    current = {(r.site_id, r.day): r for r in store.current_readings().collect()}
    assert current[(10, d1)].consumption == 120.0 and current[(10, d2)].wind is None
    again = run()
    assert normalised(again.current_readings().collect()) == normalised(expected.collect())


def test_sales_stream_counts_resent_lines_once(spark, scratch):
    schema = "line_id long, order_date date, sales double"
    day = dt.date(2016, 5, 1)
    # Made-up sales lines; line 2 is re-sent in the second file, line 4 has NaN sales.
    batches = [[(1, day, 10.0), (2, day, 5.0)], [(2, day, 5.0), (3, None, 1.0), (4, day, float("nan"))]]
    landing = os.path.join(scratch, "landing")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    root = os.path.join(scratch, "job")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start_sales_totals_stream(stream, root).awaitTermination()
    assert [(r.order_date, r.sales, r.lines) for r in daily_totals(spark, root).collect()] == [(day, 15.0, 3)]


def test_batch_upsert_of_readings(spark, scratch):
    from daybook.plans.upsert import upsert_readings

    base = tables_dir("sf0.001")
    daily = tables.energy_daily(spark, base)
    expected = normalised(energy.current_readings(daily).collect())
    cut = daily.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    early = daily.where(F.unix_micros("received_at") <= cut)
    late = daily.where(F.unix_micros("received_at") > cut)
    # Late deliveries first, then the early ones: older revisions must not win.
    upsert_readings(spark, late, scratch)
    # A run that stopped after writing data but before its manifest stays invisible.
    energy.current_readings(early).withColumn("year", F.year("day")).write.partitionBy("year").parquet(
        os.path.join(scratch, "data", "run=zzzz-stopped"))
    table = upsert_readings(spark, early, scratch)
    assert normalised(table.collect()) == expected
    logged = spark.read.parquet(os.path.join(scratch, "manifest")).count()
    again = upsert_readings(spark, daily, scratch)
    assert normalised(again.collect()) == expected
    # Nothing changed, so no year was rewritten.
    assert spark.read.parquet(os.path.join(scratch, "manifest")).count() == logged
