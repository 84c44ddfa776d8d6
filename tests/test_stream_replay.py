"""A micro-batch that stopped half-way is run again: the stored tables end up as if it had run once."""

from __future__ import annotations

import datetime as dt

from helpers import normalised
from pyspark.sql import functions as F

from daybook.streaming.readings import READING_SCHEMA, _apply_batch, readings_tables

FIRST, SECOND = dt.date(2010, 5, 1), dt.date(2011, 5, 1)


def readings(spark, *rows):
    return spark.createDataFrame([(reading, site, day, value, 1.0, None, None, revision, dt.datetime(2012, 1, revision))
                                  for reading, site, day, value, revision in rows], READING_SCHEMA)


def test_replayed_batches_change_nothing(spark, scratch):
    sites = spark.createDataFrame([(1, 10), (2, 10)], "site_id long, zone_id long")
    zones = spark.createDataFrame([(10, "N1", "AA")], "zone_id long, zone_code string, country_code string")
    store = readings_tables(spark, scratch, snapshot_every=2)
    batches = [
        readings(spark, (1, 1, FIRST, 10.0, 1), (2, 2, FIRST, 20.0, 1), (3, 1, SECOND, 5.0, 1)),
        readings(spark, (4, 1, FIRST, 16.0, 2)),  # corrects the first reading; the snapshot falls due
        readings(spark, (5, 2, SECOND, 7.0, 1)),
    ]
    for number, batch in enumerate(batches):
        # The run stops after the first of its tables, starts again, and is repeated once more after its end.
        store.current.write(batch.withColumn("year", F.year("day")), number)
        for _ in range(2):
            _apply_batch(store, batch, number, sites, zones)
    assert normalised(store.yearly_means().select("site_id", "year", "consumption").collect()) == [
        (1, 2010, 16.0), (1, 2011, 5.0), (2, 2010, 20.0), (2, 2011, 7.0)]
    assert normalised(store.zone_daily_totals().select("day", "sites_reporting", "consumption").collect()) == [
        (FIRST, 2, 36.0), (SECOND, 2, 12.0)]
    assert store.current_readings().count() == 4


def test_totals_hold_for_very_large_and_very_small_values(spark, scratch):
    sites = spark.createDataFrame([(1, 10), (2, 10)], "site_id long, zone_id long")
    zones = spark.createDataFrame([(10, "N1", "AA")], "zone_id long, zone_code string, country_code string")
    store = readings_tables(spark, scratch)
    _apply_batch(store, readings(spark, (1, 1, FIRST, 1e30, 1), (2, 2, FIRST, 3e-12, 1)), 0, sites, zones)
    assert [row.consumption for row in store.zone_daily_totals().collect()] == [1e30]
    # The correction takes the large value back: nothing of it may remain.
    _apply_batch(store, readings(spark, (3, 1, FIRST, 1e-12, 2)), 1, sites, zones)
    assert [row.consumption for row in store.zone_daily_totals().collect()] == [1e-12 + 3e-12]
    assert {row.site_id: row.consumption for row in store.yearly_means().collect()} == {1: 0.0, 2: 0.0}


def test_snapshots_hold_only_the_years_that_changed(spark, scratch):
    log = readings_tables(spark, scratch, snapshot_every=2).current
    batches = [((1, 1, FIRST, 1.0, 1), (2, 1, SECOND, 2.0, 1)), ((3, 2, FIRST, 3.0, 1),),  # a snapshot of both years
               ((4, 1, SECOND, 4.0, 2),), ((5, 2, SECOND, 5.0, 1),),  # a snapshot of the second year
               ((6, 2, FIRST, 6.0, 2),)]
    for number, rows in enumerate(batches):
        log.write(readings(spark, *rows), number)
    log.write(readings(spark, *batches[4]), 4)
    snapshots = spark.read.parquet(log.snapshot_path)
    assert sorted(map(tuple, snapshots.select("batch", "year").distinct().collect())) == [(1, 2010), (1, 2011), (3, 2011)]
    assert {(row.site_id, row.day): row.consumption for row in log.current().collect()} == {
        (1, FIRST): 1.0, (1, SECOND): 4.0, (2, FIRST): 6.0, (2, SECOND): 5.0}
    assert log.current().count() == 4
