"""Keeping current readings, yearly means and zone-day totals up to date from a stream.

Readings arrive in any order and batching, including corrections and rows
that arrive long after their day. A streaming aggregation keeps the current
version of every (site, day) in the state store (the greatest revision,
delivery time and reading id), checkpointed under the job folder; no
watermark is set, so no row is ever dropped for being late. In update mode
each micro-batch hands over only the keys it touched, with their new current
rows. The batch

1. appends them to the ``current`` change log, which is partitioned by year and
   sorted by day within its files;
2. computes the yearly means of the touched sites and the zone totals of the
   touched days anew from current rows, with the functions that the batch
   reports use. Only the touched years are read, and for zones only row groups
   that hold touched days. Nothing is ever subtracted, so a corrected value
   leaves no residue, however large it was;
3. appends those groups to their change logs under the batch's own partition.

Batch N reads no later batch and every write replaces only batch N's
partitions, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from daybook.plans import energy
from daybook.streaming.changelog import ChangeLog

READING_SCHEMA = StructType([
    StructField("reading_id", LongType()),
    StructField("site_id", LongType()),
    StructField("day", DateType()),
    StructField("consumption", DoubleType()),
    StructField("wind", DoubleType()),
    StructField("solar", DoubleType()),
    StructField("wind_solar", DoubleType()),
    StructField("revision", IntegerType()),
    StructField("received_at", TimestampType()),
])


YEARLY_SCHEMA = StructType([
    StructField("site_id", LongType()), StructField("year", IntegerType()),
    *[StructField(m, DoubleType()) for m in energy.MEASURES],
])
ZONE_SCHEMA = StructType([
    StructField("zone_id", LongType()), StructField("zone_code", StringType()), StructField("day", DateType()),
    StructField("sites_reporting", LongType()), *[StructField(m, DoubleType()) for m in energy.THREE],
])


@dataclass
class ReadingsTables:
    current: ChangeLog
    yearly: ChangeLog
    zone_daily: ChangeLog

    def current_readings(self) -> DataFrame:
        return energy.current_readings(self.current.rows())

    def yearly_means(self) -> DataFrame:
        """Per site and year: means of non-null values, rounded to 2 places."""
        return self.yearly.current()

    def zone_daily_totals(self) -> DataFrame:
        """Per zone and day: sites reporting and sums (null when no value)."""
        return self.zone_daily.current()


SNAPSHOT_EVERY = 20


def readings_tables(spark: SparkSession, root: str, snapshot_every: int = SNAPSHOT_EVERY) -> ReadingsTables:
    root = root.rstrip("/")
    return ReadingsTables(
        current=ChangeLog(spark, f"{root}/current", energy.KEY, READING_SCHEMA, partitions=["year"],
                          sort_by=["day"], derived={"year": F.year("day")}, snapshot_every=snapshot_every),
        yearly=ChangeLog(spark, f"{root}/yearly_means", ["site_id", "year"], YEARLY_SCHEMA,
                         partitions=["year"], snapshot_every=snapshot_every),
        zone_daily=ChangeLog(spark, f"{root}/zone_daily_totals", ["zone_id", "day"], ZONE_SCHEMA,
                             partitions=["year"], derived={"year": F.year("day")}, snapshot_every=snapshot_every),
    )


def _apply_batch(store: ReadingsTables, touched: DataFrame, batch_id: int,
                 sites: DataFrame | None, zones: DataFrame | None) -> None:
    # The batch DataFrame is evaluated once, by this write; everything below
    # reads the written partition back instead of re-running the stateful step.
    store.current.write(touched.withColumn("year", F.year("day")), batch_id)
    new = store.current.batch_rows(batch_id)
    # The days touched by a batch form a calendar-bounded list. As static
    # filters, the years prune partitions and the days are pushed to the
    # Parquet reader, which skips row groups of the day-sorted files.
    days = sorted(r.day for r in new.select("day").distinct().collect())
    if not days:
        return
    years = sorted({d.year for d in days})
    rows = store.current.rows(before=batch_id + 1).where(F.col("year").isin(years))
    touched_years = new.select("site_id", "year").distinct()
    of_years = energy.current_readings(rows.join(touched_years, ["site_id", "year"], "left_semi"))
    store.yearly.write(energy.yearly_means(of_years), batch_id)
    if sites is not None and zones is not None:
        of_days = energy.current_readings(rows.where(F.col("day").isin(days)))
        store.zone_daily.write(energy.zone_daily_totals(of_days, sites, zones), batch_id)


def start_readings_stream(readings: DataFrame, root: str, sites: DataFrame | None = None,
                          zones: DataFrame | None = None, available_now: bool = True,
                          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the upsert stream over a streaming DataFrame of ``energy_daily`` rows.

    ``root`` holds the checkpoint and the change logs. With ``available_now``
    the query processes everything available and stops; otherwise it keeps
    running with the default trigger. Zone-day totals are kept when ``sites``
    and ``zones`` are given.
    """
    store = readings_tables(readings.sparkSession, root, snapshot_every)
    rest = [c for c in READING_SCHEMA.fieldNames() if c not in energy.KEY]
    ordering = F.struct(*[F.col(c) for c in energy.VERSION_ORDER])
    touched = readings.groupBy(*energy.KEY).agg(*[F.max_by(c, ordering).alias(c) for c in rest])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(store, batch, batch_id, sites, zones)

    writer = (touched.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
