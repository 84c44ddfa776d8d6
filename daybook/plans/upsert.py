"""Batch upsert of deliveries into a stored current-readings table.

The table is kept per calendar year of the reading's day:

    <root>/data/run=<run_id>/year=<year>/...   a full copy of one year, written by one run
    <root>/manifest/...                        (year, run_id) rows, appended last

An upsert reads the committed copy of every year its deliveries touch, keeps
the greater version of each (site, day) (revision, then delivery time, then
reading id: a later revision replaces an earlier one, an older revision
arriving late changes nothing), writes new copies of those years only, and
then appends one manifest row per year. Readers take, per year, the newest
run named in the manifest, so a run that stopped before its manifest rows is
invisible and the next run starts again from the committed table: nothing is
lost or doubled. Work per run grows with the years touched, not with the
whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from daybook.operators.latest import latest_per_key
from daybook.plans import energy
from daybook.sources.ledger import new_run_id
from daybook.sources.tables import stored

MANIFEST_SCHEMA = StructType([
    StructField("year", IntegerType()), StructField("run", StringType()), StructField("written_at", TimestampType()),
])


def current_table(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame | None:
    """The committed current readings (optionally only some years); None before the first upsert."""
    root = root.rstrip("/")
    manifest = stored(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    if manifest is None:
        return None
    if years is not None:
        manifest = manifest.where(F.col("year").isin(years))
    # One row per year: a short, calendar-bounded list of (year, run) pairs.
    latest = manifest.groupBy("year").agg(F.max("run").alias("run")).collect()
    if not latest:
        return None
    chosen = F.lit(False)
    for row in latest:
        chosen = chosen | ((F.col("year") == row.year) & (F.col("run") == row.run))
    data = spark.read.parquet(f"{root}/data").where(chosen)
    return data.select(*energy.READING_COLUMNS)


def upsert_readings(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Merge ``deliveries`` (``energy_daily`` rows) into the table under ``root``; return the table."""
    root = root.rstrip("/")
    incoming = energy.current_readings(deliveries)
    years = sorted(r.year for r in incoming.select(F.year("day").alias("year")).distinct().collect())
    if years:
        existing = current_table(spark, root, years)
        rows = incoming if existing is None else incoming.unionByName(existing)
        merged = latest_per_key(rows, energy.KEY, energy.VERSION_ORDER, columns=energy.READING_COLUMNS)
        merged = merged.withColumn("year", F.year("day")).persist()
        try:
            changed = _changed_years(merged, existing)
            if changed:
                run_id = new_run_id()
                (merged.where(F.col("year").isin(changed)).write.mode("overwrite")
                 .partitionBy("year").parquet(f"{root}/data/run={run_id}"))
                stamp = dt.datetime.now(dt.timezone.utc)
                spark.createDataFrame([(y, run_id, stamp) for y in changed], MANIFEST_SCHEMA) \
                    .write.mode("append").parquet(f"{root}/manifest")
        finally:
            merged.unpersist()
    table = current_table(spark, root)
    return table if table is not None else incoming.where(F.lit(False))


def _fingerprints(rows: DataFrame) -> dict[int, tuple]:
    """Per year: row count and an order-independent sum of row hashes (one row per year)."""
    digest = F.xxhash64(*[F.col(c) for c in energy.READING_COLUMNS]).cast("decimal(38,0)")
    out = rows.groupBy(F.year("day").alias("_y")).agg(F.count("*").alias("n"), F.sum(digest).alias("h"))
    return {r._y: (r.n, r.h) for r in out.collect()}


def _changed_years(merged: DataFrame, existing: DataFrame | None) -> list[int]:
    """Years whose merged rows differ from the committed copy, so unchanged years are not rewritten."""
    new = _fingerprints(merged)
    old = _fingerprints(existing) if existing is not None else {}
    return sorted(y for y, fp in new.items() if old.get(y) != fp)
