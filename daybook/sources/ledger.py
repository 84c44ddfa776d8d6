"""Exactly-once loading of landed inputs into tables under one folder.

Layout under ``root``::

    <output>/run=<run_id>/...   rows written by a run, one folder per output
    ledger/run=<run_id>/...     one row per input the run loaded, written last

A run is committed once its ledger rows exist; readers only see committed
runs, so a run that stopped half-way is invisible and its inputs are loaded
again by the next run. Every write replaces only its own ``run=`` partition
(dynamic partition overwrite), so repeating a run id (a replayed streaming
micro-batch) rewrites the same rows instead of adding copies. All I/O goes
through Spark, so ``root`` may be any shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.sources.tables import stored

LEDGER = "ledger"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class LoadLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        with_run = None if schema is None else StructType(schema.fields + [StructField("run", StringType())])
        return stored(self.spark, self.path(name), with_run)

    def entries(self) -> DataFrame | None:
        """Committed ledger rows (``input_id``, ``kind``, ``rows``, ``run``), or None before the first run."""
        return self._read(LEDGER)

    def pending(self, inputs: DataFrame, id_column: str, run_id: str | None = None) -> DataFrame:
        """``inputs`` not yet loaded by a committed run other than ``run_id``."""
        done = self.entries()
        if done is None:
            return inputs
        if run_id is not None:
            done = done.where(F.col("run") != run_id)
        return inputs.join(done.select(F.col("input_id").alias(id_column)), id_column, "left_anti")

    def write(self, name: str, rows: DataFrame, run_id: str) -> None:
        (rows.withColumn("run", F.lit(run_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(self.path(name)))

    def commit(self, entries: DataFrame, run_id: str) -> None:
        """Record the loaded inputs; this makes the run's outputs visible."""
        self.write(LEDGER, entries.select(
            F.col("input_id").cast("bigint"), F.col("kind").cast("string"), F.col("rows").cast("bigint")), run_id)

    def uncommitted(self, name: str, run_id: str) -> DataFrame | None:
        """Rows ``run_id`` has written to ``name`` so far (before its commit)."""
        rows = self._read(name)
        return None if rows is None else rows.where(F.col("run") == run_id)

    def committed(self, name: str, schema: StructType) -> DataFrame:
        """Rows of ``name`` from committed runs only (empty before the first run)."""
        rows = self._read(name, schema)
        done = self.entries()
        if rows is None or done is None:
            return self.spark.createDataFrame([], schema)
        # A semi join on the partition column lets Spark prune uncommitted run folders.
        runs = done.select("run").distinct()
        return rows.join(runs, "run", "left_semi").select(*schema.fieldNames())
