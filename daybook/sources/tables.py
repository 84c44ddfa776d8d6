"""Loading the stored tables the jobs read.

Every table is one Parquet dataset named ``<base>/<name>.parquet``. Readers
return lazy DataFrames; filters and column choices made later reach the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# What Spark reports for a folder that is missing or holds no finished file yet.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table a job keeps at ``path``, or None before its first write. Other errors are raised."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def energy_trial(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "energy_trial")


def energy_daily(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "energy_daily")


def sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sites")


def zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "zones")


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")


def landed_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_files")


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_lines")
