"""Which input files a stored result was built from, so that it follows them.

    <root>/inputs/...      one row per file taken in: its generation, path, length and time of change
    <root>/<generation>/   the result itself

New files are added to the newest generation. Once a recorded file is gone or has changed, the result no
longer matches its input and a new generation starts from nothing. Files are recorded after the job has
taken them in, so a job that stopped half-way takes them in again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.ledger import new_run_id
from daybook.sources.tables import stored

FILE_COLUMNS = ["path", "length", "modificationTime"]
INPUTS_SCHEMA = "generation string, path string, length bigint, modificationTime timestamp"


def present_files(spark: SparkSession, *tables: str) -> DataFrame:
    """Path, length and time of change of every file of the tables; their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(tables))
            .select(*FILE_COLUMNS))


def follow(spark: SparkSession, root: str, tables: list[str], take_in: Callable[[str, list[str]], None]) -> str:
    """Bring the result below ``root`` up to date with the files of ``tables``; return its folder.

    ``take_in(folder, paths)`` adds the named new files to the result. It is not called when there are none.
    """
    present = present_files(spark, *tables)
    recorded = stored(spark, f"{root}/inputs", INPUTS_SCHEMA)
    generation, new = new_run_id(), present
    if recorded is not None:
        newest = recorded.agg(F.max("generation")).first()[0]
        known = recorded.where(F.col("generation") == newest).select(*FILE_COLUMNS)
        if known.join(present, FILE_COLUMNS, "left_anti").isEmpty():
            generation, new = newest, present.join(known, FILE_COLUMNS, "left_anti")
    # A list of file names, like the one Spark itself keeps of every table it reads.
    files = new.collect()
    folder = f"{root}/{generation}"
    if files:
        take_in(folder, [file.path for file in files])
        spark.createDataFrame([(generation, *file) for file in files], INPUTS_SCHEMA).write.mode("append").parquet(f"{root}/inputs")
    return folder
