"""What became of every row that a nightly load received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.plans.energy import KEY
from daybook.plans.ingest import LandedTables
from daybook.sources.landed_csv import trimmed

OUTCOMES = {
    "readings": ["current", "copy", "superseded"],
    "files": ["header", "rejected_file", "blank", "rejected_line", "no_site", "passed_over", "filled", "not_needed"],
}


def reading_outcomes(daily: DataFrame, current: DataFrame) -> DataFrame:
    """(outcome, rows) of delivered readings: the current one of each site and day, exact copies, and the rest."""
    received, different = daily.groupBy(*daily.columns).agg(F.count("*").alias("n")).agg(F.sum("n"), F.count("*")).first()
    kept = current.count()
    rows = [("current", kept), ("copy", (received or 0) - different), ("superseded", different - kept)]
    return daily.sparkSession.createDataFrame(rows, "outcome string, rows long")


def line_outcomes(files: DataFrame, lines: DataFrame, loaded: LandedTables, merged: DataFrame) -> DataFrame:
    """(outcome, rows) of the lines of energy files: the first outcome that fits each line.

    ``merged`` is the series of delivered readings backfilled from the files, with ``filled`` values for each day.
    """
    energy_files = files.where(F.col("kind") == "energy").select("file_id").distinct()
    rejected = loaded.rejected_files.select("file_id", F.lit(True).alias("rejected")).distinct()
    newest = (loaded.energy.where(F.col("site_id").isNotNull()).groupBy(*KEY).agg(F.max(F.struct("file_id", "line_no")).alias("line"))
              .join(merged.select(*KEY, "filled"), KEY).select("line.*", (F.col("filled") > 0).alias("supplied")))
    typed = loaded.energy.select("file_id", "line_no", F.lit(True).alias("typed"), F.col("site_id").isNull().alias("no_site"))
    told = (lines.select("file_id", "line_no", (trimmed(F.col("line")) == "").alias("blank")).join(energy_files, "file_id")
            .join(rejected, "file_id", "left").join(typed, ["file_id", "line_no"], "left").join(newest, ["file_id", "line_no"], "left"))
    outcome = (F.when(F.col("line_no") == 1, "header").when(F.col("rejected"), "rejected_file").when(F.col("blank"), "blank")
               .when(F.col("typed").isNull(), "rejected_line").when(F.col("no_site"), "no_site")
               .when(F.col("supplied").isNull(), "passed_over").when(F.col("supplied"), "filled").otherwise("not_needed"))
    return told.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("rows"))


def account(daily: DataFrame, current: DataFrame, files: DataFrame, lines: DataFrame, loaded: LandedTables, merged: DataFrame) -> DataFrame:
    """(source, outcome, rows) for every outcome, 0 where nothing had it; each source's rows add up to those received."""
    found = (reading_outcomes(daily, current).withColumn("source", F.lit("readings"))
             .unionByName(line_outcomes(files, lines, loaded, merged).withColumn("source", F.lit("files"))))
    every = daily.sparkSession.createDataFrame([(s, o) for s, names in OUTCOMES.items() for o in names], "source string, outcome string")
    return every.join(found, ["source", "outcome"], "left").select("source", "outcome", F.coalesce("rows", F.lit(0)).alias("rows"))
