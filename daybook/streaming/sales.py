"""Keeping daily sales totals up to date while sales lines arrive as a stream.

Lines may arrive years after their order date and re-sent lines repeat a
line_id. ``dropDuplicates(line_id)`` keeps every id seen so far in the
checkpointed state store, so a re-sent line is ignored however late it comes;
no watermark is set, so no line is dropped for lateness. The per-day sums are
a streaming aggregation in update mode, and each micro-batch appends the days
it changed to a change log (replays rewrite their own partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from daybook.functions.numeric import nan_to_null
from daybook.streaming.changelog import ChangeLog

DAILY_TOTALS_SCHEMA = StructType([
    StructField("order_date", DateType()), StructField("sales", DoubleType()), StructField("lines", LongType()),
])


def daily_totals_log(spark: SparkSession, root: str, snapshot_every: int = 20) -> ChangeLog:
    return ChangeLog(spark, f"{root.rstrip('/')}/daily_totals", ["order_date"], DAILY_TOTALS_SCHEMA,
                     snapshot_every=snapshot_every)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals per order date: sales of distinct lines (0 when none) and their count."""
    current = daily_totals_log(spark, root).current()
    return current.select("order_date", F.coalesce(F.col("sales"), F.lit(0.0)).alias("sales"), "lines")


def start_sales_totals_stream(lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream over a streaming DataFrame of ``order_lines`` rows."""
    log = daily_totals_log(lines.sparkSession, root)
    distinct = lines.select("line_id", "order_date", "sales").dropDuplicates(["line_id"])
    totals = (distinct.where(F.col("order_date").isNotNull()).groupBy("order_date")
              .agg(F.sum(nan_to_null("sales")).alias("sales"), F.count("*").alias("lines")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
