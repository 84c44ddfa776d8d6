"""Work on rows in a global order without gathering a group in one task.

Rows are dealt out in ranges of that order, one block for each task. A group of any size then lies in
neighbouring blocks, and what a block must know of the others is one short row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = "__block"


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """The rows, nulls first, with the number of the range of ``order`` that each one fell into; stored, so it stays the same."""
    return rows.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id()).checkpoint()


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows with their ``place`` in their group, from 1, in the given order."""
    blocks = in_blocks(rows, group, *order)
    counts = blocks.groupBy(group, BLOCK).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy(BLOCK)) - F.col("n")
    # Only a block's first group can go on from the block before, so there is at most one such row for each block.
    carried = counts.withColumn("before", before).where("before > 0").select(group, BLOCK, "before")
    place = F.row_number().over(Window.partitionBy(BLOCK, group).orderBy(*order))
    return (blocks.withColumn("place", place.cast("long")).join(F.broadcast(carried), [group, BLOCK], "left")
            .withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("before", BLOCK))


def with_next(rows: DataFrame, value: Column, *order: str) -> DataFrame:
    """The rows with ``next``: what ``value`` is in the following row of the whole order, null in the last."""
    blocks = in_blocks(rows.withColumn("__value", value), *order)
    # One row for each block: the first of the next block that has any.
    firsts = blocks.groupBy(BLOCK).agg(F.min_by("__value", F.struct(*order)).alias("first"))
    following = firsts.select(BLOCK, F.lead("first").over(Window.orderBy(BLOCK)).alias("first"))
    inside = F.lead("__value").over(Window.partitionBy(BLOCK).orderBy(*order))
    return (blocks.withColumn("next", inside).join(F.broadcast(following), BLOCK)
            .withColumn("next", F.coalesce("next", "first")).drop("first", "__value", BLOCK))
