"""Distributed list ranking: the place of every element of a linked list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import schema_ddl, to_batch

SHORT_LIST = 20_000
RANK_COLUMNS = {"id": "long", "rank": "long"}


def _rank_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank one short list by pointer jumping from its end."""
    ids, following, span = (np.concatenate(x) for x in zip(
        *([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)] for batch in batches), strict=True))
    order = np.argsort(ids)
    ids, following, span = ids[order], following[order], span[order]
    last = following < 0
    jump = np.where(last, np.arange(len(ids)), np.searchsorted(ids, following))
    left = np.where(last, 0, span)
    while (jump != jump[jump]).any():
        left, jump = left + left[jump], jump[jump]
    yield to_batch({"id": ids, "rank": left.max() - left}, RANK_COLUMNS)


def rank_list(links: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """(id, rank) for every row of (id, next), which must form one list; ``next`` is -1 in its last element.

    Each round tosses a coin for every element. One with heads takes over the next one if that has tails: about a
    quarter of the list goes in a round, so all rounds together cost four times the first. Once the list is short,
    one task ranks it, and the elements taken over are placed behind their holders in reverse order.

    Elements meet by union and grouping, not by joins. Spark takes the product of both sides for the size of a join,
    and a checkpoint keeps that estimate: squared in every round, the number alone would fill the driver's memory.
    """
    none = F.lit(None).cast("long")
    current = links.select("id", "next", F.lit(1).cast("long").alias("span")).checkpoint()
    taken: list[DataFrame] = []
    while (count := current.count()) > short:
        heads, next_heads = (F.xxhash64(F.lit(len(taken)), F.col(name)) % 2 == 0 for name in ("id", "next"))
        takes = heads & ~next_heads & (F.col("next") >= 0)
        holders = current.where(takes).select(F.col("next").alias("id"), none.alias("next"), none.alias("span"),
                                              F.col("id").alias("holder"), F.col("span").alias("ahead"))
        met = (current.where(~heads).withColumns({"holder": none, "ahead": none}).unionByName(holders)
               .groupBy("id").agg(*(F.max(name).alias(name) for name in ("next", "span", "holder", "ahead"))).checkpoint())
        taken.append(met.where("holder IS NOT NULL").select("id", "holder", "ahead"))
        current = current.where(heads & ~takes).unionByName(met.select(
            F.coalesce("holder", "id").alias("id"), "next", (F.col("span") + F.coalesce("ahead", F.lit(0))).alias("span"))).checkpoint()
    if not count:
        return current.select("id", F.col("span").alias("rank"))
    ranks = current.repartition(1).mapInArrow(_rank_short, schema_ddl(RANK_COLUMNS))
    for part in reversed(taken):
        held = (ranks.select(F.col("id").alias("holder"), "rank", none.alias("id"), none.alias("ahead"))
                .unionByName(part.withColumn("rank", none))
                .groupBy("holder").agg(*(F.max(name).alias(name) for name in ("rank", "id", "ahead"))))
        ranks = held.select(F.inline(F.array(
            F.struct(F.col("holder").alias("id"), "rank"),
            F.struct("id", (F.col("rank") + F.col("ahead")).alias("rank"))))).where("id IS NOT NULL").checkpoint()
    return ranks
