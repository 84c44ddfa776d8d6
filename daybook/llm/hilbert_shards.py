"""Shards of equal row counts along a Hilbert curve through the documents' metadata.

Rows that are alike in source, language and size lie close together on the curve, so each shard covers
a small box in all three, and a reader that filters on any of them can skip most files. Everything here
is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 5
SHARDS = 16
SPREAD = 256


def name_cell(name: str, bits: int = BITS) -> Column:
    """A cell for a text value; 0 is for null, and different values can share a cell."""
    return F.when(F.col(name).isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(name), F.lit((1 << bits) - 1))).cast("int")


def size_cell(size: Column, bits: int = BITS) -> Column:
    """A cell for a size, one and a half per doubling: 0 for nothing, the last for all that is larger."""
    return F.least(F.lit((1 << bits) - 1), F.floor(1.5 * F.log2(1 + F.coalesce(size, F.lit(0))))).cast("int")


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position along the Hilbert curve of a cell given by its coordinates, each of ``bits`` bits.

    Turns the coordinates into the curve's transposed index by undoing its reflections and exchanges from
    the highest bit down, then Gray-codes and interleaves the bits.
    """
    n = len(cells)
    axes = F.array(*[c.cast("int") for c in cells])

    def step(x: Column, level: Column, k: int) -> Column:
        bit = F.element_at(F.array(*[F.lit(1 << b) for b in range(bits)]), level + 1)
        low = bit - 1
        first, other = x[0], x[k]
        swap = first.bitwiseXOR(other).bitwiseAND(low)
        reflected = other.bitwiseAND(bit) != 0
        new_first = F.when(reflected, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))
        if k == 0:
            return F.array(new_first, *[x[j] for j in range(1, n)])
        new_other = F.when(reflected, other).otherwise(other.bitwiseXOR(swap))
        return F.array(new_first, *[new_other if j == k else x[j] for j in range(1, n)])

    steps = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(k).alias("axis"))
                      for level in range(bits - 1, 0, -1) for k in range(n)])

    def turn(x: Column, s: Column) -> Column:
        out = step(x, s["level"], n - 1)
        for k in range(n - 2, -1, -1):
            out = F.when(s["axis"] == k, step(x, s["level"], k)).otherwise(out)
        return out

    turned = F.aggregate(steps, axes, turn)

    def gray(x: Column) -> Column:
        chained = [x[0]]
        for k in range(1, n):
            chained.append(chained[-1].bitwiseXOR(x[k]))
        flip = F.lit(0)
        for level in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(chained[-1].bitwiseAND(F.lit(1 << level)) != 0, (1 << level) - 1).otherwise(0))
        return F.array(*[c.bitwiseXOR(flip) for c in chained])

    def interleave(x: Column) -> Column:
        out = F.lit(0).cast("long")
        for level in range(bits - 1, -1, -1):
            for k in range(n):
                out = F.shiftleft(out, 1).bitwiseOR(F.shiftright(x[k], level).bitwiseAND(F.lit(1)).cast("long"))
        return out

    # One-element arrays let each step name the result of the one before, so it is computed once.
    return F.transform(F.transform(F.array(turned), gray), interleave)[0]


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of (doc_id, text, lang, source) into a shard; row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, law (``rows``), shard, slot (place in
    the shard, from 0), grown_shard (null: adding a shard moves rows between all) and curve_index. Rows of
    one cell follow by text, so equal texts with equal metadata stay together. Nulls have cells of their own,
    a null text counts as empty, and repeated rows are all placed.

    Places come from counts: rows per cell, then per part of a cell, then an order within that part. A cell
    that holds a large share of all rows is numbered in 65,536 parts, never in one task.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = (documents.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                               F.crc32(data).alias("text_crc32"), name_cell("source").alias("a"), name_cell("lang").alias("b"))
              .withColumn("curve_index", hilbert_index([F.col("a"), F.col("b"), size_cell(F.col("size"))]))
              .withColumn("part", F.pmod("text_crc32", F.lit(SPREAD)) * SPREAD + F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
              .drop("a", "b"))
    parts = placed.groupBy("curve_index", "part").agg(F.count("*").alias("n"))
    cells = parts.groupBy("curve_index").agg(F.sum("n").alias("n"))
    # At most 2 ** (3 * BITS) cells, so their running total is a small job for one task.
    total = cells.withColumn("cell_start", F.sum("n").over(Window.orderBy("curve_index")) - F.col("n")) \
        .withColumn("rows", F.sum("n").over(Window.partitionBy())).drop("n")
    in_cell = Window.partitionBy("curve_index").orderBy("part")
    starts = (parts.withColumn("part_start", F.sum("n").over(in_cell) - F.col("n")).drop("n").join(total, "curve_index")
              .select("curve_index", "part", (F.col("cell_start") + F.col("part_start")).alias("start"), "rows"))
    order = Window.partitionBy("curve_index", "part").orderBy("text_crc32", "doc_id", "size")
    ranked = (placed.withColumn("place", F.row_number().over(order)).join(starts, ["curve_index", "part"])
              .withColumn("rank", F.col("start") + F.col("place") - 1))
    shard = F.floor((F.col("rank") * shards + shards - 1) / F.col("rows"))
    return (ranked.withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("rank") - F.floor(F.col("shard") * F.col("rows") / shards)).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "curve_index"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one folder per shard, sorted along the curve, for readers that filter on metadata."""
    placed = shard_documents(documents, shards).select("doc_id", "shard", "slot")
    (documents.drop("shard", "slot").join(placed, "doc_id").repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
