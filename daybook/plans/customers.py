"""How customers come back, and which products they buy together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.numeric import sum_or_zero
from daybook.llm.ordering import numbered
from daybook.session import ensure_checkpoint_dir

RANK_BLOCK = 10_000
# What one task holds when products are suggested: pairs of products, and lines of a group of customers.
PAIRS_IN_BLOCK = 10_000_000
LINES_IN_GROUP = 20_000_000


def retention(clean: DataFrame) -> DataFrame:
    """Per year of first order and each later year: customers still ordering and what they spent.

    Lines are summed per customer and year first, so even a very large customer is one row a year from then
    on. Lines without a customer code count as one customer. Years in which nobody of a cohort ordered have a
    row with 0.
    """
    yearly = (clean.where(F.col("order_date").isNotNull())
              .groupBy("customer_code", F.year("order_date").alias("year")).agg(sum_or_zero("sales").alias("sales")))
    first = F.min("year").over(Window.partitionBy("customer_code"))
    cells = yearly.withColumn("cohort", first).groupBy("cohort", "year").agg(
        F.count("*").alias("active"), F.sum("sales").alias("sales"))
    # One row per pair of years by now: a single task can hold them.
    last = F.max("year").over(Window.partitionBy(F.lit(0)))
    cohorts = (cells.withColumn("last", last).where("year = cohort")
               .select("cohort", F.explode(F.sequence("cohort", "last")).alias("year"), F.col("active").alias("customers")))
    active = F.coalesce("active", F.lit(0))
    return cohorts.join(cells, ["cohort", "year"], "left").select(
        "cohort", "year", "customers", active.alias("active"), F.coalesce("sales", F.lit(0.0)).alias("sales"),
        (active / F.col("customers")).alias("retention"))


def product_pairs(clean: DataFrame, min_orders: int = 1) -> DataFrame:
    """Pairs of products held by the same orders, and how far that exceeds chance (``lift``).

    Returned lines (negative quantity) and lines without an order code do not count. Each order's products
    meet only one another, so the work follows the lines per order.
    """
    bought = clean.where(F.col("order_code").isNotNull() & (F.coalesce("quantity", F.lit(0)) >= 0))
    all_orders = bought.groupBy("order_code").agg(F.lit(1)).agg(F.count("*")).scalar()
    held = bought.where(F.col("product_code").isNotNull()).select("order_code", F.col("product_code").alias("product_a")).distinct()
    other = held.withColumnRenamed("product_a", "product_b")
    pairs = (held.join(other, "order_code").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders))
    orders_a = held.groupBy("product_a").agg(F.count("*").alias("orders_a"))
    orders_b = orders_a.withColumnsRenamed({"product_a": "product_b", "orders_a": "orders_b"})
    lift = F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(orders_a, "product_a").join(orders_b, "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def count_worse(figures: DataFrame) -> DataFrame:
    """(figure, v, worse): for each different whole value of a figure in (figure, v), how many rows are lower.

    Values are counted first and then summed up in blocks of neighbouring values, so no task sorts all customers.
    """
    counts = figures.groupBy("figure", "v").agg(F.count("*").alias("n")).withColumn("block", F.floor(F.col("v") / RANK_BLOCK))
    totals = counts.groupBy("figure", "block").agg(F.sum("n").alias("in_block"))
    before = F.sum("in_block").over(Window.partitionBy("figure").orderBy("block")) - F.col("in_block")
    inside = F.sum("n").over(Window.partitionBy("figure", "block").orderBy("v")) - F.col("n")
    return (counts.withColumn("inside", inside).join(totals.select("figure", "block", before.alias("before")), ["figure", "block"])
            .select("figure", "v", (F.col("inside") + F.col("before")).alias("worse")))


def scores(clean: DataFrame) -> DataFrame:
    """Per customer: days since the last order, number of orders and sales, each scored from 1 (worst) to 5.

    A score is 1 and the whole part of five times the share of customers who do worse. Lines without an order
    date do not count.
    """
    dated = clean.where(F.col("order_date").isNotNull())
    # Orders are counted in two steps, so a very large customer is spread over tasks.
    orders = (dated.groupBy("customer_code", "order_code").agg(F.max("order_date").alias("last"), F.sum("sales").alias("sales"))
              .groupBy("customer_code").agg(F.max("last").alias("last"), F.count("order_code").alias("orders"), sum_or_zero("sales").alias("sales")))
    latest, customers = orders.agg(F.max("last"), F.count("*")).first()
    figures = orders.select("customer_code", F.date_diff(F.lit(latest), "last").alias("days_since"), "orders", "sales")
    values = {"recency": -F.col("days_since"), "frequency": F.col("orders"), "value": F.round(F.round("sales", 2) * 100)}
    long = figures.select("*", F.inline(F.array(*[
        F.struct(F.lit(name).alias("figure"), v.cast("bigint").alias("v")) for name, v in values.items()])))
    scored = long.join(count_worse(long), ["figure", "v"])
    score = (1 + F.floor(5 * F.col("worse") / F.lit(customers))).cast("int")
    return scored.groupBy("customer_code", "days_since", "orders", "sales").agg(
        *[F.max(F.when(F.col("figure") == name, score)).alias(name) for name in values])


def _best_in_cell(top: int, products: int, blocks: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """A function that scores one block of products for one group of customers and keeps each customer's best."""
    width = products // blocks + 1
    kept = min(top, width)
    by_code = np.arange(width)

    def run(key: tuple, customers: pa.Table, rows: pa.Table) -> pa.Table:
        block = key[1].as_py()
        counts = rows["counts"].combine_chunks()
        packed = counts.values.to_numpy()
        columns, orders = (packed >> 32).astype(np.int32), (packed & 0xFFFFFFFF).astype(np.int32)
        begin, end = np.zeros((2, products + 1), np.int64)
        number = rows["number"].to_numpy()
        begin[number], end[number] = counts.offsets.to_numpy()[:-1], counts.offsets.to_numpy()[1:]

        lists = customers["held"].combine_chunks()
        all_held, edges = lists.values.to_numpy(), lists.offsets.to_numpy()
        named = customers["customer_code"].is_valid().to_numpy()
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        for k in range(len(named)):
            held = all_held[edges[k]:edges[k + 1]]
            spans = [slice(a, b) for a, b in zip(begin[held].tolist(), end[held].tolist(), strict=True) if a < b]
            if not spans:
                continue
            score = np.bincount(np.concatenate([columns[x] for x in spans]), np.concatenate([orders[x] for x in spans]), width).astype(np.int64)
            if named[k]:
                score[held[held % blocks == block] // blocks] = 0
            best = np.argpartition(score * width - by_code, width - kept)[width - kept:]
            best = best[score[best] > 0]
            found.append((np.full(len(best), k), best * blocks + block, score[best]))
        who, number, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"customer_code": customers["customer_code"].take(pa.array(who)), "number": number, "score": score})

    return run


def next_products(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products a customer lacks that most often share an order with those the customer has.

    Returned lines (negative quantity) do not count. A product's score adds up the orders that hold it together
    with each product of the customer; equal scores go by product code. Lines without a customer code count as
    one customer of whom nothing is known to be held.

    This is the product of two sparse matrices, customers by products and products by products. It is cut into
    cells, a group of customers by a block of products, so that the sums are made in place and only each
    customer's best of a block become rows.
    """
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    bought = (clean.where((F.coalesce("quantity", F.lit(0)) >= 0) & F.col("product_code").isNotNull())
              .select("customer_code", "order_code", "product_code").distinct().checkpoint())
    products = numbered(bought.select("product_code", F.lit(0).alias("all")).distinct(), "all", "product_code").select(
        "product_code", F.col("place").cast("int").alias("number")).checkpoint()
    lines = bought.join(products, "product_code").select("customer_code", "order_code", "number").checkpoint()
    held = lines.where("order_code IS NOT NULL").select("order_code", "number").distinct()

    n_products, n_lines = products.count(), lines.count()
    n_pairs = held.groupBy("order_code").agg(F.count("*").alias("n")).agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1)), F.lit(0))).first()[0]
    blocks = 4 + min(n_pairs, n_products ** 2) // PAIRS_IN_BLOCK
    groups = 1 + max(n_lines // LINES_IN_GROUP, 2 * spark.sparkContext.defaultParallelism // blocks)

    together = (held.join(held.withColumnRenamed("number", "other"), "order_code").where("number <> other")
                .groupBy("number", "other").agg(F.count("*").alias("orders")))
    column = F.floor(F.col("other") / blocks).cast("long")
    rows = (together.groupBy("number", (F.col("other") % blocks).cast("int").alias("block"))
            .agg(F.collect_list(F.shiftleft(column, 32) + F.col("orders")).alias("counts"))
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    customers = (lines.groupBy("customer_code").agg(F.collect_set("number").alias("held"))
                 .withColumns({"group": F.pmod(F.xxhash64("customer_code"), F.lit(groups)).cast("int"),
                               "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}))
    scored = customers.groupBy("group", "block").cogroup(rows.groupBy("group", "block")).applyInArrow(
        _best_in_cell(top, n_products, blocks), "customer_code string, number long, score long")
    place = F.row_number().over(Window.partitionBy("customer_code").orderBy(F.desc("score"), "number"))
    return (scored.withColumn("place", place).where(F.col("place") <= top).join(products, "number")
            .select("customer_code", "place", "product_code", "score"))
