"""Sales reports over retail order lines.

``order_lines`` arrives with re-sent copies (same line_id, same values) and
NaN money values. ``clean_lines`` keeps one row per line_id with NaN turned
into null; every other report reads clean lines. Text dimensions are compared
exactly: ``" West"`` and ``"West"`` are different regions here, and
``region_spelling`` reports such variants instead of silently merging them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.calendar import utc_date
from daybook.functions.labels import dollars
from daybook.functions.numeric import nan_to_null, sum_or_zero, sum_or_zero_long
from daybook.functions.text import fold_text
from daybook.operators.composition import share_of_positive_total
from daybook.operators.filters import select_members
from daybook.operators.latest import distinct_by_key
from daybook.operators.stats import approx_quantiles, correlation_matrix
from daybook.operators.summaries import month_grid, value_domains

LINE_COLUMNS = [
    "line_id", "order_code", "line_no", "order_date", "ship_date", "ship_mode", "customer_code",
    "customer_name", "segment", "city", "region", "product_code", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit", "loaded_at",
]
SELECTED_COLUMNS = ["line_id", "order_code", "order_date", "customer_code", "segment", "region",
                    "category", "sales", "quantity", "profit"]
CORRELATED = ["sales", "profit", "quantity"]

Selection = Sequence[str | None] | None


def clean_lines(order_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per line_id (copies dropped), NaN sales or profit turned into null.

    With ``columns``, which must hold line_id, only these are read. Copies are equal in every column, so
    distinct rows then do the same, and later filters on any of them reach the scan.
    """
    if columns is not None:
        return order_lines.select(*columns).distinct().select(
            *[nan_to_null(c).alias(c) if c in ("sales", "profit") else F.col(c) for c in columns])
    kept = distinct_by_key(order_lines, ["line_id"])
    return kept.select(*[nan_to_null(c).alias(c) if c in ("sales", "profit") else F.col(c)
                         for c in LINE_COLUMNS])


def filtered_lines(clean: DataFrame, regions: Selection = None, categories: Selection = None) -> DataFrame:
    """Clean lines whose region and category are in the chosen lists.

    ``None`` means no filter on that column, ``[]`` keeps nothing, and ``None``
    inside a list matches a null value.
    """
    return select_members(clean, {"region": regions, "category": categories})


def filter_domains(clean: DataFrame) -> DataFrame:
    """Distinct region and category values (null included) to populate the selection lists."""
    return value_domains(clean, ["region", "category"])


def kpis(lines: DataFrame) -> DataFrame:
    """One row: total sales, total profit (0 when none) and the number of lines."""
    return lines.agg(sum_or_zero("sales").alias("total_sales"),
                     sum_or_zero("profit").alias("total_profit"),
                     F.count("*").alias("orders"))


def kpi_labels(figures: DataFrame) -> DataFrame:
    """Dollar labels with thousands separators and no decimals, and the plain line count."""
    return figures.select(dollars("total_sales").alias("sales_label"),
                          dollars("total_profit").alias("profit_label"),
                          F.col("orders").cast("string").alias("orders_label"))


def daily_trend(lines: DataFrame) -> DataFrame:
    """Total sales per order date; lines without a date are left out."""
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(sum_or_zero("sales").alias("sales")))


def by_category(lines: DataFrame) -> DataFrame:
    """Total sales per non-null category."""
    return (lines.where(F.col("category").isNotNull())
            .groupBy("category").agg(sum_or_zero("sales").alias("sales")))


def profit_by_segment(lines: DataFrame) -> DataFrame:
    """Net profit per non-null segment and its share of the non-negative total."""
    per_segment = (lines.where(F.col("segment").isNotNull())
                   .groupBy("segment").agg(sum_or_zero("profit").alias("profit")))
    return share_of_positive_total(per_segment, "profit")


def correlation(lines: DataFrame) -> DataFrame:
    """Pearson correlation matrix of sales, profit and quantity (pairwise complete lines)."""
    return correlation_matrix(lines.select(*[F.col(c).cast("double").alias(c) for c in CORRELATED]), CORRELATED)


def monthly_region(clean: DataFrame) -> DataFrame:
    """Sales, profit and line count per calendar month and region."""
    rows = clean.where(F.col("order_date").isNotNull() & F.col("region").isNotNull())
    return rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "region").agg(
        sum_or_zero("sales").alias("sales"), sum_or_zero("profit").alias("profit"), F.count("*").alias("lines"))


def yearly_segment_category(clean: DataFrame) -> DataFrame:
    """Yearly sales, profit and quantity per segment and category, with the profit margin."""
    rows = clean.where(F.col("order_date").isNotNull() & F.col("segment").isNotNull()
                       & F.col("category").isNotNull())
    out = rows.groupBy(F.year("order_date").alias("year"), "segment", "category").agg(
        sum_or_zero("sales").alias("sales"), sum_or_zero("profit").alias("profit"),
        sum_or_zero_long("quantity").alias("quantity"))
    return out.withColumn("margin", F.try_divide(F.col("profit"), F.col("sales")))


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, sales, profit, first and last order date.

    Aggregated per (customer, order) first and then per customer, so a
    customer holding a large share of all lines is combined in pieces on every
    task instead of being shuffled whole to one.
    """
    per_order = clean.groupBy("customer_code", "order_code").agg(
        F.count("*").alias("_lines"), F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    return per_order.groupBy("customer_code").agg(
        F.count("*").alias("orders"), F.sum("_lines").cast("bigint").alias("lines"),
        sum_or_zero("_sales").alias("sales"), sum_or_zero("_profit").alias("profit"),
        F.min("_first").alias("first_order"), F.max("_last").alias("last_order"))


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest sales per category (ties by product_code)."""
    per_product = (clean.where(F.col("category").isNotNull())
                   .groupBy("category", "product_code")
                   .agg(sum_or_zero("sales").alias("sales"), F.min("product_name").alias("product_name")))
    w = Window.partitionBy("category").orderBy(F.col("sales").desc(), F.col("product_code").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_code",
                         "product_name", "sales")


def order_totals(clean: DataFrame) -> DataFrame:
    """Per order: customer, date, line count, quantity, sales and profit."""
    return clean.groupBy("order_code").agg(
        F.min("customer_code").alias("customer_code"), F.min("order_date").alias("order_date"),
        F.count("*").alias("lines"), sum_or_zero_long("quantity").alias("quantity"),
        sum_or_zero("sales").alias("sales"), sum_or_zero("profit").alias("profit"))


def loss_share(clean: DataFrame) -> DataFrame:
    """Per segment and category: lines, loss-making lines, their loss and the loss share."""
    rows = clean.where(F.col("segment").isNotNull() & F.col("category").isNotNull()
                       & F.col("profit").isNotNull())
    losing = F.col("profit") < 0
    out = rows.groupBy("segment", "category").agg(
        F.count("*").alias("lines"), F.count(F.when(losing, 1)).alias("loss_lines"),
        sum_or_zero(F.when(losing, F.col("profit"))).alias("loss"))
    return out.withColumn("loss_share", F.col("loss_lines") / F.col("lines"))


def ship_delay(clean: DataFrame) -> DataFrame:
    """Per ship mode and order year: orders, mean and largest days from order to shipment."""
    rows = clean.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    per_order = rows.groupBy("ship_mode", "order_code").agg(
        F.min("order_date").alias("_ordered"), F.max("ship_date").alias("_shipped"))
    per_order = per_order.select("ship_mode", F.year("_ordered").alias("year"),
                                 F.datediff("_shipped", "_ordered").alias("delay"))
    return per_order.groupBy("ship_mode", "year").agg(
        F.count("*").alias("orders"), F.avg("delay").alias("mean_delay"),
        F.max("delay").cast("int").alias("max_delay"))


def returns_summary(clean: DataFrame) -> DataFrame:
    """Per order year and category: returned lines (negative quantity), sales and units."""
    rows = clean.where(F.col("order_date").isNotNull() & F.col("category").isNotNull()
                       & (F.col("quantity") < 0))
    return rows.groupBy(F.year("order_date").alias("year"), "category").agg(
        F.count("*").alias("return_lines"),
        (F.lit(0.0) - sum_or_zero("sales")).alias("returned_sales"),
        (F.lit(0) - sum_or_zero_long("quantity")).cast("bigint").alias("returned_units"))


def late_loads(clean: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per order month: lines, lines loaded more than ``lag_days`` after the order, and their sales."""
    rows = clean.where(F.col("order_date").isNotNull()).withColumn(
        "_late", F.datediff(utc_date("loaded_at"), F.col("order_date")) > lag_days)
    return rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("_late"), 1)).alias("late_lines"),
        sum_or_zero(F.when(F.col("_late"), F.col("sales"))).alias("late_sales"))


def region_spelling(clean: DataFrame) -> DataFrame:
    """Raw region values that fold (trim, lower-case, strip accents) onto another raw value.

    Lines are counted per raw value first; folding and the variant check run
    on that short list of distinct values.
    """
    per_value = (clean.where(F.col("region").isNotNull())
                 .groupBy("region").agg(F.count("*").alias("lines")))
    folded = per_value.withColumn("folded", fold_text("region"))
    w = Window.partitionBy("folded")
    variants = folded.withColumn("_spellings", F.count("*").over(w))
    return variants.where(F.col("_spellings") > 1).select("folded", "region", "lines")


def region_folded_totals(clean: DataFrame) -> DataFrame:
    """Sales, profit and line count per region after folding spelling variants together.

    Totals are taken per raw spelling first (a short list), then folded and
    summed, so the UDF only sees distinct spellings. ``spellings`` counts the
    raw spellings merged into each folded region.
    """
    per_value = (clean.where(F.col("region").isNotNull())
                 .groupBy("region").agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p"),
                                        F.count("*").alias("_n")))
    folded = per_value.withColumn("folded", fold_text("region"))
    return folded.groupBy("folded").agg(
        sum_or_zero("_s").alias("sales"), sum_or_zero("_p").alias("profit"),
        F.sum("_n").cast("bigint").alias("lines"), F.count("*").alias("spellings"))


def monthly_pivot(lines: DataFrame) -> DataFrame:
    """Year-by-month grid of total sales (``jan``..``dec``); a month without lines is null."""
    rows = lines.where(F.col("order_date").isNotNull())
    cells = rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        sum_or_zero("sales").alias("sales"))
    return month_grid(cells, ["year"], "sales")


def running_total(clean: DataFrame) -> DataFrame:
    """Per region and order date: the day's sales and the year-to-date total.

    The window runs over one row per (region, day), not over lines.
    """
    rows = clean.where(F.col("order_date").isNotNull() & F.col("region").isNotNull())
    daily = rows.groupBy("region", "order_date").agg(sum_or_zero("sales").alias("sales"))
    w = (Window.partitionBy("region", F.year("order_date")).orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("year_to_date", F.sum("sales").over(w))


def distinct_customers(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per region and year, with the exact line count.

    Each group keeps a fixed-size HLL sketch (2^lg_k registers) merged across
    tasks. Small groups stay in the sketch's exact list mode; at lg_k = 14
    the relative standard error is under 1%.
    """
    rows = clean.where(F.col("region").isNotNull() & F.col("order_date").isNotNull())
    return rows.groupBy("region", F.year("order_date").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_code", lg_k)).alias("customers"),
        F.count("*").alias("lines"))


def value_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: approximate quartiles and 99th percentile of line sales, with exact n."""
    rows = clean.where(F.col("category").isNotNull())
    return approx_quantiles(rows, ["category"], "sales",
                            {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}, accuracy)
