"""Typed rows from CSV files stored line by line (``landed_files`` + ``landed_lines``).

Files land with headers in any column order, optional columns, quoted fields
and a mix of missing-value spellings. Parsing is done with Spark expressions:

* a line is split on commas outside double quotes (a regular expression that
  looks ahead for an even number of quotes), then each quoted cell is
  unquoted and doubled quotes become one;
* columns are bound by the position of their header name in line 1 of the
  same file, so reordered headers never swap columns;
* cells that are blank, ``NA``, ``NaN``, ``n/a`` or ``null`` after trimming are
  missing; dates and numbers must match a strict pattern before they are cast,
  and every line that cannot be loaded is kept aside with a reason.

Headers are one row per file; they are joined to the data lines on file_id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that mean "missing" (compared after trimming white space).
MISSING_TOKENS = ["", "NA", "NaN", "n/a", "null"]

# A comma and the cell after it: plain text and quoted parts, never given back once read, so a line costs
# time in proportion to its length.
CELL_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+"?+)*+)'
WHITE_SPACE = " \t\n\r\f\v\u00a0"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


@dataclass(frozen=True)
class CsvLayout:
    """Header names a kind of file must have, may have, and how the ones used are typed."""

    kind: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()


ENERGY_LAYOUT = CsvLayout("energy", ("Date", "Consumption", "Wind", "Solar"), ("Wind+Solar",))
SALES_LAYOUT = CsvLayout(
    "sales",
    ("Order Date", "Region", "Category", "Segment", "Sales", "Profit", "Quantity"),
    ("Order ID", "Customer ID", "Product Name"),
)


def split_cells(line: Column) -> Column:
    """Array of unquoted cells of one CSV line (trailing empty cells kept)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), F.lit(1))
    return F.transform(raw, unquote)


def unquote(cell: Column) -> Column:
    quoted = cell.rlike(r'^\s*".*"\s*$')
    inner = F.regexp_extract(cell, r'^\s*"(.*)"\s*$', 1)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(cell)


def trimmed(cell: Column) -> Column:
    return F.trim(cell, F.lit(WHITE_SPACE))


def missing_to_null(cell: Column) -> Column:
    return F.when(~trimmed(cell).isin(*MISSING_TOKENS), cell)


def _field(name: str) -> str:
    return "_pos_" + "".join(ch if ch.isalnum() else "_" for ch in name.lower())


def header_positions(files: DataFrame, lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """One row per file of ``layout.kind``: 1-based position of each header name (0 = absent).

    ``missing_columns`` lists the required names absent from line 1, sorted.
    A file without a line 1 is missing every required column.
    """
    of_kind = files.where(F.col("kind") == layout.kind).select("file_id", "kind", "path", "site_id")
    headers = lines.where(F.col("line_no") == 1).select("file_id", split_cells(F.col("line")).alias("_header"))
    joined = of_kind.join(headers, "file_id", "left")
    names = list(layout.required) + list(layout.optional)
    positions = {
        _field(n): F.coalesce(F.array_position(F.col("_header"), F.lit(n)), F.lit(0)).cast("int") for n in names}
    missing = F.array_sort(F.array_compact(F.array(
        *[F.when(F.coalesce(F.array_position(F.col("_header"), F.lit(n)), F.lit(0)) == 0, F.lit(n))
          for n in layout.required])))
    return joined.select("file_id", "kind", "path", "site_id", F.size(F.coalesce(
        F.col("_header"), F.array().cast("array<string>"))).alias("_width"),
        *[c.alias(k) for k, c in positions.items()], missing.alias("missing_columns"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty (white space only counts as empty)."""
    return lines.where((F.col("line_no") > 1) & (trimmed(F.col("line")) != ""))


def _cell(name: str) -> Column:
    """The (missing-to-null) cell for header ``name``, or null when the file lacks the column."""
    pos = F.col(_field(name))
    return F.when(pos > 0, missing_to_null(F.try_element_at(F.col("_cells"), pos)))


def _decimal(name: str) -> tuple[Column, Column]:
    text = trimmed(_cell(name))
    ok = text.isNull() | text.rlike(DECIMAL_PATTERN)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")), ok


def _integer(name: str) -> tuple[Column, Column]:
    text = trimmed(_cell(name))
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return value, text.isNull() | value.isNotNull()


def _date(name: str, pattern: str, fmt: str) -> tuple[Column, Column]:
    text = trimmed(_cell(name))
    value = F.when(text.rlike(pattern), F.try_to_date(text, fmt))
    return value, value.isNotNull()


def _bind(files: DataFrame, lines: DataFrame, layout: CsvLayout) -> DataFrame:
    heads = header_positions(files, lines, layout)
    usable = heads.where(F.size("missing_columns") == 0)
    # Split after the join, so that no line is split for a kind of file that it does not belong to.
    bound = data_lines(lines).select("file_id", "line_no", "line").join(usable, "file_id")
    return bound.withColumn("_cells", split_cells(F.col("line")))


def _evaluate(bound: DataFrame, values: dict[str, Column], checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Typed values plus ``reason`` (null when the line loads) for every bound data line."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(checks)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    wrong_width = F.size("_cells") != F.col("_width")
    reason = F.when(wrong_width, F.lit("wrong_cell_count")).otherwise(reason)
    return bound.select("file_id", "line_no", "line", reason.alias("reason"),
                        *[c.alias(k) for k, c in values.items()])


def split_outcome(evaluated: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Loaded rows (``columns``) and rejected lines (file_id, line_no, reason, line)."""
    rows = evaluated.where(F.col("reason").isNull()).select(*columns)
    rejects = evaluated.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")
    return rows, rejects


ENERGY_COLUMNS = ["file_id", "line_no", "site_id", "day", "consumption", "wind", "solar", "wind_solar"]
SALES_COLUMNS = ["file_id", "line_no", "order_code", "order_date", "customer_code", "segment", "region",
                 "category", "product_name", "sales", "quantity", "profit"]


def energy_evaluated(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of usable energy files, typed, with a reject ``reason`` (null = loaded).

    ``wind_solar`` is the file's ``Wind+Solar`` cell when the column exists,
    else ``wind + solar``.
    """
    bound = _bind(files, lines, ENERGY_LAYOUT)
    day, day_ok = _date("Date", ISO_DATE_PATTERN, "yyyy-MM-dd")
    measures = {m.lower(): _decimal(m) for m in ("Consumption", "Wind", "Solar", "Wind+Solar")}
    wind_solar = F.when(F.col(_field("Wind+Solar")) > 0, measures["wind+solar"][0]).otherwise(
        measures["wind"][0] + measures["solar"][0])
    values = {"site_id": F.col("site_id"), "day": day, "consumption": measures["consumption"][0],
              "wind": measures["wind"][0], "solar": measures["solar"][0], "wind_solar": wind_solar}
    checks = [("bad_date", day_ok)] + [("bad_number", ok) for _, ok in measures.values()]
    return _evaluate(bound, values, checks)


def energy_rows(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily readings from energy files, and the data lines that could not be loaded."""
    return split_outcome(energy_evaluated(files, lines), ENERGY_COLUMNS)


def sales_evaluated(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of usable sales extracts (US ``M/d/yyyy`` dates), typed, with a reject ``reason``.

    Text cells are kept exactly as written (only unquoted); missing-value
    spellings become null.
    """
    bound = _bind(files, lines, SALES_LAYOUT)
    order_date, date_ok = _date("Order Date", US_DATE_PATTERN, "M/d/yyyy")
    sales, sales_ok = _decimal("Sales")
    profit, profit_ok = _decimal("Profit")
    quantity, quantity_ok = _integer("Quantity")
    values = {
        "order_code": _cell("Order ID"), "order_date": order_date, "customer_code": _cell("Customer ID"),
        "segment": _cell("Segment"), "region": _cell("Region"), "category": _cell("Category"),
        "product_name": _cell("Product Name"), "sales": sales, "quantity": quantity, "profit": profit,
    }
    checks = [("bad_date", date_ok), ("bad_number", sales_ok), ("bad_number", profit_ok),
              ("bad_number", quantity_ok)]
    return _evaluate(bound, values, checks)


def sales_rows(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales lines from sales extracts, and the data lines that could not be loaded."""
    return split_outcome(sales_evaluated(files, lines), SALES_COLUMNS)


def file_report(files: DataFrame, lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per landed file: header check, data lines, loaded lines (those of ``parsed`` without a reason) and bad lines."""
    heads = header_positions(files, lines, ENERGY_LAYOUT).select("file_id", "kind", "path", "missing_columns") \
        .unionByName(header_positions(files, lines, SALES_LAYOUT).select("file_id", "kind", "path",
                                                                          "missing_columns"))
    counted = data_lines(lines).groupBy("file_id").agg(F.count("*").alias("data_lines"))
    loaded = parsed.groupBy("file_id").agg(F.count_if(F.col("reason").isNull()).alias("loaded_lines"))
    out = heads.join(counted, "file_id", "left").join(loaded, "file_id", "left")
    data = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    done = F.coalesce(F.col("loaded_lines"), F.lit(0)).cast("bigint")
    return out.select("file_id", "kind", "path", (F.size("missing_columns") == 0).alias("header_ok"),
                      "missing_columns", data.alias("data_lines"), done.alias("loaded_lines"),
                      (data - done).alias("bad_lines"))
