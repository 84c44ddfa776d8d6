"""Reading daily-energy and sales CSV files into typed DataFrames.

Spark's CSV reader is used with every column read as text: a ``schema=``
would bind columns by position and silently swap reordered headers, and
inferred types turn a whole column into strings at the first ``NA``. Columns
are selected by header name instead, missing-value spellings and NaN become
null, and dates are parsed with an explicit format.

Spark takes the header of a multi-file read from its first file, so these
readers suit one file, or many files written with the same header. Files
whose headers differ from one another belong in the line-based load
(``daybook.sources.landed_csv``), which binds each file to its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.landed_csv import DECIMAL_PATTERN, INTEGER_PATTERN, MISSING_TOKENS, trimmed

# Header names of a daily energy file and the column each becomes.
ENERGY_COLUMNS = {"Date": "day", "Consumption": "consumption", "Wind": "wind", "Solar": "solar"}
ENERGY_OPTIONAL = {"Wind+Solar": "wind_solar"}

# Header names of a sales file and the column each becomes.
SALES_COLUMNS = {"Order Date": "order_date", "Region": "region", "Category": "category",
                 "Segment": "segment", "Sales": "sales", "Profit": "profit", "Quantity": "quantity"}


def is_csv(path: str) -> bool:
    return path.lower().endswith((".csv", ".csv.gz"))


class MissingColumnsError(ValueError):
    def __init__(self, path: str, missing: Sequence[str]):
        super().__init__(f"{path}: missing required column(s) {', '.join(missing)}")
        self.missing = list(missing)


def _text(df: DataFrame, header: str) -> Column:
    cell = df[f"`{header}`"]
    return F.when(~trimmed(cell).isin(*MISSING_TOKENS), trimmed(cell))


def _number(text: Column, pattern: str, type_name: str, name: str, strict: bool) -> Column:
    ok = text.isNull() | text.rlike(pattern)
    value = F.when(text.rlike(pattern), text.try_cast(type_name))
    if strict:
        return F.when(ok, value).otherwise(F.raise_error(F.concat(F.lit(f"not a number in {name}: "), text)))
    return value


def parse_date(text: Column, fmt: str, name: str = "date", strict: bool = True) -> Column:
    """Parse ``text`` with an explicit format; bad text raises (strict) or becomes null."""
    value = F.try_to_date(text, fmt)
    if strict:
        return F.when(text.isNull() | value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit(f"unparseable {name}: "), text)))
    return value


def read_text_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """All columns as text, header names kept, quotes escaped by doubling."""
    return (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
            .option("mode", "PERMISSIVE").csv(path))


def require(df: DataFrame, names: Sequence[str], path: str) -> None:
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(path, missing)


def read_energy_csv(spark: SparkSession, path: str, date_format: str = "yyyy-MM-dd",
                    strict: bool = True) -> DataFrame:
    """Daily energy file to ``day, consumption, wind, solar, wind_solar``.

    ``Wind+Solar`` is read when present; when the file has no such column it
    is computed as ``wind + solar`` (null if either is missing).
    """
    raw = read_text_csv(spark, path)
    require(raw, list(ENERGY_COLUMNS), path)
    cols = [parse_date(_text(raw, "Date"), date_format, "Date", strict).alias("day")]
    for header, name in list(ENERGY_COLUMNS.items())[1:]:
        cols.append(_number(_text(raw, header), DECIMAL_PATTERN, "double", header, strict).alias(name))
    for header, name in ENERGY_OPTIONAL.items():
        if header in raw.columns:
            cols.append(_number(_text(raw, header), DECIMAL_PATTERN, "double", header, strict).alias(name))
    out = raw.select(*cols)
    if "wind_solar" not in out.columns:
        out = out.withColumn("wind_solar", F.col("wind") + F.col("solar"))
    return out


def read_sales_csv(spark: SparkSession, path: str, date_format: str = "M/d/yyyy",
                   strict: bool = True) -> DataFrame:
    """Sales file to ``order_date, region, category, segment, sales, profit, quantity``.

    Text dimensions are kept as written; only missing-value spellings become null.
    """
    raw = read_text_csv(spark, path)
    require(raw, list(SALES_COLUMNS), path)
    dims = [F.when(~F.trim(raw[f"`{h}`"]).isin(*MISSING_TOKENS), raw[f"`{h}`"]).alias(n)
            for h, n in (("Region", "region"), ("Category", "category"), ("Segment", "segment"))]
    return raw.select(
        parse_date(_text(raw, "Order Date"), date_format, "Order Date", strict).alias("order_date"),
        *dims,
        _number(_text(raw, "Sales"), DECIMAL_PATTERN, "double", "Sales", strict).alias("sales"),
        _number(_text(raw, "Profit"), DECIMAL_PATTERN, "double", "Profit", strict).alias("profit"),
        _number(_text(raw, "Quantity"), INTEGER_PATTERN, "bigint", "Quantity", strict).alias("quantity"),
    )
