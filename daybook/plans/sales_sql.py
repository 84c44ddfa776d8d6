"""Reference SQL (DuckDB dialect) for the sales reports, over clean lines.

Each constant states what a report returns, with the default selection (no
region or category filter). Tests run them in DuckDB and compare with the
Spark plans.
"""

from __future__ import annotations


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Load times are returned as plain UTC timestamps (no zone attached).
CLEAN_LINES = f"""
SELECT line_id, order_code, line_no, order_date, ship_date, ship_mode, customer_code, customer_name,
       segment, city, region, product_code, category, sub_category, product_name, {_nan('sales')},
       quantity, discount, {_nan('profit')}, make_timestamp(epoch_us(loaded_at)) AS loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS rn FROM order_lines) WHERE rn = 1
"""

_CLEAN = f"WITH clean AS ({CLEAN_LINES})\n"

FILTERED_LINES = _CLEAN + """
SELECT line_id, order_code, order_date, customer_code, segment, region, category, sales, quantity, profit
FROM clean
"""

FILTER_DOMAINS = _CLEAN + """
SELECT DISTINCT 'region' AS dimension, region AS value FROM clean
UNION
SELECT DISTINCT 'category', category FROM clean
"""

KPIS = _CLEAN + """
SELECT coalesce(sum(sales), 0.0) AS total_sales, coalesce(sum(profit), 0.0) AS total_profit,
       count(*) AS orders
FROM clean
"""

KPI_LABELS = f"""
WITH k AS ({KPIS})
SELECT '$' || format('{{:,.0f}}', total_sales) AS sales_label,
       '$' || format('{{:,.0f}}', total_profit) AS profit_label,
       CAST(orders AS VARCHAR) AS orders_label
FROM k
"""

DAILY_TREND = _CLEAN + """
SELECT order_date, coalesce(sum(sales), 0.0) AS sales FROM clean WHERE order_date IS NOT NULL GROUP BY 1
"""

BY_CATEGORY = _CLEAN + """
SELECT category, coalesce(sum(sales), 0.0) AS sales FROM clean WHERE category IS NOT NULL GROUP BY 1
"""

PROFIT_BY_SEGMENT = _CLEAN + """
, s AS (SELECT segment, coalesce(sum(profit), 0.0) AS profit FROM clean WHERE segment IS NOT NULL GROUP BY 1)
SELECT segment, profit,
       CASE WHEN profit >= 0 AND sum(CASE WHEN profit >= 0 THEN profit END) OVER () <> 0
            THEN profit / sum(CASE WHEN profit >= 0 THEN profit END) OVER () END AS share
FROM s
"""


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN count({a}) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
            f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


_NUM = "SELECT sales, profit, CAST(quantity AS DOUBLE) AS quantity FROM clean"
CORRELATION = _CLEAN + f", n AS ({_NUM})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_corr(a, b)} AS r FROM n"
    for a in ("sales", "profit", "quantity") for b in ("sales", "profit", "quantity"))

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

MONTHLY_PIVOT = _CLEAN + "SELECT year, " + ", ".join(
    f"max(CASE WHEN month = {i + 1} THEN sales END) AS {m}" for i, m in enumerate(_MONTHS)) + """
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, month(order_date) AS month,
             coalesce(sum(sales), 0.0) AS sales
      FROM clean WHERE order_date IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""

MONTHLY_REGION = _CLEAN + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, region,
       coalesce(sum(sales), 0.0) AS sales, coalesce(sum(profit), 0.0) AS profit, count(*) AS lines
FROM clean WHERE order_date IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2, 3
"""

YEARLY_SEGMENT_CATEGORY = _CLEAN + """
SELECT CAST(year(order_date) AS INTEGER) AS year, segment, category,
       coalesce(sum(sales), 0.0) AS sales, coalesce(sum(profit), 0.0) AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CASE WHEN coalesce(sum(sales), 0.0) <> 0 THEN coalesce(sum(profit), 0.0) / sum(sales) END AS margin
FROM clean WHERE order_date IS NOT NULL AND segment IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2, 3
"""

CUSTOMER_TOTALS = _CLEAN + """
SELECT customer_code, count(DISTINCT order_code) AS orders, count(*) AS lines,
       coalesce(sum(sales), 0.0) AS sales, coalesce(sum(profit), 0.0) AS profit,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM clean GROUP BY 1
"""

TOP_PRODUCTS = _CLEAN + """
, p AS (SELECT category, product_code, coalesce(sum(sales), 0.0) AS sales, min(product_name) AS product_name
        FROM clean WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT category, CAST(rank AS INTEGER) AS rank, product_code, product_name, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY sales DESC, product_code) AS rank FROM p)
WHERE rank <= 10
"""

ORDER_TOTALS = _CLEAN + """
SELECT order_code, min(customer_code) AS customer_code, min(order_date) AS order_date, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       coalesce(sum(sales), 0.0) AS sales, coalesce(sum(profit), 0.0) AS profit
FROM clean GROUP BY 1
"""

LOSS_SHARE = _CLEAN + """
SELECT segment, category, count(*) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines,
       coalesce(sum(profit) FILTER (WHERE profit < 0), 0.0) AS loss,
       (count(*) FILTER (WHERE profit < 0)) / count(*) AS loss_share
FROM clean WHERE segment IS NOT NULL AND category IS NOT NULL AND profit IS NOT NULL
GROUP BY 1, 2
"""

SHIP_DELAY = _CLEAN + """
SELECT ship_mode, year, count(*) AS orders, avg(delay) AS mean_delay, CAST(max(delay) AS INTEGER) AS max_delay
FROM (SELECT ship_mode, order_code, CAST(year(min(order_date)) AS INTEGER) AS year,
             max(ship_date) - min(order_date) AS delay
      FROM clean WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""

RETURNS_SUMMARY = _CLEAN + """
SELECT CAST(year(order_date) AS INTEGER) AS year, category, count(*) AS return_lines,
       0.0 - coalesce(sum(sales), 0.0) AS returned_sales, CAST(-sum(quantity) AS BIGINT) AS returned_units
FROM clean WHERE order_date IS NOT NULL AND category IS NOT NULL AND quantity < 0
GROUP BY 1, 2
"""

LATE_LOADS = _CLEAN + """
, l AS (SELECT *, (DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER)) - order_date > 30
                  AS late
        FROM clean WHERE order_date IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       coalesce(sum(sales) FILTER (WHERE late), 0.0) AS late_sales
FROM l GROUP BY 1, 2
"""

REGION_SPELLING = _CLEAN + """
, v AS (SELECT region, count(*) AS lines, strip_accents(lower(trim(region))) AS folded
        FROM clean WHERE region IS NOT NULL GROUP BY region)
SELECT folded, region, lines FROM (SELECT *, count(*) OVER (PARTITION BY folded) AS n FROM v) WHERE n > 1
"""

REGION_FOLDED_TOTALS = _CLEAN + """
, v AS (SELECT region, sum(sales) AS s, sum(profit) AS p, count(*) AS n,
               strip_accents(lower(trim(region))) AS folded
        FROM clean WHERE region IS NOT NULL GROUP BY region)
SELECT folded, coalesce(sum(s), 0.0) AS sales, coalesce(sum(p), 0.0) AS profit,
       CAST(sum(n) AS BIGINT) AS lines, count(*) AS spellings
FROM v GROUP BY folded
"""

RUNNING_TOTAL = _CLEAN + """
, d AS (SELECT region, order_date, coalesce(sum(sales), 0.0) AS sales
        FROM clean WHERE order_date IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2)
SELECT region, order_date, sales,
       sum(sales) OVER (PARTITION BY region, year(order_date) ORDER BY order_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_to_date
FROM d
"""

DAILY_TOTALS = _CLEAN + """
SELECT order_date, coalesce(sum(sales), 0.0) AS sales, count(*) AS lines
FROM clean WHERE order_date IS NOT NULL GROUP BY 1
"""

QUERIES = {
    "sales_report_refresh": KPIS,
    "order_lines_clean": CLEAN_LINES,
    "sales_filtered_lines": FILTERED_LINES,
    "sales_filter_domains": FILTER_DOMAINS,
    "sales_kpis": KPIS,
    "sales_kpi_labels": KPI_LABELS,
    "sales_daily_trend": DAILY_TREND,
    "sales_by_category": BY_CATEGORY,
    "profit_by_segment": PROFIT_BY_SEGMENT,
    "sales_correlation": CORRELATION,
    "sales_monthly_by_region_pivot": MONTHLY_PIVOT,
    "sales_monthly_region": MONTHLY_REGION,
    "sales_yearly_segment_category": YEARLY_SEGMENT_CATEGORY,
    "sales_customer_totals": CUSTOMER_TOTALS,
    "sales_top_products": TOP_PRODUCTS,
    "sales_order_totals": ORDER_TOTALS,
    "sales_loss_share": LOSS_SHARE,
    "sales_ship_delay": SHIP_DELAY,
    "sales_returns_summary": RETURNS_SUMMARY,
    "sales_late_loads": LATE_LOADS,
    "sales_region_spelling": REGION_SPELLING,
    "sales_region_folded_totals": REGION_FOLDED_TOTALS,
    "sales_running_total": RUNNING_TOTAL,
}
