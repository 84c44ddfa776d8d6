"""Reference SQL (DuckDB dialect) for the zone, country, capacity, retention and product-pair reports."""

from __future__ import annotations

from daybook.plans.energy_sql import CURRENT_READINGS, SPIKE_DAYS, ZONE_DAILY_TOTALS
from daybook.plans.sales_sql import CLEAN_LINES

CAPACITY_FACTORS = f"""
WITH cur AS ({CURRENT_READINGS}), days AS (
  SELECT site_id, day, 'wind' AS source, wind AS gwh, wind_capacity_mw AS mw FROM cur JOIN sites USING (site_id)
  UNION ALL
  SELECT site_id, day, 'solar', solar, solar_capacity_mw FROM cur JOIN sites USING (site_id))
SELECT site_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, source,
       CAST(count(*) AS INTEGER) AS days, sum(gwh) AS output_gwh, count(*) * max(mw) * 24 / 1000 AS possible_gwh,
       sum(gwh) / (count(*) * max(mw) * 24 / 1000) AS factor
FROM days WHERE gwh IS NOT NULL AND mw > 0 GROUP BY 1, 2, 3, 4
"""

LATE_DELIVERIES_LOCAL = """
WITH first AS (
  SELECT DISTINCT reading_id, site_id, day, received_at
  FROM (SELECT reading_id, site_id, day, received_at, revision FROM energy_daily
        UNION ALL SELECT reading_id, site_id, day, received_at, revision FROM energy_trial)
  WHERE revision = 1),
delays AS (
  SELECT f.site_id, CAST(year(f.day) AS INTEGER) AS year,
         CAST(make_timestamp(epoch_us(received_at) + 3600000000 * coalesce(CAST(substr(time_zone, 4) AS BIGINT), 0)) AS DATE)
           - f.day AS delay
  FROM first f LEFT JOIN sites s USING (site_id) LEFT JOIN zones z ON z.zone_id = s.zone_id)
SELECT site_id, year, count(*) AS readings, count(*) FILTER (delay > 7) AS late, CAST(max(delay) AS INTEGER) AS max_delay
FROM delays GROUP BY 1, 2
"""

ZONE_MIX_SHARES = f"""
WITH means AS (
  SELECT zone_id, CAST(year(day) AS INTEGER) AS year, avg(consumption) AS c, avg(wind) AS w, avg(solar) AS s
  FROM ({ZONE_DAILY_TOTALS}) GROUP BY 1, 2),
slices AS (
  SELECT zone_id, year, 'Wind' AS label, CAST(printf('%.2f', w) AS DOUBLE) AS value FROM means
  UNION ALL SELECT zone_id, year, 'Solar', CAST(printf('%.2f', s) AS DOUBLE) FROM means
  UNION ALL SELECT zone_id, year, 'Other', greatest(0, coalesce(CAST(printf('%.2f', c - w - s) AS DOUBLE), 0)) FROM means),
totals AS (SELECT *, sum(value) FILTER (value >= 0) OVER (PARTITION BY zone_id, year) AS total FROM slices)
SELECT zone_id, year, label, value, CASE WHEN value >= 0 AND total <> 0 THEN value / total END AS share FROM totals
"""

LOW_RENEWABLE_SPELLS = f"""
WITH low AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY zone_id ORDER BY day) AS INTEGER) AS run
  FROM ({ZONE_DAILY_TOTALS}) WHERE consumption > 0 AND (wind + solar) / consumption < 0.1)
SELECT zone_id, zone_code, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       sum(consumption) AS consumption, sum(wind + solar) AS renewables, sum(wind + solar) / sum(consumption) AS share
FROM low GROUP BY zone_id, zone_code, run
"""


def _cell(value: str) -> str:
    return f"coalesce(replace(printf('%.3f', {value}), '-0.000', '0.000'), '')"


COUNTRY_DAILY_FILES = f"""
WITH cur AS ({CURRENT_READINGS}), days AS (
  SELECT country_code, day, sum(consumption) AS c, sum(wind) AS w, sum(solar) AS s
  FROM cur JOIN sites USING (site_id) JOIN zones ON zones.zone_id = sites.zone_id GROUP BY 1, 2)
SELECT DISTINCT country_code, 1 AS line_no, 'Date,Consumption,Wind,Solar,Wind+Solar' AS line FROM days
UNION ALL
SELECT country_code, CAST(1 + row_number() OVER (PARTITION BY country_code ORDER BY day) AS INTEGER),
       strftime(day, '%Y-%m-%d') || ',' || {_cell('c')} || ',' || {_cell('w')} || ',' || {_cell('s')} || ',' || {_cell('w + s')}
FROM days
"""

CUSTOMER_RETENTION = f"""
WITH lines AS (
  SELECT coalesce('=' || customer_code, '') AS customer, CAST(year(order_date) AS INTEGER) AS year, sales
  FROM ({CLEAN_LINES}) WHERE order_date IS NOT NULL),
firsts AS (SELECT customer, min(year) AS cohort FROM lines GROUP BY 1),
cohorts AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1),
years AS (SELECT CAST(unnest(range((SELECT min(year) FROM lines), (SELECT max(year) + 1 FROM lines))) AS INTEGER) AS year)
SELECT c.cohort, y.year, c.customers, count(DISTINCT l.customer) AS active, coalesce(sum(l.sales), 0) AS sales,
       count(DISTINCT l.customer) / c.customers AS retention
FROM cohorts c JOIN years y ON y.year >= c.cohort
LEFT JOIN (SELECT * FROM lines JOIN firsts USING (customer)) l ON l.cohort = c.cohort AND l.year = y.year
GROUP BY 1, 2, 3
"""

PRODUCT_PAIRS = f"""
WITH bought AS (
  SELECT DISTINCT order_code, product_code FROM ({CLEAN_LINES})
  WHERE order_code IS NOT NULL AND coalesce(quantity, 0) >= 0),
held AS (SELECT product_code, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS orders
  FROM bought a JOIN bought b ON a.order_code = b.order_code AND a.product_code < b.product_code GROUP BY 1, 2)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_code) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN held a ON a.product_code = product_a JOIN held b ON b.product_code = product_b
"""

ZONE_STORAGE_NEED = f"""
WITH days AS (
  SELECT zone_id, zone_code, day, consumption AS c, wind + solar AS r FROM ({ZONE_DAILY_TOTALS}) t
  WHERE consumption IS NOT NULL AND wind + solar IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ({SPIKE_DAYS}) p JOIN sites s USING (site_id) WHERE s.zone_id = t.zone_id AND p.day = t.day)),
sums AS (
  SELECT d.*, n, k, m, sum(c - k * r) OVER (PARTITION BY zone_id ORDER BY day) AS p FROM days d JOIN (
    SELECT zone_id, count(*) AS n, sum(c) / sum(r) AS k, avg(c) AS m FROM days GROUP BY 1 HAVING sum(c) > 0 AND sum(r) > 0) USING (zone_id)),
edges AS (SELECT *, coalesce(lag(p) OVER (PARTITION BY zone_id ORDER BY day), 0) AS b FROM sums),
worst AS (
  SELECT a.zone_id, a.zone_code, a.n, a.k, a.m, a.day AS first_day, z.day AS last_day, z.p - a.b AS need
  FROM edges a JOIN edges z ON a.zone_id = z.zone_id AND a.day <= z.day
  QUALIFY row_number() OVER (PARTITION BY a.zone_id ORDER BY round(z.p - a.b, 9) DESC, a.day, z.day) = 1)
SELECT zone_id, zone_code, n AS days, k AS scale, CASE WHEN need >= 0.001 THEN need ELSE 0 END AS storage_gwh,
       CASE WHEN need >= 0.001 THEN need ELSE 0 END / m AS storage_days,
       CASE WHEN need >= 0.001 THEN first_day END AS first_day, CASE WHEN need >= 0.001 THEN last_day END AS last_day
FROM worst
"""

_PUBLISHED = CURRENT_READINGS.replace("FROM energy_daily", """FROM energy_daily
  WHERE epoch_us(received_at) <= epoch_us(make_timestamp(year(day) + 1, 1, 1, 0, 0, 0) + INTERVAL 31 DAY)""")
REPORT_RESTATEMENT = f"""
WITH days AS (
  SELECT c.site_id, CAST(year(c.day) AS INTEGER) AS year, unnest(['consumption', 'wind', 'solar']) AS measure,
         unnest([p.consumption, p.wind, p.solar]) AS old, unnest([c.consumption, c.wind, c.solar]) AS new
  FROM ({CURRENT_READINGS}) c LEFT JOIN ({_PUBLISHED}) p ON p.site_id = c.site_id AND p.day = c.day)
SELECT site_id, year, measure, round_even(avg(old) * 100, 0) / 100 AS published, round_even(avg(new) * 100, 0) / 100 AS current,
       round_even(avg(new) * 100, 0) / 100 - round_even(avg(old) * 100, 0) / 100 AS change,
       count(*) FILTER (old IS NULL) AS new_days, count(*) FILTER (old IS NOT NULL AND old IS DISTINCT FROM new) AS changed_days
FROM days WHERE old IS NOT NULL OR new IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_SCORES = f"""
WITH figures AS (
  SELECT customer_code, max(order_date) AS last, count(DISTINCT order_code) AS orders, coalesce(sum(sales), 0) AS sales
  FROM ({CLEAN_LINES}) WHERE order_date IS NOT NULL GROUP BY 1)
SELECT customer_code, CAST((SELECT max(last) FROM figures) - last AS INTEGER) AS days_since, orders, sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(sales, 2)) - 1) // count(*) OVER () AS INTEGER) AS value
FROM figures
"""

NEXT_PRODUCTS = f"""
WITH bought AS (SELECT * FROM ({CLEAN_LINES}) WHERE coalesce(quantity, 0) >= 0),
held AS (SELECT DISTINCT order_code, product_code FROM bought), has AS (SELECT DISTINCT customer_code, product_code FROM bought),
pairs AS (SELECT a.product_code AS one, b.product_code AS two, count(*) AS n
          FROM held a JOIN held b ON a.order_code = b.order_code AND a.product_code <> b.product_code GROUP BY 1, 2),
scored AS (SELECT customer_code, two AS product_code, CAST(sum(n) AS BIGINT) AS score FROM has JOIN pairs ON one = product_code GROUP BY 1, 2)
SELECT customer_code, CAST(row_number() OVER (PARTITION BY customer_code ORDER BY score DESC, product_code) AS INTEGER) AS place, product_code, score
FROM scored ANTI JOIN has USING (customer_code, product_code)
QUALIFY place <= 10
"""

QUERIES = {
    "zone_storage_need": ZONE_STORAGE_NEED,
    "energy_report_restatement": REPORT_RESTATEMENT,
    "sales_customer_scores": CUSTOMER_SCORES,
    "sales_next_products": NEXT_PRODUCTS,
    "energy_capacity_factors": CAPACITY_FACTORS,
    "energy_late_deliveries_local": LATE_DELIVERIES_LOCAL,
    "zone_mix_shares": ZONE_MIX_SHARES,
    "zone_low_renewable_spells": LOW_RENEWABLE_SPELLS,
    "country_daily_files": COUNTRY_DAILY_FILES,
    "sales_customer_retention": CUSTOMER_RETENTION,
    "sales_product_pairs": PRODUCT_PAIRS,
}
