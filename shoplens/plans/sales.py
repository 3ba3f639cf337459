"""Sales jobs: line revenue, order rollups, monthly series, rankings, KPIs, profile.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the test suite runs them on DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import orders as ops_orders
from shoplens.operators import sales as ops_sales
from shoplens.sources import tables


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's revenue recomputed from price, quantity and discount, beside the stored one."""
    lines = tables.order_lines(spark, data_dir)
    return ops_orders.with_line_revenue(lines).select(
        "order_id", "customer_id", "order_date", "unit_price", "quantity", "discount_pct",
        "revenue", "line_revenue",
    )


LINE_REVENUE_SQL = """
SELECT order_id, customer_id, order_date, unit_price, quantity, discount_pct, revenue,
       CAST(round(unit_price * quantity * (1 - discount_pct), 2) AS DECIMAL(18,2)) AS line_revenue
FROM order_lines
"""


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis date: the day after the latest order date."""
    return ops_orders.snapshot_date(tables.order_lines(spark, data_dir))


SNAPSHOT_DATE_SQL = """
SELECT CAST(max(order_date) + INTERVAL 1 DAY AS DATE) AS snapshot_date FROM order_lines
"""


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: buyer, date, region, value and line count."""
    return ops_orders.order_rollup(tables.order_lines(spark, data_dir))


ORDER_ROLLUP_SQL = """
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date,
       min(region) AS region, coalesce(sum(revenue), 0) AS order_value, count(*) AS n_lines
FROM order_lines GROUP BY order_id
"""


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: value, distinct categories and mean line discount."""
    return ops_orders.order_baskets(tables.order_lines(spark, data_dir))


ORDER_BASKETS_SQL = """
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date,
       coalesce(sum(revenue), 0) AS order_value, count(DISTINCT category) AS n_categories,
       avg(CAST(discount_pct AS DOUBLE)) AS avg_discount
FROM order_lines GROUP BY order_id
"""

_MONTH_SPINE_SQL = """
spine AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min(date_trunc('month', order_date)) lo, max(date_trunc('month', order_date)) hi
        FROM order_lines) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)
)"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, every month of the span, 0 when empty."""
    return ops_sales.monthly_revenue(tables.order_lines(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
WITH {_MONTH_SPINE_SQL},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS revenue
      FROM order_lines GROUP BY 1)
SELECT spine.month, coalesce(m.revenue, 0) AS revenue
FROM spine LEFT JOIN m USING (month) ORDER BY month
"""


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per calendar month, every month of the span, 0 when empty."""
    return ops_sales.monthly_orders(tables.order_lines(spark, data_dir))


MONTHLY_ORDERS_SQL = f"""
WITH {_MONTH_SPINE_SQL},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             count(DISTINCT order_id) AS orders
      FROM order_lines GROUP BY 1)
SELECT spine.month, coalesce(m.orders, 0) AS orders
FROM spine LEFT JOIN m USING (month) ORDER BY month
"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per stored category, largest first."""
    return ops_sales.category_revenue(tables.order_lines(spark, data_dir))


CATEGORY_REVENUE_SQL = """
SELECT category, coalesce(sum(revenue), 0) AS revenue FROM order_lines
WHERE category IS NOT NULL GROUP BY category ORDER BY revenue DESC, category
"""


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin amount (revenue x margin rate, summed) per category, largest first."""
    return ops_sales.category_margin(tables.order_lines(spark, data_dir))


CATEGORY_MARGIN_SQL = """
SELECT category, coalesce(sum(revenue * margin_pct), 0) AS margin_amount FROM order_lines
WHERE category IS NOT NULL GROUP BY category ORDER BY margin_amount DESC, category
"""


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per line delivery region, largest first."""
    return ops_sales.region_revenue(tables.order_lines(spark, data_dir))


REGION_REVENUE_SQL = """
SELECT region, coalesce(sum(revenue), 0) AS revenue FROM order_lines
WHERE region IS NOT NULL GROUP BY region ORDER BY revenue DESC, region
"""


def region_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per order region (smallest non-null line region), largest first."""
    return ops_sales.region_orders(ops_orders.order_rollup(tables.order_lines(spark, data_dir)))


REGION_ORDERS_SQL = """
SELECT region, count(*) AS orders
FROM (SELECT order_id, min(region) AS region FROM order_lines GROUP BY order_id)
WHERE region IS NOT NULL GROUP BY region ORDER BY orders DESC, region
"""


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, orders, shoppers on record and mean order value."""
    return ops_sales.kpis(tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir))


KPIS_SQL = """
SELECT l.total_revenue, l.total_orders, s.total_customers,
       CAST(l.total_revenue AS DOUBLE) / nullif(l.total_orders, 0) AS avg_order_value
FROM (SELECT coalesce(sum(revenue), 0) AS total_revenue, count(DISTINCT order_id) AS total_orders
      FROM order_lines) l,
     (SELECT count(DISTINCT customer_id) AS total_customers FROM shoppers) s
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, distinct orders, order date range and total revenue of the inputs."""
    return ops_sales.dataset_profile(
        tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir)
    )


DATASET_PROFILE_SQL = """
SELECT (SELECT count(*) FROM shoppers) AS shopper_rows, count(*) AS line_rows,
       count(DISTINCT order_id) AS distinct_orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, coalesce(sum(revenue), 0) AS total_revenue
FROM order_lines
"""


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders for every (region, category) pair on the lines."""
    return ops_sales.region_category_revenue(tables.order_lines(spark, data_dir))


REGION_CATEGORY_REVENUE_SQL = """
SELECT region, category, coalesce(sum(revenue), 0) AS revenue, count(DISTINCT order_id) AS orders
FROM order_lines WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region, category
"""


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, line count and mean discount per (month, category)."""
    return ops_sales.monthly_category_revenue(tables.order_lines(spark, data_dir))


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       coalesce(sum(revenue), 0) AS revenue, count(*) AS lines,
       avg(CAST(discount_pct AS DOUBLE)) AS avg_discount
FROM order_lines WHERE category IS NOT NULL GROUP BY 1, 2
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per order month and ingestion delay, to size a lateness allowance."""
    return ops_sales.late_arrival_profile(tables.order_lines(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(floor((epoch(ingested_at) - epoch(CAST(order_date AS TIMESTAMP))) / 86400) AS INTEGER) AS delay_days,
         count(*) AS lines, coalesce(sum(revenue), 0) AS revenue
  FROM order_lines GROUP BY 1, 2)
SELECT month, delay_days, lines, revenue, CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY month) AS share
FROM c
"""
