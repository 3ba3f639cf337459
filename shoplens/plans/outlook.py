"""Jobs for planning and reporting: forecast, revenue cube, rolling buyers, text summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, cube, daily_buyers, forecast, summary, value
from shoplens.sources import tables
from shoplens.sources.workspace import run_dir


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next quarter's revenue per category and month, with a back-test on the last quarter."""
    return forecast.revenue_forecast(tables.order_lines(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, margin, orders and buyers by month, category and region with every subtotal."""
    return cube.revenue_cube(tables.order_lines(spark, data_dir))


def rolling_active_buyers(spark: SparkSession, data_dir: str, days: int = 90, parent: str | None = None) -> DataFrame:
    """Active buyers of the last ``days`` days for every day, from stored daily summaries."""
    path = f"{run_dir(spark, 'rolling_active_buyers', parent)}/daily_buyers"
    daily_buyers.add_lines(tables.order_lines(spark, data_dir), path)
    return daily_buyers.rolling_active_buyers(daily_buyers.stored_summaries(spark, path), days)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each buyer will spend in the next 90 days, with a back-test on the last 90."""
    return value.customer_value_forecast(tables.order_lines(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that orders hold together, for cross-selling."""
    return baskets.bought_together(tables.order_lines(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven lines of text about the data: size, span, revenue, churn rate."""
    return summary.run_summary(tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir))


REVENUE_CUBE_SQL = """
WITH kept AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, region, order_id, customer_id, revenue, margin_pct FROM order_lines)
SELECT CASE grouping(month, category, region) WHEN 0 THEN 'month+category+region' WHEN 1 THEN 'month+category' WHEN 2 THEN 'month+region' WHEN 3 THEN 'month'
         WHEN 4 THEN 'category+region' WHEN 5 THEN 'category' WHEN 6 THEN 'region' ELSE 'total' END AS level,
       month, category, region, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(revenue * margin_pct), 0) AS margin, count(*) AS lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM kept GROUP BY CUBE (month, category, region)"""
BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, lower(trim(category)) AS category FROM order_lines WHERE category IS NOT NULL),
sizes AS (SELECT category, count(*) AS n FROM held GROUP BY ALL)
SELECT a.category, b.category AS other_category, count(*) AS orders_both, count(*) / any_value(x.n) AS confidence,
       count(*) / any_value(x.n) / (any_value(y.n) / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.category != b.category JOIN sizes x ON x.category = a.category JOIN sizes y ON y.category = b.category
GROUP BY a.category, b.category"""
RUN_SUMMARY_SQL = """
WITH sales AS (SELECT count(*) AS n, count(DISTINCT order_id) AS orders, coalesce(sum(revenue), 0) AS revenue, min(order_date) AS a, max(order_date) AS b FROM order_lines),
people AS (SELECT DISTINCT customer_id, signup_date FROM shoppers),
buyers AS (SELECT customer_id, max(order_date) AS last_order FROM order_lines GROUP BY ALL),
eligible AS (SELECT b + 1 - last_order > 90 AS churned FROM people JOIN buyers USING (customer_id), sales WHERE b + 1 - signup_date >= 90)
SELECT 1 AS position, 'Customers: ' || count(*) AS line FROM people
UNION ALL SELECT 2, 'Transactions (line items): ' || n FROM sales
UNION ALL SELECT 3, 'Unique orders: ' || orders FROM sales
UNION ALL SELECT 4, 'Date range: ' || a || ' to ' || b FROM sales
UNION ALL SELECT 5, format('Total revenue: ₹{:,} | Orders: {:,} | AOV: ₹{:,}', CAST(round_even(revenue, 0) AS BIGINT), orders, CAST(round_even(revenue / orders, 0) AS BIGINT)) FROM sales
UNION ALL SELECT 6, 'Eligible customers for churn modeling: ' || count(*) FROM eligible
UNION ALL SELECT 7, format('Churn rate: {:.2f}%', 100 * avg(CAST(churned AS INTEGER))) FROM eligible"""
