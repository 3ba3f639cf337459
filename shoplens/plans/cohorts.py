"""Cohort jobs: offsets, activity, retention on both bases, the grid and its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cohorts as ops
from shoplens.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    lines = tables.order_lines(spark, data_dir)
    listed = ops.listed_shoppers(tables.shoppers(spark, data_dir))
    return lines, listed


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, listed = _inputs(spark, data_dir)
    return ops.retention_view(ops.cohort_retention(ops.cohort_activity(lines, listed)))


def cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed shopper's order with signup cohort, order month and offset."""
    return ops.cohort_index(*_inputs(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying shoppers per cohort and offset."""
    return ops.cohort_activity(*_inputs(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per cell over the cohort's buyers at the first observed offset."""
    return ops.cohort_retention(ops.cohort_activity(*_inputs(spark, data_dir)))


def cohort_retention_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per cell over all shoppers who signed up in the cohort month."""
    lines, listed = _inputs(spark, data_dir)
    return ops.cohort_retention_signups(ops.cohort_activity(lines, listed), listed)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide cohort table, one column per month offset."""
    return ops.cohort_matrix(ops.cohort_activity(*_inputs(spark, data_dir)))


def retention_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed 12 x 7 retention grid, gaps as 0."""
    return _view(spark, data_dir)


def cohort_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention grid as report arrays."""
    return ops.cohort_section(_view(spark, data_dir))


def retention_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each grid cell."""
    return ops.retention_labels(_view(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups per month and how many of them ever bought."""
    return ops.cohort_sizes(*_inputs(spark, data_dir))


def monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and first-time buyers per month on a dense month axis."""
    return ops.monthly_active_buyers(tables.order_lines(spark, data_dir))


COHORT_CELLS_CTE = """
listed AS (SELECT DISTINCT customer_id, signup_date FROM shoppers),
bm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
       FROM order_lines),
cells AS (
  SELECT CAST(date_trunc('month', l.signup_date) AS DATE) AS cohort_month,
         CAST(12 * (year(bm.order_month) - year(l.signup_date))
              + (month(bm.order_month) - month(l.signup_date)) AS INTEGER) AS cohort_index,
         count(*) AS active_customers
  FROM bm JOIN listed l USING (customer_id) GROUP BY 1, 2),
ret AS (
  SELECT c.*, b.active_customers AS base,
         round_even(CAST(c.active_customers AS DOUBLE) / b.active_customers * 1000, 0) / 1000 AS retention
  FROM cells c LEFT JOIN cells b
    ON b.cohort_month = c.cohort_month AND b.cohort_index = (SELECT min(cohort_index) FROM cells)),
view AS (
  SELECT ca.cohort_month, oa.cohort_index, coalesce(r.retention, 0) AS retention
  FROM (SELECT DISTINCT cohort_month FROM cells ORDER BY 1 LIMIT 12) ca
  CROSS JOIN (SELECT DISTINCT cohort_index FROM cells ORDER BY 1 LIMIT 7) oa
  LEFT JOIN ret r ON r.cohort_month = ca.cohort_month AND r.cohort_index = oa.cohort_index)
"""

COHORT_INDEX_SQL = """
WITH listed AS (SELECT DISTINCT customer_id, signup_date FROM shoppers),
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date
      FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.customer_id, CAST(date_trunc('month', l.signup_date) AS DATE) AS cohort_month,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       CAST(12 * (year(o.order_date) - year(l.signup_date))
            + (month(o.order_date) - month(l.signup_date)) AS INTEGER) AS cohort_index
FROM o JOIN listed l USING (customer_id)
"""
COHORT_ACTIVITY_SQL = f"WITH {COHORT_CELLS_CTE} SELECT * FROM cells"
COHORT_RETENTION_SQL = f"WITH {COHORT_CELLS_CTE} SELECT * FROM ret"
COHORT_RETENTION_SIGNUPS_SQL = f"""WITH {COHORT_CELLS_CTE},
su AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS signups
       FROM listed GROUP BY 1)
SELECT c.cohort_month, c.cohort_index, c.active_customers, su.signups,
       round_even(CAST(c.active_customers AS DOUBLE) / su.signups * 1000, 0) / 1000 AS retention
FROM cells c LEFT JOIN su USING (cohort_month)"""
RETENTION_VIEW_SQL = f"WITH {COHORT_CELLS_CTE} SELECT * FROM view"
RETENTION_LABELS_SQL = f"""WITH {COHORT_CELLS_CTE}
SELECT strftime(cohort_month, '%Y-%m') AS cohort_label, 'M' || cohort_index AS offset_label,
       CASE WHEN retention = 0 THEN '–'
            ELSE CAST(CAST(round(CAST(retention AS DECIMAL(38,10)) * 100, 0) AS BIGINT) AS VARCHAR) || '%'
       END AS cell_label
FROM view"""
COHORT_SIZES_SQL = """
WITH listed AS (SELECT DISTINCT customer_id, signup_date FROM shoppers),
b AS (SELECT DISTINCT customer_id FROM order_lines)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS signups,
       count(b.customer_id) AS buyers
FROM listed LEFT JOIN b USING (customer_id) GROUP BY 1
"""
MONTHLY_ACTIVE_BUYERS_SQL = """
WITH spine AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min(date_trunc('month', order_date)) lo, max(date_trunc('month', order_date)) hi
        FROM order_lines) b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)),
bm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
       FROM order_lines),
a AS (SELECT month, count(*) AS active_buyers FROM bm GROUP BY 1),
f AS (SELECT month, count(*) AS new_buyers
      FROM (SELECT customer_id, min(month) AS month FROM bm GROUP BY 1) GROUP BY 1)
SELECT spine.month, coalesce(a.active_buyers, 0) AS active_buyers,
       coalesce(f.new_buyers, 0) AS new_buyers
FROM spine LEFT JOIN a USING (month) LEFT JOIN f USING (month) ORDER BY 1
"""
COHORT_SECTION_SQL = f"""WITH {COHORT_CELLS_CTE},
rows AS (SELECT cohort_month, list(retention ORDER BY cohort_index) AS r FROM view GROUP BY cohort_month)
SELECT (SELECT list(strftime(cohort_month, '%Y-%m') ORDER BY cohort_month) FROM rows) AS cohorts,
       (SELECT list(DISTINCT cohort_index ORDER BY cohort_index) FROM view) AS months,
       (SELECT list(r ORDER BY cohort_month) FROM rows) AS matrix"""
