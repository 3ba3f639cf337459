"""Enrichment and display jobs: price clamp, season index, amount labels, approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import approx as ops_approx
from shoplens.operators import enrich as ops
from shoplens.operators import rfm as ops_rfm
from shoplens.sources import tables


def price_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's unit price clamped into its category's allowed band."""
    return ops.price_clamp(tables.order_lines(spark, data_dir), tables.category_terms(spark, data_dir))


def price_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, lines priced outside the allowed band and the revenue they carry."""
    return ops.price_band_audit(tables.order_lines(spark, data_dir), tables.category_terms(spark, data_dir))


def repeat_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, exact repeated lines and the revenue they add (double-ingestion check)."""
    return ops.repeat_line_audit(tables.order_lines(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and category spellings with their canonical form, lines and revenue."""
    return ops.spelling_variants(tables.order_lines(spark, data_dir))


def season_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal demand index of every order day."""
    return ops.season_by_day(tables.order_lines(spark, data_dir))


def amount_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and digit-grouped labels of each category's revenue."""
    return ops.amount_labels(tables.order_lines(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders and buyers per month and overall."""
    return ops_approx.approx_distinct_counts(tables.order_lines(spark, data_dir))


def approx_monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per month on a dense month axis."""
    return ops_approx.approx_monthly_active_buyers(tables.order_lines(spark, data_dir))


def approx_rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quintile edges of buyer recency and spend."""
    return ops_approx.approx_quintile_edges(ops_rfm.rfm_base(tables.order_lines(spark, data_dir)))


PRICE_CLAMP_SQL = """
WITH c AS (
  SELECT l.order_id, l.category, l.unit_price, t.margin_pct AS term_margin_pct,
         CASE WHEN l.unit_price IS NULL OR t.price_min IS NULL THEN NULL
              ELSE CAST(round(least(greatest(l.unit_price, 0.8 * t.price_min), 1.3 * t.price_max), 2)
                        AS DECIMAL(18,2)) END AS clamped_price
  FROM order_lines l LEFT JOIN category_terms t ON l.category = t.category)
SELECT order_id, category, unit_price, term_margin_pct, clamped_price, clamped_price <> unit_price AS was_clamped
FROM c
"""
SEASON_INDEX_SQL = """
SELECT order_date, CAST(dayofyear(order_date) AS INTEGER) AS day_of_year,
       (1 + 0.15 * sin(2 * pi() * (dayofyear(order_date) - 80) / 365))
       * CASE WHEN dayofyear(order_date) BETWEEN 278 AND 319 THEN 2.4
              WHEN dayofyear(order_date) <= 10 THEN 1.6 ELSE 1.0 END AS season_index,
       dayofyear(order_date) BETWEEN 278 AND 319 AS festive
FROM (SELECT DISTINCT order_date FROM order_lines)
"""
AMOUNT_LABELS_SQL = """
WITH c AS (SELECT category, CAST(round_even(coalesce(sum(revenue), 0), 0) AS BIGINT) AS v
           FROM order_lines WHERE category IS NOT NULL GROUP BY category),
t AS (SELECT category, v, CAST(v AS VARCHAR) AS d FROM c)
SELECT category, v AS amount,
       '₹' || CASE
         WHEN v >= 10000000 THEN printf('%.2f', CAST(round(CAST(v AS DECIMAL(38,2)) / 10000000, 2) AS DOUBLE)) || 'Cr'
         WHEN v >= 100000 THEN printf('%.2f', CAST(round(CAST(v AS DECIMAL(38,2)) / 100000, 2) AS DOUBLE)) || 'L'
         WHEN v >= 1000 THEN printf('%.1f', CAST(round(CAST(v AS DECIMAL(38,2)) / 1000, 1) AS DOUBLE)) || 'K'
         ELSE d END AS compact_label,
       CASE WHEN length(d) <= 3 THEN d
            ELSE reverse(rtrim(regexp_replace(reverse(left(d, length(d) - 3)), '(\\d\\d)', '\\1,', 'g'), ','))
                 || ',' || right(d, 3) END AS grouped_label
FROM t
"""
PRICE_BAND_AUDIT_SQL = """
SELECT l.category, count(*) AS lines,
       count_if(l.unit_price < 0.8 * t.price_min) AS lines_below,
       count_if(l.unit_price > 1.3 * t.price_max) AS lines_above,
       coalesce(sum(CASE WHEN l.unit_price < 0.8 * t.price_min OR l.unit_price > 1.3 * t.price_max
                         THEN l.revenue END), 0) AS revenue_outside
FROM order_lines l JOIN category_terms t ON l.category = t.category
GROUP BY l.category
"""
REPEAT_LINE_AUDIT_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL HAVING count(*) > 1)
SELECT order_id, CAST(sum(copies - 1) AS BIGINT) AS extra_lines,
       coalesce(sum(revenue * (copies - 1)), 0) AS extra_revenue
FROM c GROUP BY order_id
"""
SPELLING_VARIANTS_SQL = """
SELECT 'region' AS field, region AS value, lower(trim(region)) AS canonical, count(*) AS lines,
       coalesce(sum(revenue), 0) AS revenue
FROM order_lines WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'category', category, lower(trim(category)), count(*), coalesce(sum(revenue), 0)
FROM order_lines WHERE category IS NOT NULL GROUP BY category
"""
