"""Jobs that make new data fit for analysis: import, repair and input checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import checks, imports, repair
from shoplens.sources import ingest, tables
from shoplens.sources.workspace import run_dir

LINE_COLUMNS = ["order_id", "line_no", "customer_id", "order_date", "region", "category", "unit_price", "quantity", "discount_pct", "revenue", "margin_pct"]


def import_shop_export(spark: SparkSession, data_dir: str, columns: Mapping[str, str] = imports.COLUMNS, parent: str | None = None) -> DataFrame:
    """Another shop's sales export as a line table that every job can read; lines that cannot count are set aside with the reason.

    ``columns`` names the export's own columns.  The new folder has the layout of
    a data folder, and the lines set aside are in ``quarantine`` there.
    """
    lines = imports.to_order_lines(tables.shop_export(spark, data_dir), tables.category_terms(spark, data_dir), columns)
    accepted, rejected = ingest.split_lines(lines)
    out = run_dir(spark, "import_shop_export", parent)
    ingest.write_parquet(rejected, f"{out}/quarantine")
    target = tables.table_path(out, "order_lines")
    ingest.write_parquet(accepted, target)
    return spark.read.schema(accepted.schema).parquet(target).select(LINE_COLUMNS)


def repair_order_lines(spark: SparkSession, data_dir: str, parent: str | None = None) -> DataFrame:
    """The line table with one spelling per category and what was missing filled in, written to a new folder."""
    mended = repair.repair_order_lines(tables.order_lines(spark, data_dir), tables.category_terms(spark, data_dir))
    out = run_dir(spark, "repair_order_lines", parent)
    ingest.write_parquet(mended, tables.table_path(out, "order_lines"))
    return tables.order_lines(spark, out)


def input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a data set breaks what the analyses assume."""
    return checks.input_checks(tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir))


IMPORT_SHOP_EXPORT_SQL = r"""
WITH newest AS (
  SELECT * FROM shop_export QUALIFY row_number() OVER (PARTITION BY invoice_no, line_no ORDER BY exported_at DESC, row_no DESC) = 1),
texts AS (
  SELECT *, trim(sold_on) AS d, replace(trim(list_price), ',', '') AS p, trim(units) AS u, trim(rebate) AS r, trim(product_group) AS category FROM newest),
read AS (
  SELECT 'ORD' || invoice_no AS order_id, line_no, 'CUST' || CASE WHEN client_no < 10000 THEN lpad(CAST(client_no AS VARCHAR), 5, '0') ELSE CAST(client_no AS VARCHAR) END AS customer_id,
         TRY_CAST(d[7:10] || '-' || d[4:5] || '-' || d[1:2] AS DATE) AS order_date, trim(store_region) AS region, category,
         TRY_CAST(p AS DECIMAL(18,2)) AS unit_price, TRY_CAST(u AS INTEGER) AS quantity,
         CAST(TRY_CAST(rtrim(r, '%') AS INTEGER) / 100 AS DECIMAL(4,2)) AS discount_pct
  FROM texts)
SELECT order_id, line_no, customer_id, order_date, region, read.category, unit_price, quantity, discount_pct,
       CAST(round(unit_price * CAST(quantity AS DECIMAL(10,0)) * (1 - discount_pct), 2) AS DECIMAL(18,2)) AS revenue, margin_pct
FROM read LEFT JOIN category_terms USING (category)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity >= 1"""
REPAIR_ORDER_LINES_SQL = """
WITH spelled AS (SELECT lower(trim(category)) AS key, min(category) AS name FROM category_terms GROUP BY ALL),
regions AS (SELECT order_id, min(region) AS other FROM order_lines GROUP BY ALL),
mended AS (
  SELECT o.* REPLACE (coalesce(name, category) AS category, coalesce(region, other) AS region,
    coalesce(revenue, CAST(round(unit_price * CAST(quantity AS DECIMAL(10,0)) * (1 - discount_pct), 2) AS DECIMAL(18,2))) AS revenue)
  FROM order_lines o LEFT JOIN spelled ON key = lower(trim(category)) LEFT JOIN regions USING (order_id))
SELECT m.* REPLACE (coalesce(m.margin_pct, t.margin_pct) AS margin_pct) FROM mended m LEFT JOIN category_terms t USING (category)"""
INPUT_CHECKS_SQL = """
WITH orders AS (
  SELECT count(DISTINCT customer_id) > 1 AS c, count(DISTINCT order_date) > 1 AS d, count(DISTINCT region) > 1 AS r FROM order_lines GROUP BY order_id),
people AS (SELECT customer_id, count(*) AS n, min(signup_date) AS signup FROM shoppers GROUP BY ALL)
SELECT 'one buyer' AS "check", count(*) AS checked, count(*) FILTER (c) AS failed FROM orders
UNION ALL SELECT 'one date', count(*), count(*) FILTER (d) FROM orders
UNION ALL SELECT 'one region', count(*), count(*) FILTER (r) FROM orders
UNION ALL SELECT 'unique shopper', count(*), count(*) FILTER (n > 1) FROM people
UNION ALL SELECT 'known buyer', count(*), count(*) FILTER (n IS NULL) FROM (SELECT DISTINCT customer_id FROM order_lines) LEFT JOIN people USING (customer_id)
UNION ALL SELECT 'not before signup', count(*), count(*) FILTER (order_date < signup) FROM order_lines JOIN people USING (customer_id)
UNION ALL SELECT 'complete line', count(*), count(*) - count(CASE WHEN region IS NOT NULL AND category IS NOT NULL AND unit_price IS NOT NULL AND discount_pct IS NOT NULL
    AND revenue IS NOT NULL AND margin_pct IS NOT NULL THEN 1 END) FROM order_lines
UNION ALL SELECT 'complete shopper', count(*), count(*) FILTER (segment_true IS NULL OR region IS NULL) FROM shoppers"""
