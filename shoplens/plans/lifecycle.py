"""Jobs on what buyers do over time: moves between segments, returns, score back-tests, campaign lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import campaigns, migration, returns
from shoplens.operators.rfm import rfm_segments
from shoplens.plans.segments import RFM_BASE_CTE
from shoplens.sources import publish, tables

MODEL_RUN = "forest_2025q4"


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per month and pair of former and new segment, to see who slips away and who comes back."""
    return migration.segment_migration(tables.order_lines(spark, data_dir))


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly churn gathered among the shoppers that each model run ranked riskiest."""
    return returns.risk_score_backtest(tables.risk_scores(spark, data_dir), tables.order_lines(spark, data_dir))


def inactivity_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers come back after so many days without an order."""
    return returns.inactivity_returns(tables.order_lines(spark, data_dir))


def campaign_audience(spark: SparkSession, data_dir: str, model_run: str = MODEL_RUN, parent: str | None = None) -> DataFrame:
    """Publish one list of buyers per campaign at a fixed place and return them.

    Later jobs read ``publish.newest(spark, publish.place(spark, "campaign_audience"))``,
    which has one folder per campaign.
    """
    lists = campaigns.campaign_audience(rfm_segments(tables.order_lines(spark, data_dir)), tables.risk_scores(spark, data_dir), model_run)
    where = publish.place(spark, "campaign_audience", parent)
    path = publish.publish(spark, where, lambda path: lists.write.partitionBy("campaign").parquet(path))
    return spark.read.schema(lists.schema).parquet(path).select(lists.columns)


SEGMENT_MIGRATION_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)) + INTERVAL 1 MONTH, max(order_date) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM order_lines),
base AS (
  SELECT month, customer_id, month - max(order_date) AS recency, count(DISTINCT order_id) AS frequency, coalesce(sum(revenue), 0) AS monetary
  FROM months JOIN order_lines ON order_date < month GROUP BY month, customer_id),
ranked AS (
  SELECT *, count(*) OVER w AS n, rank() OVER (PARTITION BY month ORDER BY recency) AS rr, rank() OVER (PARTITION BY month ORDER BY monetary) AS mr,
         row_number() OVER (PARTITION BY month ORDER BY frequency, customer_id) AS fr
  FROM base WINDOW w AS (PARTITION BY month)),
scored AS (
  SELECT month, customer_id, 6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (rr - 1) / (n - 1))) END AS r,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (fr - 1) / (n - 1))) END AS f,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5 * (mr - 1) / (n - 1))) END AS m
  FROM ranked),
named AS (
  SELECT month, customer_id, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
         WHEN r >= 4 AND f <= 2 THEN 'New / Promising' WHEN r <= 2 AND f >= 3 THEN 'At Risk' WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost'
         ELSE 'Needs Attention' END AS segment
  FROM scored)
SELECT x.month, coalesce(y.segment, 'No orders yet') AS from_segment, x.segment AS to_segment, count(*) AS buyers
FROM named x LEFT JOIN named y ON y.customer_id = x.customer_id AND y.month = x.month - INTERVAL 1 MONTH
GROUP BY ALL"""
RISK_SCORE_BACKTEST_SQL = """
WITH runs AS (
  SELECT model_run, max(scored_on) AS day FROM risk_scores GROUP BY ALL
  HAVING max(scored_on) + 90 <= (SELECT max(order_date) FROM order_lines)),
best AS (SELECT model_run, day, customer_id, max(score) AS score FROM risk_scores JOIN runs USING (model_run) WHERE score IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.customer_id = best.customer_id AND order_date BETWEEN day + 1 AND day + 90) AS churned,
         1 + 10 * (rank() OVER (PARTITION BY model_run ORDER BY score DESC) - 1) // count(*) OVER (PARTITION BY model_run) AS decile
  FROM best),
rates AS (SELECT model_run, count(*) FILTER (churned) / count(*) AS rate FROM judged GROUP BY ALL)
SELECT model_run, decile, count(*) AS shoppers, count(*) FILTER (churned) AS churned, count(*) FILTER (churned) / count(*) AS churn_rate,
       count(*) FILTER (churned) / count(*) / nullif(any_value(rate), 0) AS lift
FROM judged JOIN rates USING (model_run) GROUP BY ALL"""
INACTIVITY_RETURNS_SQL = """
WITH days AS (SELECT DISTINCT customer_id, order_date AS day FROM order_lines),
pauses AS (
  SELECT coalesce(lead(day) OVER w, (SELECT max(order_date) + 1 FROM order_lines)) - day AS length, lead(day) OVER w IS NULL AS open
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY day))
SELECT d AS inactive_days, count(*) AS pauses, count(*) FILTER (NOT open) AS returned, count(*) FILTER (open) AS still_open,
       count(*) FILTER (NOT open) / count(*) AS return_rate
FROM range(1, (SELECT max(length) FROM pauses)) t(d) JOIN pauses ON length > d GROUP BY ALL"""
CAMPAIGN_AUDIENCE_SQL = f"""
WITH {RFM_BASE_CTE},
scores AS (SELECT customer_id, max(score) AS churn_score FROM risk_scores WHERE model_run = '{MODEL_RUN}' GROUP BY ALL),
buyers AS (SELECT customer_id, segment, monetary, churn_score FROM seg LEFT JOIN scores USING (customer_id))
SELECT 'Win-back' AS campaign, * FROM buyers WHERE segment = 'At Risk'
UNION ALL SELECT 'No paid retargeting', * FROM buyers WHERE segment = 'Lost'
UNION ALL SELECT 'Retention offer', * FROM buyers WHERE churn_score > 0.5"""
