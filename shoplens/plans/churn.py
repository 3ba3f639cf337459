"""Churn data jobs: features, labels, eligibility summaries, region codes, split, weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import churn as ops
from shoplens.operators import cohorts as ops_cohorts
from shoplens.operators import rfm as ops_rfm
from shoplens.plans.segments import RFM_BASE_CTE
from shoplens.sources import tables
from shoplens.sources.workspace import materialize


def _inputs(spark: SparkSession, data_dir: str):
    lines = tables.order_lines(spark, data_dir)
    listed = ops_cohorts.listed_shoppers(tables.shoppers(spark, data_dir))
    return lines, listed


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.churn_labels(*_inputs(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer behaviour features for the churn model."""
    return ops.customer_features(tables.order_lines(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible listed buyers (tenure >= 90 days) with the backward-looking churn label."""
    return labelled(spark, data_dir)


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of eligible buyers, churned buyers and the churn rate."""
    return ops.churn_summary(labelled(spark, data_dir))


def region_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal code of each stored region of the eligible buyers, null region last."""
    return ops.region_codes(materialize(labelled(spark, data_dir)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features per eligible buyer as an array of doubles, and the label."""
    fm = ops.feature_matrix(materialize(labelled(spark, data_dir)))
    return fm.select("customer_id", F.array(*[F.col(c) for c in ops.FEATURES]).alias("features"), "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of eligible buyers held out, with exact per-class quotas."""
    return ops.stratified_split(labelled(spark, data_dir)).select("customer_id", "churned", "is_test")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights from the training part of the split."""
    return ops.class_weights(ops.stratified_split(labelled(spark, data_dir)))


def churn_labels_forward(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Features up to a cutoff and churn when no order follows in the next 90 days."""
    return ops.forward_labels(*_inputs(spark, data_dir), cutoff=cutoff).drop("region")


def churn_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of eligible buyers per stored home region."""
    return ops.churn_rate_by(labelled(spark, data_dir), "region")


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of eligible buyers per RFM segment (segments scored over all buyers)."""
    lines, listed = _inputs(spark, data_dir)
    segs = ops_rfm.rfm_segments(lines).select("customer_id", "segment")
    joined = ops.churn_labels(lines, listed).join(segs, "customer_id", "inner")
    return ops.churn_rate_by(joined, "segment")


_FEATURES_CTE = """
baskets AS (SELECT order_id, customer_id, max(order_date) AS order_date,
                   coalesce(sum(revenue), 0) AS order_value, count(DISTINCT category) AS n_categories,
                   avg(CAST(discount_pct AS DOUBLE)) AS avg_discount
            FROM order_lines GROUP BY order_id, customer_id),
feat AS (SELECT customer_id, count(*) AS frequency, sum(order_value) AS monetary,
                CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value,
                max(n_categories) AS distinct_categories, avg(avg_discount) AS avg_discount_used,
                max(order_date) AS last_order
         FROM baskets GROUP BY customer_id),
listed_c AS (SELECT DISTINCT customer_id, region, signup_date FROM shoppers),
snap_c AS (SELECT max(order_date) + 1 AS s FROM order_lines),
lab AS (SELECT f.customer_id, frequency, monetary, avg_order_value, distinct_categories,
               avg_discount_used, CAST(s - last_order AS INTEGER) AS recency,
               CAST(s - signup_date AS INTEGER) AS tenure_days, l.region,
               CAST(s - last_order > 90 AS INTEGER) AS churned
        FROM feat f JOIN listed_c l USING (customer_id), snap_c
        WHERE s - signup_date >= 90)
"""

CUSTOMER_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM feat"
CHURN_LABELS_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM lab"
CHURN_SUMMARY_SQL = f"""WITH {_FEATURES_CTE}
SELECT count(*) AS n_eligible, coalesce(sum(churned), 0) AS n_churned,
       CAST(sum(churned) AS DOUBLE) / nullif(count(*), 0) AS churn_rate FROM lab"""
_CODES_CTE = """
codes AS (
  SELECT region, CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS region_enc
  FROM (SELECT DISTINCT region FROM lab WHERE region IS NOT NULL)
  UNION ALL
  SELECT NULL, CAST((SELECT count(DISTINCT region) FROM lab) AS INTEGER)
  WHERE EXISTS (SELECT 1 FROM lab WHERE region IS NULL))
"""
REGION_ENCODING_SQL = f"WITH {_FEATURES_CTE}, {_CODES_CTE} SELECT * FROM codes"
FEATURE_VECTORS_SQL = f"""WITH {_FEATURES_CTE}, {_CODES_CTE}
SELECT customer_id,
       [CAST(frequency AS DOUBLE), CAST(monetary AS DOUBLE), avg_order_value,
        CAST(distinct_categories AS DOUBLE), coalesce(avg_discount_used, 0.0),
        CAST(tenure_days AS DOUBLE), CAST(region_enc AS DOUBLE)] AS features,
       CAST(churned AS DOUBLE) AS label
FROM lab LEFT JOIN codes ON lab.region IS NOT DISTINCT FROM codes.region"""
_SPLIT_CTE = """
cls AS (SELECT churned, count(*) AS nc FROM lab GROUP BY churned),
tot AS (SELECT sum(nc) AS n, CAST(ceil(0.25 * sum(nc)) AS BIGINT) AS t FROM cls),
base_q AS (SELECT churned, nc, (t * nc) // n AS q, (t * nc) % n AS frac, t FROM cls, tot),
extra AS (SELECT churned FROM base_q
          WHERE (SELECT max(t) - sum(q) FROM base_q) > 0
          ORDER BY frac DESC, nc DESC, churned LIMIT 1),
quota AS (SELECT b.churned, b.q + CASE WHEN e.churned IS NULL THEN 0 ELSE 1 END AS quota
          FROM base_q b LEFT JOIN extra e USING (churned)),
split AS (SELECT lab.customer_id, lab.churned,
                 row_number() OVER (PARTITION BY lab.churned
                                    ORDER BY md5('42:' || lab.customer_id), lab.customer_id)
                   <= quota.quota AS is_test
          FROM lab JOIN quota USING (churned))
"""
STRATIFIED_SPLIT_SQL = f"WITH {_FEATURES_CTE}, {_SPLIT_CTE} SELECT * FROM split"
CLASS_WEIGHTS_SQL = f"""WITH {_FEATURES_CTE}, {_SPLIT_CTE},
tr AS (SELECT churned, count(*) AS train_rows FROM split WHERE NOT is_test GROUP BY churned)
SELECT churned, train_rows,
       CAST((SELECT sum(train_rows) FROM tr) AS DOUBLE) / (2 * train_rows) AS weight
FROM tr"""
CHURN_RATE_BY_REGION_SQL = f"""WITH {_FEATURES_CTE}
SELECT region, count(*) AS eligible, sum(churned) AS churned,
       CAST(sum(churned) AS DOUBLE) / count(*) AS churn_rate FROM lab GROUP BY region"""
CHURN_RATE_BY_SEGMENT_SQL = f"""WITH {RFM_BASE_CTE}, {_FEATURES_CTE}
SELECT seg.segment, count(*) AS eligible, sum(lab.churned) AS churned,
       CAST(sum(lab.churned) AS DOUBLE) / count(*) AS churn_rate
FROM lab JOIN seg USING (customer_id) GROUP BY seg.segment"""
CHURN_LABELS_FORWARD_SQL = """
WITH cut AS (SELECT max(order_date) + 1 - 90 AS c FROM order_lines),
before AS (SELECT l.* FROM order_lines l, cut WHERE l.order_date < cut.c),
baskets AS (SELECT order_id, customer_id, max(order_date) AS order_date,
                   coalesce(sum(revenue), 0) AS order_value, count(DISTINCT category) AS n_categories,
                   avg(CAST(discount_pct AS DOUBLE)) AS avg_discount
            FROM before GROUP BY order_id, customer_id),
feat AS (SELECT customer_id, count(*) AS frequency, sum(order_value) AS monetary,
                CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value,
                max(n_categories) AS distinct_categories, avg(avg_discount) AS avg_discount_used,
                max(order_date) AS last_order
         FROM baskets GROUP BY customer_id),
listed_c AS (SELECT DISTINCT customer_id, region, signup_date FROM shoppers),
back AS (SELECT DISTINCT l.customer_id FROM order_lines l, cut
         WHERE l.order_date >= cut.c AND l.order_date < cut.c + 90)
SELECT f.customer_id, frequency, monetary, avg_order_value, distinct_categories, avg_discount_used,
       CAST(c - last_order AS INTEGER) AS recency, CAST(c - signup_date AS INTEGER) AS tenure_days,
       CAST(back.customer_id IS NULL AS INTEGER) AS churned
FROM feat f JOIN listed_c l USING (customer_id) CROSS JOIN cut
LEFT JOIN back ON back.customer_id = f.customer_id
WHERE c - signup_date >= 90
"""
