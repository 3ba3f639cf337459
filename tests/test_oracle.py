"""Each deterministic job against the same result stated in SQL and run on DuckDB."""

import pytest

from compare import assert_same_rows
from shoplens.plans import churn


CHURN_CASES = [
    ("customer_features", churn.customer_features, churn.CUSTOMER_FEATURES_SQL),
    ("churn_labels", churn.churn_labels, churn.CHURN_LABELS_SQL),
    ("churn_summary", churn.churn_summary, churn.CHURN_SUMMARY_SQL),
    ("region_encoding", churn.region_encoding, churn.REGION_ENCODING_SQL),
    ("feature_vectors", churn.feature_vectors, churn.FEATURE_VECTORS_SQL),
    ("stratified_split", churn.stratified_split, churn.STRATIFIED_SPLIT_SQL),
    ("class_weights", churn.class_weights, churn.CLASS_WEIGHTS_SQL),
    ("churn_labels_forward", churn.churn_labels_forward, churn.CHURN_LABELS_FORWARD_SQL),
    ("churn_rate_by_region", churn.churn_rate_by_region, churn.CHURN_RATE_BY_REGION_SQL),
    ("churn_rate_by_segment", churn.churn_rate_by_segment, churn.CHURN_RATE_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHURN_CASES, ids=[c[0] for c in CHURN_CASES])
def test_churn_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", CHURN_CASES, ids=[c[0] for c in CHURN_CASES])
def test_churn_matches_sql_at_small_scale(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
