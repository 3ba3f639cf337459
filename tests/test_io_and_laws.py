"""Round trips, ingest accounting, file layout, report documents and model laws."""

import json
import math
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoplens.operators import churn as ops_churn
from shoplens.plans import churn, reports


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="shoplens-io-")


def test_split_quotas_share_the_seat_by_largest_remainder():
    assert ops_churn.split_quotas({0: 3, 1: 1}) == {0: 1, 1: 0}
    q = ops_churn.split_quotas({0: 1032, 1: 466})
    assert sum(q.values()) == 375
    assert q == {0: 258, 1: 117}
    assert ops_churn.split_quotas({0: 5, 1: 5}) in ({0: 2, 1: 1}, {0: 1, 1: 2})


def test_split_is_exact_repeatable_and_weights_balance(spark, sf001):
    split = churn.stratified_split(spark, sf001)
    rows = split.collect()
    n = len(rows)
    test = [r for r in rows if r.is_test]
    assert len(test) == math.ceil(0.25 * n)
    again = {r.customer_id for r in churn.stratified_split(spark, sf001).where("is_test").collect()}
    assert again == {r.customer_id for r in test}
    w = {r.churned: r for r in churn.class_weights(spark, sf001).collect()}
    assert abs(w[0].train_rows * w[0].weight - w[1].train_rows * w[1].weight) < 1e-9


def test_report_merge_replaces_only_the_churn_section(spark, sf001):
    first = reports.report_merge(spark, sf001)
    assert "churn" in first.columns and "kpis" in first.columns
    parent = _fresh_dir()
    rep = reports.sales_report(spark, sf001, parent)
    (run,) = list(Path(parent).iterdir())
    doc_dir = run / "report"
    before = sorted(p.name for p in doc_dir.iterdir())
    merged = reports.report_merge(spark, sf001, str(doc_dir))
    assert sorted(p.name for p in doc_dir.iterdir()) == before
    assert set(merged.columns) == set(rep.columns) | {"churn"}
    assert merged.first().kpis.asDict() == rep.first().kpis.asDict()
    assert merged.first().cohort_retention.asDict(True) == rep.first().cohort_retention.asDict(True)
    text = next(doc_dir.glob("*.json")).read_text()
    assert "cohort_retention" in json.loads(text)
    churn_doc = merged.select("churn.*").first()
    assert len(churn_doc.roc_curve.fpr) <= 50
    assert len(churn_doc.feature_importance.labels) == 7


def test_headline_feed_order_and_display(spark, sf001):
    rows = reports.headline_feed(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    kinds = [r.kind for r in rows]
    assert kinds[-2:] == ["churn_rate", "model_auc"]
    cats = [r for r in rows if r.kind == "category_revenue"]
    regions = [r for r in rows if r.kind == "region_revenue"]
    assert kinds == ["category_revenue"] * len(cats) + ["region_revenue"] * len(regions) + kinds[-2:]
    assert [r.value for r in cats] == sorted((r.value for r in cats), reverse=True)
    assert all(r.display.startswith("₹") for r in cats + regions)
    assert rows[-2].display.endswith("%")
