"""Physical plan shape: pruned scans, no Python UDFs, no single-task windows."""

import pytest

from shoplens.operators import evaluation, rfm
from shoplens.plans import churn, sales
from shoplens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_revenue_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(sales.category_revenue(spark, sf001))
    assert "ReadSchema: struct<category:string,revenue:decimal(18,2)>" in plan
    assert "IsNotNull(category)" in plan


@pytest.mark.parametrize(
    "job", [churn.stratified_split, churn.churn_labels, sales.monthly_orders]
)
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_ranked_scores_gather_only_partial_aggregates(spark, sf001):
    lines = tables.order_lines(spark, sf001)
    plan = _plan(rfm.rfm_scores(rfm.rfm_base(lines)))
    children = _single_partition_children(plan)
    assert children, "expected global totals"
    assert all("HashAggregate" in child for child in children), children


def test_roc_points_gather_only_partial_aggregates(spark, sf001):
    plan = _plan(evaluation.roc_points(tables.risk_scores(spark, sf001)))
    assert "Window" in plan
    assert all("HashAggregate" in child for child in _single_partition_children(plan))
