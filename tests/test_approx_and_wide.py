"""Approximate jobs against exact answers, and the wide cohort table against a pivot."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.plans import cohorts, enrich
from shoplens.sources import tables


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_approx_distinct_counts_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    lines = tables.order_lines(spark, d).withColumn("month", F.trunc("order_date", "month"))
    exact = {
        r.month: r
        for r in lines.groupBy("month").agg(
            F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
        ).collect()
    }
    total = lines.agg(F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"),
                      F.count_distinct("customer_id").alias("buyers")).first()
    got = {r.month: r for r in enrich.approx_distinct_counts(spark, d).collect()}
    assert set(got) == set(exact) | {None}
    for month, g in got.items():
        e = total if month is None else exact[month]
        assert g.lines == e.lines
        assert abs(g.orders - e.orders) <= 0.05 * e.orders
        assert abs(g.buyers - e.buyers) <= 0.05 * e.buyers


def test_approx_monthly_active_buyers_within_five_percent(spark, sf001):
    exact = {r.month: r.active_buyers for r in cohorts.monthly_active_buyers(spark, sf001).collect()}
    got = {r.month: r.active_buyers for r in enrich.approx_monthly_active_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, v in exact.items():
        assert (got[m] == 0) if v == 0 else abs(got[m] - v) <= 0.05 * v


def test_cohort_matrix_is_the_pivot_of_activity(spark, odd_dir):
    cells = cohorts.cohort_activity(spark, odd_dir).toPandas()
    wide = cohorts.cohort_matrix(spark, odd_dir).toPandas().set_index("cohort_month")
    pivot = cells.pivot(index="cohort_month", columns="cohort_index", values="active_customers")
    assert len(wide) == len(pivot)
    for k in pivot.columns:
        name = f"m{k}" if k >= 0 else f"m_minus{-k}"
        left = wide[name].reindex(pivot.index)
        right = pivot[k]
        assert ((left.isna() & right.isna()) | (left == right)).all()
