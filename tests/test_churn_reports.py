"""The churn reports hold the values of the fitted model, and the full refresh holds both reports."""

import glob

import pytest

from shoplens.plans import churn, reports


@pytest.fixture(scope="module")
def report(spark, odd_dir):
    return reports.churn_model_report(spark, odd_dir).first()


def test_full_refresh_leaves_both_reports_and_the_export(spark, odd_dir, report, tmp_path):
    merged = reports.full_refresh(spark, odd_dir, str(tmp_path)).first()
    assert merged["kpis"].asDict() == reports.kpi_section(spark, odd_dir).first().asDict()
    assert (merged["churn"]["n_eligible"], merged["churn"]["churn_rate_overall"]) == (report["n_eligible"], report["churn_rate_overall"])
    assert glob.glob(f"{tmp_path}/*/rfm_export/results/*/*.csv")
