"""Hand-built shop data with known answers: an empty month, a non-buyer, ties,
both 90-day boundaries, retention above 1 and a cohort without a base.

The shoppers, orders and prices are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import churn, cohorts, evaluation, orders, rfm, sales
from shoplens.sources import schemas

D = dt.date
MARGIN = {"Food": Decimal("0.10"), "Toys": Decimal("0.50"), "Tools": Decimal("0.05")}
SHOPPERS = [
    ("C1", "A", "North", D(2024, 1, 5)),
    ("C2", "A", "South", D(2024, 1, 20)),
    ("C3", "B", "North", D(2024, 1, 31)),
    ("C4", "B", "East", D(2024, 2, 10)),
    ("C5", "A", "South", D(2024, 2, 15)),
    ("C6", "B", "East", D(2024, 4, 2)),
    ("C7", "A", "North", D(2024, 4, 3)),
    ("C8", "B", "South", D(2024, 1, 10)),
]
LINES = [
    ("O01", "C1", D(2024, 1, 6), "Toys", "100.00", 1, "0.00"),
    ("O01", "C1", D(2024, 1, 6), "Food", "50.00", 2, "0.10"),
    ("O02", "C1", D(2024, 2, 3), "Tools", "200.00", 1, "0.20"),
    ("O03", "C1", D(2024, 6, 30), "Food", "10.00", 1, "0.00"),
    ("O04", "C2", D(2024, 2, 1), "Toys", "40.00", 1, "0.00"),
    ("O05", "C2", D(2024, 4, 2), "Toys", "80.00", 1, "0.00"),
    ("O06", "C3", D(2024, 2, 1), "Food", "30.00", 1, "0.00"),
    ("O07", "C3", D(2024, 4, 1), "Food", "20.00", 3, "0.00"),
    ("O08", "C4", D(2024, 2, 11), "Tools", "500.00", 1, "0.10"),
    ("O09", "C5", D(2024, 5, 15), "Food", "25.00", 1, "0.00"),
    ("O10", "C6", D(2024, 5, 20), "Toys", "70.00", 1, "0.00"),
    ("O11", "C7", D(2024, 6, 10), "Tools", "300.00", 1, "0.00"),
]


@pytest.fixture(scope="module")
def shop(spark):
    region = {s[0]: s[2] for s in SHOPPERS}
    rows = []
    for oid, cid, day, cat, price, qty, disc in LINES:
        p, d = Decimal(price), Decimal(disc)
        revenue = (p * qty * (1 - d)).quantize(Decimal("0.01"))
        rows.append((oid, cid, day, region[cid], cat, p, qty, d, revenue, MARGIN[cat],
                     dt.datetime(2024, 7, 1)))
    lines = spark.createDataFrame(rows, schemas.ORDER_LINES)
    shoppers = spark.createDataFrame(SHOPPERS, schemas.SHOPPERS)
    return lines, shoppers


def test_kpis_and_snapshot(shop):
    lines, shoppers = shop
    assert orders.snapshot_date(lines).first()[0] == D(2024, 7, 1)
    k = sales.kpis(lines, shoppers).first()
    assert k.total_revenue == Decimal("1415.00")
    assert (k.total_orders, k.total_customers) == (11, 8)
    assert round(k.avg_order_value, 2) == 128.64


def test_monthly_series_fill_the_empty_month(shop):
    lines, _ = shop
    rev = [float(r.revenue) for r in sales.monthly_revenue(lines).collect()]
    cnt = [r.orders for r in sales.monthly_orders(lines).collect()]
    assert rev == [190, 680, 0, 140, 95, 310]
    assert cnt == [1, 4, 0, 2, 2, 2]


def test_category_and_region_rankings(shop):
    lines, _ = shop
    assert [(r.category, float(r.revenue)) for r in sales.category_revenue(lines).collect()] == [
        ("Tools", 910), ("Toys", 290), ("Food", 215)]
    assert [(r.category, float(r.margin_amount)) for r in sales.category_margin(lines).collect()] == [
        ("Toys", 145), ("Tools", 45.5), ("Food", 21.5)]
    assert [(r.region, float(r.revenue)) for r in sales.region_revenue(lines).collect()] == [
        ("North", 750), ("East", 520), ("South", 145)]


EXPECTED_RFM = {
    "C1": (1, 3, 360, 5, 5, 5, "Champions"),
    "C2": (90, 2, 120, 2, 4, 3, "At Risk"),
    "C3": (91, 2, 90, 1, 5, 2, "At Risk"),
    "C4": (141, 1, 450, 1, 1, 5, "Needs Attention"),
    "C5": (47, 1, 25, 3, 1, 1, "Needs Attention"),
    "C6": (42, 1, 70, 4, 2, 1, "New / Promising"),
    "C7": (21, 1, 300, 5, 3, 4, "Loyal Customers"),
}


def test_rfm_scores_and_segments(shop):
    lines, _ = shop
    got = {
        r.customer_id: (r.recency, r.frequency, float(r.monetary), r.R_score, r.F_score, r.M_score, r.segment)
        for r in rfm.rfm_segments(lines).collect()
    }
    assert got == EXPECTED_RFM


def test_churn_features_labels_and_boundaries(shop):
    lines, shoppers = shop
    feats = {r.customer_id: r for r in churn.customer_features(lines).collect()}
    assert feats["C1"].distinct_categories == 2
    assert round(feats["C1"].avg_discount_used, 4) == 0.0833
    labelled = {r.customer_id: r for r in churn.churn_labels(lines, cohorts.listed_shoppers(shoppers)).collect()}
    assert "C7" not in labelled  # tenure 89 days is not eligible
    assert labelled["C6"].tenure_days == 90
    assert labelled["C2"].churned == 0  # recency 90 is not churned
    assert labelled["C3"].churned == 1
    assert {c: r.churned for c, r in labelled.items()} == {"C1": 0, "C2": 0, "C3": 1, "C4": 1, "C5": 0, "C6": 0}


def test_cohort_retention_on_both_bases(shop):
    lines, shoppers = shop
    listed = cohorts.listed_shoppers(shoppers)
    cells = cohorts.cohort_activity(lines, listed)
    view = {(r.cohort_month, r.cohort_index): r.retention
            for r in cohorts.retention_view(cohorts.cohort_retention(cells)).collect()}
    assert sorted({k[1] for k in view}) == [0, 1, 2, 3, 5]
    assert [view[(D(2024, 1, 1), i)] for i in (0, 1, 2, 3, 5)] == [1, 3, 0, 2, 1]
    assert [view[(D(2024, 2, 1), i)] for i in (0, 1, 2, 3, 5)] == [1, 0, 0, 1, 0]
    assert [view[(D(2024, 4, 1), i)] for i in (0, 1, 2, 3, 5)] == [0, 0, 0, 0, 0]
    signups = {(r.cohort_month, r.cohort_index): r.retention
               for r in cohorts.cohort_retention_signups(cells, listed).collect()}
    assert [signups.get((D(2024, 1, 1), i), 0) for i in (0, 1, 2, 3, 5)] == [0.25, 0.75, 0, 0.5, 0.25]
    assert [signups.get((D(2024, 4, 1), i), 0) for i in (0, 1, 2, 3, 5)] == [0, 0.5, 0.5, 0, 0]


SCORED = [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.6, 1), (0.5, 1), (0.3, 0), (0.2, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([("m", s, lab) for s, lab in SCORED], "model_run string, score double, label int")


def test_metrics_on_scored_fixture(scored):
    m = evaluation.classification_metrics(scored).first()
    assert m.accuracy == 0.75
    assert (round(m.precision, 10), round(m.recall, 10), round(m.f1, 10)) == (0.8, 0.8, 0.8)
    cells = {(r.actual, r.predicted): r["count"] for r in evaluation.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 4}
    assert abs(evaluation.roc_auc(scored).first().roc_auc - 0.9) < 1e-12
    assert abs(evaluation.approx_roc_auc(scored).first().roc_auc - 0.9) < 1e-12


def test_roc_points_drop_collinear_interior_points(scored):
    pts = evaluation.roc_points(scored).orderBy("point_index").collect()
    assert [round(p.fpr, 6) for p in pts] == [0, 0, 0, round(1 / 3, 6), round(1 / 3, 6), 1]
    assert [round(p.tpr, 6) for p in pts] == [0, 0.2, 0.6, 0.8, 1, 1]
    assert pts[0].threshold == float("inf")


def test_thinning_keeps_evenly_spaced_positions(spark):
    n = 120
    rows = [("m", i, float(i), i / n, i / n) for i in range(n)]
    pts = spark.createDataFrame(rows, "model_run string, point_index int, threshold double, fpr double, tpr double")
    kept = [r.position for r in evaluation.thin_curve(pts).orderBy("position").collect()]
    step = (n - 1) / 49
    assert kept == [int(i * step) for i in range(49)] + [n - 1]
