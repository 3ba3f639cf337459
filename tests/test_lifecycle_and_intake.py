"""Jobs on buyers over time, on incoming data and for planning: against SQL, and their laws."""

import datetime as dt

import duckdb
import pytest

from compare import assert_same_rows
from shoplens.plans import intake, lifecycle, outlook

CASES = [
    ("segment_migration", lifecycle.segment_migration, lifecycle.SEGMENT_MIGRATION_SQL),
    ("risk_score_backtest", lifecycle.risk_score_backtest, lifecycle.RISK_SCORE_BACKTEST_SQL),
    ("inactivity_returns", lifecycle.inactivity_returns, lifecycle.INACTIVITY_RETURNS_SQL),
    ("campaign_audience", lifecycle.campaign_audience, lifecycle.CAMPAIGN_AUDIENCE_SQL),
    ("import_shop_export", intake.import_shop_export, intake.IMPORT_SHOP_EXPORT_SQL),
    ("repair_order_lines", intake.repair_order_lines, intake.REPAIR_ORDER_LINES_SQL),
    ("input_checks", intake.input_checks, intake.INPUT_CHECKS_SQL),
    ("revenue_cube", outlook.revenue_cube, outlook.REVENUE_CUBE_SQL),
    ("bought_together", outlook.bought_together, outlook.BOUGHT_TOGETHER_SQL),
    ("run_summary", outlook.run_summary, outlook.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[case[0] for case in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    data = str(data_root / folder)
    assert_same_rows(job(spark, data), data, sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_forecast_is_near_the_last_quarter(spark, data_root, folder):
    rows = outlook.revenue_forecast(spark, str(data_root / folder)).collect()
    assert all(row["forecast"] >= 0 for row in rows)
    tested = [row for row in rows if row["held_out"]]
    assert len(tested) * 2 == len(rows) and all(row["actual"] is None for row in rows if not row["held_out"])
    lines = duckdb.execute(f"""
        SELECT lower(trim(category)) AS category, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS revenue
        FROM read_parquet('{data_root / folder}/order_lines.parquet') WHERE category IS NOT NULL GROUP BY ALL""").fetchall()
    sums = {(category, month): revenue for category, month, revenue in lines}
    assert all(row["actual"] == sums.get((row["category"], row["month"]), 0) for row in tested)
    if folder != "odd":
        error = sum(abs(row["forecast"] - float(row["actual"])) for row in tested)
        assert error <= 0.25 * float(sum(row["actual"] for row in tested))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rolling_buyers_are_near_the_exact_counts(spark, data_root, folder):
    data = str(data_root / folder)
    found = {row["day"]: row["active_buyers"] for row in outlook.rolling_active_buyers(spark, data).collect()}
    exact = dict(duckdb.execute(f"""
        WITH o AS (SELECT * FROM read_parquet('{data}/order_lines.parquet')),
        days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
        SELECT day, count(DISTINCT customer_id) FROM days LEFT JOIN o ON order_date BETWEEN day - 89 AND day GROUP BY ALL""").fetchall())
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - count) <= max(2, 0.05 * count) for day, count in exact.items())


LINES = "order_id string, customer_id string, order_date date, revenue decimal(18,2)"


def _lines(spark, rows):
    return spark.createDataFrame([(o, c, dt.date.fromisoformat(d), None) for o, c, d in rows], LINES)


def test_returns_by_hand(spark):
    """A buys on days 1, 4 and 4 again; B on day 3; the table ends on day 6."""
    from shoplens.operators.returns import inactivity_returns, with_orders_after

    lines = _lines(spark, [("1", "A", "2024-01-01"), ("2", "A", "2024-01-04"), ("3", "A", "2024-01-04"), ("4", "B", "2024-01-03"), ("5", "C", "2024-01-06")])
    rows = [tuple(row) for row in inactivity_returns(lines).orderBy("inactive_days").collect()]
    assert rows == [(1, 3, 1, 2, 1 / 3), (2, 3, 1, 2, 1 / 3), (3, 1, 0, 1, 0.0)]
    assert inactivity_returns(lines.limit(0)).collect() == []
    asked = spark.createDataFrame([("A", dt.date(2024, 1, 1)), ("B", dt.date(2024, 1, 3)), ("A", dt.date(2023, 12, 31))], "customer_id string, day date")
    found = {(row["customer_id"], row["day"].day): row["returned"] for row in with_orders_after(asked, lines, "day", days=2).collect()}
    assert found == {("A", 1): False, ("B", 3): False, ("A", 31): True}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_value_forecast_keeps_its_laws(spark, data_root, folder):
    data = str(data_root / folder)
    rows = outlook.customer_value_forecast(spark, data).collect()
    tested = [row for row in rows if row["held_out"]]
    (sums,) = duckdb.execute(f"""
        WITH o AS (SELECT *, order_date > (SELECT max(order_date) - 90 FROM read_parquet('{data}/order_lines.parquet')) AS late FROM read_parquet('{data}/order_lines.parquet'))
        SELECT count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (NOT late), sum(revenue), sum(revenue) FILTER (NOT late) FROM o""").fetchall()
    assert (len(rows) - len(tested), len(tested)) == sums[:2]
    assert (sum(r["past_spend"] for r in rows if not r["held_out"]), sum(r["past_spend"] for r in tested)) == sums[2:]
    assert all(r["forecast"] >= 0 for r in rows) and all(r["actual"] is None for r in rows if not r["held_out"])
    actual = float(sum(r["actual"] for r in tested))
    assert abs(sum(r["forecast"] for r in tested) - actual) <= 0.25 * actual
    best = lambda key: sum(float(r["actual"]) for r in sorted(tested, key=lambda r: -r[key])[: len(tested) // 10])
    assert best("forecast") >= 0.95 * best("past_spend")
