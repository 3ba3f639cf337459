"""Report jobs: the sales report, the churn report, merging them, and the full refresh.

A report is one row of nested structs and arrays, written as one JSON
document.  Every section is built from small aggregated results (months,
categories, regions, segments, a 12 x 7 grid, 50 ROC points), turned into
ordered arrays with ``array_sort(collect_list(struct(position, value)))``.
Values keep full precision until this layer, which applies report rounding:
half to even on the double - 2 dp for KPIs, whole units for money series and
mean spend, 2 dp for mean orders, 1 dp for mean recency, 4 dp for model
outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.functions.labels import compact_amount
from shoplens.functions.rounding import round_half_even
from shoplens.operators import churn as ops_churn
from shoplens.operators import cohorts as ops_cohorts
from shoplens.operators import enrich as ops_enrich
from shoplens.operators import evaluation as ev
from shoplens.operators import rfm as ops_rfm
from shoplens.operators import sales as ops_sales
from shoplens.operators.cube import subtotals
from shoplens.operators.orders import SUM_MONEY
from shoplens.plans import ingest as plan_ingest
from shoplens.plans import model as plan_model
from shoplens.plans import segments as plan_segments
from shoplens.plans.segments import RFM_BASE_CTE
from shoplens.sources import ingest, reports, tables
from shoplens.sources.workspace import materialize, run_dir


def _ordered(df: DataFrame, pos: str, *values: str) -> list[Column]:
    """Aggregates turning rows into arrays ordered by ``pos``, one per value column."""
    packed = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), *[F.col(v) for v in values])))

    def field(name: str):
        return lambda s: s[name]

    return [F.transform(packed, field(v)).alias(v) for v in values]


# ---- sections -------------------------------------------------------------------------------

def _rounded_kpis(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        round_half_even(F.col("total_revenue").cast("double"), 2).alias("total_revenue"),
        "total_orders",
        "total_customers",
        round_half_even(F.col("avg_order_value"), 2).alias("avg_order_value"),
    )


def kpi_section_of(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    return _rounded_kpis(ops_sales.kpis(lines, shoppers))


def _rounded_months(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        "month",
        month_label(F.col("month")).alias("label"),
        round_half_even(F.col("revenue").cast("double"), 0).alias("revenue"),
        F.col("orders").cast("long").alias("orders"),
    ).orderBy("month")


def monthly_section_of(lines: DataFrame) -> DataFrame:
    return _rounded_months(ops_sales.monthly_revenue_and_orders(lines))


def ranked_sections_of(lines: DataFrame) -> DataFrame:
    return _ranked(ops_sales.category_revenue(lines), ops_sales.category_margin(lines), ops_sales.region_revenue(lines))


def _ranked(category_revenue: DataFrame, category_margin: DataFrame, region_revenue: DataFrame) -> DataFrame:
    parts = [
        category_revenue.select(
            F.lit("category_revenue").alias("section"), F.col("category").alias("label"),
            F.col("revenue").cast("decimal(38,4)").alias("_exact"),
        ),
        category_margin.select(
            F.lit("category_margin").alias("section"), F.col("category").alias("label"),
            F.col("margin_amount").cast("decimal(38,4)").alias("_exact"),
        ),
        region_revenue.select(
            F.lit("region_revenue").alias("section"), F.col("region").alias("label"),
            F.col("revenue").cast("decimal(38,4)").alias("_exact"),
        ),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("section").orderBy(F.col("_exact").desc(), F.col("label"))
    return allp.select(
        "section",
        "label",
        round_half_even(F.col("_exact").cast("double"), 0).alias("value"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def segment_section_of(segmented: DataFrame) -> DataFrame:
    s = ops_rfm.segment_summary(segmented)
    w = Window.orderBy(F.col("avg_monetary").desc(), F.col("segment"))
    return s.select(
        "segment",
        "customers",
        round_half_even(F.col("avg_monetary"), 0).alias("avg_monetary"),
        round_half_even(F.col("avg_frequency"), 2).alias("avg_frequency"),
        round_half_even(F.col("avg_recency"), 1).alias("avg_recency"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def _series(ranked: DataFrame, section: str) -> DataFrame:
    part = ranked.where(F.col("section") == section)
    return part.agg(*_ordered(part, "position", "label", "value")).select(
        F.struct(F.col("label").alias("labels"), F.col("value").alias("values")).alias(section)
    )


def _kpis(total: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Headline figures from the total of all lines, which is missing if there are none."""
    people = shoppers.agg(F.count_distinct("customer_id").alias("total_customers"))
    revenue, orders = (F.coalesce(name, F.lit(0)) for name in ("revenue", "orders"))
    return people.join(total, F.lit(True), "left").select(
        revenue.cast(SUM_MONEY).alias("total_revenue"), orders.cast("long").alias("total_orders"), "total_customers",
        F.try_divide(revenue.cast("double"), orders.cast("double")).alias("avg_order_value"),
    )


def sales_report_of(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The one-row sales report: KPIs, monthly series, rankings, segments, retention grid.

    All sales sections come from one stored table of subtotals.
    """
    listed = ops_cohorts.listed_shoppers(shoppers)
    sums = materialize(subtotals(lines, [["month"], ["category"], ["region"], []], ["orders"]))
    total, months, categories, regions = (sums.where(F.col("level") == level) for level in ("total", "month", "category", "region"))
    kpi = _rounded_kpis(_kpis(total, shoppers)).select(F.struct("*").alias("kpis"))
    fill = {"revenue": F.lit(0).cast(SUM_MONEY), "orders": F.lit(0).cast("long")}
    monthly = _rounded_months(ops_sales.dense_months(months, months.select("month", "revenue", "orders"), fill, "month"))
    mrev = monthly.agg(*_ordered(monthly, "month", "label", "revenue")).select(
        F.struct(F.col("label").alias("labels"), F.col("revenue").alias("values")).alias("monthly_revenue")
    )
    mord = monthly.agg(*_ordered(monthly, "month", "label", "orders")).select(
        F.struct(F.col("label").alias("labels"), F.col("orders").alias("values")).alias("monthly_orders")
    )
    categories, regions = categories.where("category is not null"), regions.where("region is not null")
    ranked = _ranked(categories, categories.withColumnRenamed("margin", "margin_amount"), regions)
    sections = [_series(ranked, s) for s in ("category_revenue", "category_margin", "region_revenue")]
    snapshot = sums.agg(F.date_add(F.max("last_order"), 1).alias("snapshot_date"))
    seg = segment_section_of(ops_rfm.rfm_segments(lines, snapshot))
    segs = seg.agg(
        *_ordered(seg, "position", "segment", "customers", "avg_monetary", "avg_frequency", "avg_recency")
    ).select(
        F.struct(
            F.col("segment").alias("labels"), "customers", "avg_monetary", "avg_frequency", "avg_recency"
        ).alias("rfm_segments")
    )
    view = ops_cohorts.retention_view(
        ops_cohorts.cohort_retention(materialize(ops_cohorts.cohort_activity(lines, listed)))
    )
    cohort = ops_cohorts.cohort_section(view).select(F.struct("*").alias("cohort_retention"))
    out = kpi
    for part in [mrev, mord, *sections, segs, cohort]:
        out = out.crossJoin(part)
    return out


# ---- churn report -------------------------------------------------------------------------------

def churn_section_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn section: hold-out metrics, confusion matrix, thinned ROC, importances, rate."""
    fitted = plan_model.churn_fit(spark, data_dir)
    test = plan_model.score(fitted).where(F.col("is_test"))
    metrics = plan_model.holdout_metrics(test)
    scored = test.select(F.lit("holdout").alias("model_run"), F.col("probability").alias("score"),
                         F.col("churned").alias("label"))
    curve = ev.thin_curve(ev.roc_points(scored))
    roc = curve.agg(*_ordered(curve, "position", "fpr", "tpr")).select(
        F.struct("fpr", "tpr").alias("roc_curve")
    )
    imp = plan_model.importance_table(spark, fitted.model)
    imps = imp.agg(*_ordered(imp, "rank", "feature", "importance")).select(
        F.struct(F.col("feature").alias("labels"), F.col("importance").alias("values")).alias(
            "feature_importance"
        )
    )
    summary = ops_churn.churn_summary(fitted.data).select(
        round_half_even(F.col("churn_rate"), 4).alias("churn_rate_overall"), "n_eligible"
    )
    section = (
        metrics.select(
            F.struct("accuracy", "precision", "recall", "f1", "roc_auc").alias("metrics"),
            F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
        )
        .crossJoin(roc)
        .crossJoin(imps)
        .crossJoin(summary)
    )
    return section.select(F.struct("*").alias("churn"))


def merge_section(report: DataFrame, section: DataFrame, name: str = "churn") -> DataFrame:
    """Add or replace one top-level section, keeping every other section as it is."""
    kept = report.drop(name) if name in report.columns else report
    return kept.crossJoin(section.select(name))


# ---- jobs ------------------------------------------------------------------------------------------

def kpi_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's KPI section with report rounding."""
    return kpi_section_of(tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir))


def monthly_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly labels, whole-unit revenue and order counts, oldest first."""
    return monthly_section_of(tables.order_lines(spark, data_dir))


def ranked_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue, category margin and region revenue in whole units, ranked."""
    return ranked_sections_of(tables.order_lines(spark, data_dir))


def segment_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded segment summary in report order."""
    return segment_section_of(ops_rfm.rfm_segments(tables.order_lines(spark, data_dir)))


def sales_report(spark: SparkSession, data_dir: str, parent: str | None = None) -> DataFrame:
    """Build and write the sales report into a new folder; returns the one-row report as written."""
    path = f"{run_dir(spark, 'sales_report', parent)}/report"
    rep = sales_report_of(tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir))
    reports.write_report(rep, path)
    return reports.read_report(spark, path, rep.schema)


def churn_model_report(spark: SparkSession, data_dir: str, parent: str | None = None) -> DataFrame:
    """Train, evaluate and write the churn report into a new folder; returns the one-row report."""
    path = f"{run_dir(spark, 'churn_model_report', parent)}/churn_report"
    section = churn_section_of(spark, data_dir)
    doc = section.select("churn.*")
    reports.write_report(doc, path)
    return reports.read_report(spark, path, doc.schema)


def report_merge(spark: SparkSession, data_dir: str, report_path: str | None = None,
                 parent: str | None = None) -> DataFrame:
    """Add or replace the churn section of a written sales report; returns the merged report.

    ``report_path`` names an existing report document, which is only read.
    Without it the sales report is built first.  The merged document goes to
    a new folder (under ``parent`` if given).
    """
    folder = run_dir(spark, "report_merge", parent)
    if report_path is None:
        report_path = f"{folder}/report"
        rep = sales_report_of(tables.order_lines(spark, data_dir), tables.shoppers(spark, data_dir))
        reports.write_report(rep, report_path)
        schema = rep.schema
    else:
        schema = None
    existing = reports.read_report(spark, report_path, schema)
    merged = merge_section(existing, churn_section_of(spark, data_dir))
    merged_path = f"{folder}/merged_report"
    reports.write_report(merged, merged_path)
    return reports.read_report(spark, merged_path, merged.schema)


def full_refresh(spark: SparkSession, data_dir: str, parent: str | None = None) -> DataFrame:
    """Prepare the tables, run the sales analysis and the churn model, merge, export.

    Leaves in a new run folder (under ``parent`` if given): ``prepared`` (the
    analysis tables), ``price_audit`` (lines priced outside their category
    band), ``report`` (sales only), ``merged_report`` and the scored CSV
    export.  Returns the merged report.
    """
    out = run_dir(spark, "full_refresh", parent)
    prepared = f"{out}/prepared"
    shoppers, lines = plan_ingest.prepare_tables(spark, data_dir, prepared)
    audit = ops_enrich.price_clamp(lines, tables.category_terms(spark, data_dir))
    ingest.write_parquet(audit.where(F.col("was_clamped")), f"{out}/price_audit")
    rep = sales_report_of(lines, shoppers)
    reports.write_report(rep, f"{out}/report")
    merged = merge_section(
        reports.read_report(spark, f"{out}/report", rep.schema), churn_section_of(spark, prepared)
    )
    reports.write_report(merged, f"{out}/merged_report")
    plan_segments.rfm_export(spark, prepared, out)
    return reports.read_report(spark, f"{out}/merged_report", merged.schema)


def headline_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered list of headline items for a ticker.

    Category revenues then region revenues (largest first, whole units), the
    overall churn rate of eligible buyers and the churn forest's hold-out AUC,
    each with display text: a compact amount, a percentage or the AUC.
    """
    lines = tables.order_lines(spark, data_dir)
    ranked = ranked_sections_of(lines).where(F.col("section") != "category_margin")
    order = F.when(F.col("section") == "category_revenue", 0).otherwise(1)
    money = ranked.select(
        order.alias("_block"), F.col("position").alias("_pos"),
        F.col("section").alias("kind"), "label", "value",
    )
    fitted = plan_model.churn_fit(spark, data_dir)
    rate = ops_churn.churn_summary(fitted.data).select(
        F.lit(2).alias("_block"), F.lit(1).alias("_pos"), F.lit("churn_rate").alias("kind"),
        F.lit("Overall churn rate").alias("label"), round_half_even(F.col("churn_rate"), 4).alias("value"),
    )
    test = plan_model.score(fitted).where(F.col("is_test"))
    auc = plan_model.holdout_metrics(test).select(
        F.lit(3).alias("_block"), F.lit(1).alias("_pos"), F.lit("model_auc").alias("kind"),
        F.lit("Churn model ROC AUC").alias("label"), F.col("roc_auc").alias("value"),
    )
    items = money.unionByName(rate).unionByName(auc)
    display = (
        F.when(F.col("kind") == "churn_rate",
               F.concat(F.round(F.col("value") * 100, 2).cast("decimal(10,2)").cast("string"), F.lit("%")))
        .when(F.col("kind") == "model_auc", F.col("value").cast("decimal(10,4)").cast("string"))
        .otherwise(compact_amount(F.col("value").cast("decimal(38,0)")))
    )
    w = Window.orderBy("_block", "_pos")
    return items.select(
        F.row_number().over(w).cast("int").alias("position"), "kind", "label", "value", display.alias("display")
    )


KPI_SECTION_SQL = """
WITH l AS (SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS rev, count(DISTINCT order_id) AS n FROM order_lines)
SELECT round_even(rev * 100, 0) / 100 AS total_revenue, n AS total_orders,
       (SELECT count(DISTINCT customer_id) FROM shoppers) AS total_customers,
       round_even(rev / n * 100, 0) / 100 AS avg_order_value
FROM l
"""
MONTHLY_SECTION_SQL = """
WITH spine AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min(date_trunc('month', order_date)) lo, max(date_trunc('month', order_date)) hi
        FROM order_lines) b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(revenue), 0) AS revenue,
             count(DISTINCT order_id) AS orders FROM order_lines GROUP BY 1)
SELECT spine.month, strftime(spine.month, '%b %Y') AS label,
       round_even(CAST(coalesce(m.revenue, 0) AS DOUBLE), 0) AS revenue, coalesce(m.orders, 0) AS orders
FROM spine LEFT JOIN m USING (month) ORDER BY 1
"""
RANKED_SECTIONS_SQL = """
WITH s AS (
  SELECT 'category_revenue' AS section, category AS label, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS v
  FROM order_lines WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'category_margin', category, CAST(coalesce(sum(revenue * margin_pct), 0) AS DECIMAL(38,4))
  FROM order_lines WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'region_revenue', region, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4))
  FROM order_lines WHERE region IS NOT NULL GROUP BY region)
SELECT section, label, round_even(CAST(v AS DOUBLE), 0) AS value,
       CAST(row_number() OVER (PARTITION BY section ORDER BY v DESC, label) AS INTEGER) AS position
FROM s
"""
SEGMENT_SECTION_SQL = f"""WITH {RFM_BASE_CTE},
summ AS (SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DOUBLE) / count(*) AS m,
                avg(frequency) AS f, avg(recency) AS r FROM seg GROUP BY segment)
SELECT segment, customers, round_even(m, 0) AS avg_monetary, round_even(f * 100, 0) / 100 AS avg_frequency,
       round_even(r * 10, 0) / 10 AS avg_recency,
       CAST(row_number() OVER (ORDER BY m DESC, segment) AS INTEGER) AS position
FROM summ"""
