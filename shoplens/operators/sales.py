"""Sales summaries: monthly series, category and region rankings, KPIs, profile.

All results are small (months, categories, regions).  Every aggregate is
algebraic or a distinct count, so Spark combines map-side before the
shuffle and a hot key (the guest account, one big region) never lands in
one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_spine, month_start
from shoplens.operators.orders import SUM_MONEY, money_sum


def dense_months(dated: DataFrame, monthly: DataFrame, fill: dict, day: str = "order_date") -> DataFrame:
    """Left-join a monthly result onto every month that the days of ``dated`` span."""
    bounds = dated.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    spine = month_spine(bounds)
    out = spine.join(monthly, "month", "left")
    for col, value in fill.items():
        out = out.withColumn(col, F.coalesce(F.col(col), value))
    return out.orderBy("month")


def monthly_revenue(lines: DataFrame) -> DataFrame:
    monthly = lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        money_sum("revenue").alias("revenue")
    )
    return dense_months(lines, monthly, {"revenue": F.lit(0).cast(SUM_MONEY)}).select(
        "month", F.col("revenue").cast(SUM_MONEY).alias("revenue")
    )


def monthly_orders(lines: DataFrame) -> DataFrame:
    monthly = lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    return dense_months(lines, monthly, {"orders": F.lit(0).cast("long")})


def monthly_revenue_and_orders(lines: DataFrame) -> DataFrame:
    """Both monthly series in one pass over the lines."""
    monthly = lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        money_sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    return dense_months(
        lines,
        monthly,
        {"revenue": F.lit(0).cast(SUM_MONEY), "orders": F.lit(0).cast("long")},
    )


def revenue_by(lines: DataFrame, key: str) -> DataFrame:
    """Revenue per non-null value of ``key``, largest first."""
    return (
        lines.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_sum("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col(key))
    )


def category_revenue(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "category")


def region_revenue(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "region")


def category_margin(lines: DataFrame) -> DataFrame:
    """Margin amount per category: sum of revenue x the line's margin rate."""
    amount = F.col("revenue") * F.col("margin_pct")
    return (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum(amount), F.lit(0).cast("decimal(33,4)")).cast("decimal(33,4)").alias("margin_amount"))
        .orderBy(F.col("margin_amount").desc(), F.col("category"))
    )


def region_orders(orders: DataFrame) -> DataFrame:
    """Orders per order region (smallest non-null line region), largest first."""
    return (
        orders.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("region"))
    )


def kpis(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Total revenue, distinct orders, shoppers on record, mean order value."""
    sales = lines.agg(
        money_sum("revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    people = shoppers.agg(F.count_distinct("customer_id").alias("total_customers"))
    return sales.crossJoin(people).select(
        "total_revenue",
        "total_orders",
        "total_customers",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")).alias(
            "avg_order_value"
        ),
    )


def dataset_profile(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    people = shoppers.agg(F.count(F.lit(1)).alias("shopper_rows"))
    sales = lines.agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        money_sum("revenue").alias("total_revenue"),
    )
    return people.crossJoin(sales)


def region_category_revenue(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("region").isNotNull() & F.col("category").isNotNull())
        .groupBy("region", "category")
        .agg(money_sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def monthly_category_revenue(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("category").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"), "category")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.avg(F.col("discount_pct").cast("double")).alias("avg_discount"),
        )
    )


def arrival_delay_days() -> Column:
    """Whole days from the order day (midnight UTC) to the ingestion instant."""
    order_secs = F.unix_date(F.col("order_date")).cast("long") * 86400
    return F.floor((F.unix_seconds(F.col("ingested_at")) - order_secs) / 86400).cast("int")


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Lines and revenue per order month and ingestion delay in days.

    ``share`` is the delay's part of the month's lines, so the tail beyond a
    lateness allowance can be read off directly.
    """
    cells = lines.groupBy(month_start(F.col("order_date")).alias("month"),
                          arrival_delay_days().alias("delay_days")).agg(
        F.count(F.lit(1)).alias("lines"), money_sum("revenue").alias("revenue")
    )
    per_month = cells.groupBy(F.col("month").alias("_m")).agg(F.sum("lines").alias("_month_lines"))
    return cells.join(per_month, cells["month"] == per_month["_m"]).select(
        "month", "delay_days", "lines", "revenue",
        (F.col("lines") / F.col("_month_lines")).cast("double").alias("share"),
    )
