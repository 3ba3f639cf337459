"""The text summary of a data set: its size, span, revenue and churn rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import CURRENCY_SIGN, percent_label, thousands_grouping
from shoplens.operators.churn import INACTIVE_DAYS, MIN_TENURE_DAYS
from shoplens.operators.orders import money_sum


def run_summary(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """position and line: seven lines of text for whoever reads the run's output."""
    sales = lines.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"), money_sum("revenue").alias("revenue"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
    )
    people = shoppers.groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
    buyers = lines.groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    day = F.date_add("last", 1)
    eligible = F.col("last_order").isNotNull() & (F.datediff(day, "signup_date") >= MIN_TENURE_DAYS)
    counts = people.join(buyers, "customer_id", "left").crossJoin(F.broadcast(sales.select("last"))).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(eligible).alias("eligible"), F.count_if(eligible & (F.datediff(day, "last_order") > INACTIVE_DAYS)).alias("churned")
    )
    zero = F.lit(0.0)
    mean = F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("orders")), zero)
    revenue = thousands_grouping(F.bround("revenue", 0))
    texts = [
        F.concat(F.lit("Customers: "), "customers"),
        F.concat(F.lit("Transactions (line items): "), "rows"),
        F.concat(F.lit("Unique orders: "), "orders"),
        F.concat(F.lit("Date range: "), "first", F.lit(" to "), "last"),
        F.concat(F.lit(f"Total revenue: {CURRENCY_SIGN}"), revenue, F.lit(" | Orders: "), thousands_grouping(F.col("orders")), F.lit(f" | AOV: {CURRENCY_SIGN}"), F.format_number(mean, 0)),
        F.concat(F.lit("Eligible customers for churn modeling: "), "eligible"),
        F.concat(F.lit("Churn rate: "), percent_label(F.coalesce(F.try_divide("churned", "eligible"), zero), 2)),
    ]
    return sales.crossJoin(counts).select(F.posexplode(F.array(*texts)).alias("position", "line")).select((F.col("position") + 1).alias("position"), "line")
