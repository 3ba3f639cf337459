"""Line- and order-level building blocks.

Order lines carry no line key and may repeat (double ingestion cannot be
told from two genuinely equal lines), so every sum here counts repeated
rows.  Money stays ``decimal`` so sums are exact whatever the partitioning;
a sum over ``decimal(18,2)`` is ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_MONEY = "decimal(28,2)"


def money_sum(col: str | Column = "revenue") -> Column:
    """Exact sum of the non-null values; 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY)


def snapshot_date(lines: DataFrame) -> DataFrame:
    """One row: the day after the latest order date (never the wall clock)."""
    return lines.agg(F.date_add(F.max("order_date"), 1).alias("snapshot_date"))


def with_line_revenue(lines: DataFrame, out: str = "line_revenue") -> DataFrame:
    """unit_price x quantity x (1 - discount_pct), exact, rounded half up to 2 dp."""
    exact = F.col("unit_price") * F.col("quantity").cast("decimal(10,0)") * (
        F.lit(1).cast("decimal(1,0)") - F.col("discount_pct")
    )
    return lines.withColumn(out, F.round(exact, 2).cast("decimal(18,2)"))


def _order_header() -> list[Column]:
    """Buyer and date of an order: shared by its lines, taken as the smallest.

    The buyer is the smallest of the order's distinct buyers (normally one),
    kept in a small per-order set: a string ``min`` would force a sort-based
    aggregate, a set keeps it hash-based.
    """
    return [
        F.array_min(F.collect_set("customer_id")).alias("customer_id"),
        F.min("order_date").alias("order_date"),
    ]


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per order: buyer, date, smallest non-null region, value, line count.

    The group key is the order id, which spreads evenly, and every
    aggregate is combined map-side before the shuffle.  The region is the
    smallest of the order's few distinct non-null line regions.
    """
    return lines.groupBy("order_id").agg(
        *_order_header(),
        F.array_min(F.collect_set("region")).alias("region"),
        money_sum("revenue").alias("order_value"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def _basket_measures() -> list[Column]:
    return [
        money_sum("revenue").alias("order_value"),
        F.size(F.collect_set("category")).cast("long").alias("n_categories"),
        F.avg(F.col("discount_pct").cast("double")).alias("avg_discount"),
    ]


def buyer_baskets(lines: DataFrame) -> DataFrame:
    """One row per order and buyer, from the buyer's own lines."""
    return lines.groupBy("order_id", "customer_id").agg(F.max("order_date").alias("order_date"), *_basket_measures())


def order_baskets(lines: DataFrame) -> DataFrame:
    """One row per order: value, distinct categories and mean line discount.

    The distinct categories of one order are at most the number of
    categories, so a set per order stays small.
    """
    return lines.groupBy("order_id").agg(
        *_order_header(),
        *_basket_measures(),
    )


def orders_of_buyers(lines: DataFrame) -> DataFrame:
    """One row per order with its buyer and date, without summing money."""
    return lines.groupBy("order_id").agg(*_order_header())
