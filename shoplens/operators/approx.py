"""Approximate counts and quantiles for very large feeds.

HyperLogLog++ distinct counts (``approx_count_distinct``) keep a fixed-size
sketch per group, and ``percentile_approx`` a bounded summary, so memory
does not grow with the data and partial sketches merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_spine, month_start

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUINTILE_EDGES = [0.2, 0.4, 0.6, 0.8]


def approx_distinct_counts(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month and for the whole table (month null): lines, ~orders, ~buyers."""
    return (
        lines.withColumn("month", month_start(F.col("order_date")))
        .rollup("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("order_id", rsd).alias("orders"),
            F.approx_count_distinct("customer_id", rsd).alias("buyers"),
        )
        .select("month", "lines", "orders", "buyers")
    )


def approx_monthly_active_buyers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    monthly = lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_buyers")
    )
    bounds = lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return (
        month_spine(bounds)
        .join(monthly, "month", "left")
        .select("month", F.coalesce("active_buyers", F.lit(0)).cast("long").alias("active_buyers"))
        .orderBy("month")
    )


def approx_quintile_edges(
    buyers: DataFrame, measures: tuple[str, ...] = ("recency", "monetary"),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per (measure, q) with the approximate q-th quintile edge."""
    aggs = [
        F.percentile_approx(F.col(m).cast("double"), QUINTILE_EDGES, accuracy).alias(m)
        for m in measures
    ]
    edges = buyers.agg(*aggs)
    parts = [
        edges.select(
            F.lit(m).alias("measure"),
            F.posexplode(F.col(m)).alias("_pos", "edge"),
        ).select("measure", (F.col("_pos") + 1).cast("int").alias("q"), "edge")
        for m in measures
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
