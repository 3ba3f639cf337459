"""Signup-cohort retention.

A shopper's cohort is the month of their *signup*, not of their first
purchase.  An order's offset is the number of calendar-month boundaries from
the cohort month to the order month, negative for orders dated before the
signup month.  Two retention bases are offered:

* ``first_period``: the cohort's buyers at the smallest offset found in the
  whole table (normally 0).  Later months can exceed 1 because shoppers who
  did not buy in that month can come back later.
* ``signups``: everybody who signed up in the cohort month.

Only orders of listed shoppers take part.  Orders are reduced to distinct
(buyer, month) pairs before they meet the shopper table, so a buyer with a
huge number of orders (the guest account) is a handful of rows by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import (
    calendar_months_between,
    month_spine,
    month_start,
    year_month_label,
)
from shoplens.functions.labels import percent_or_dash
from shoplens.functions.rounding import round_half_even
from shoplens.operators.joins import hot_split_join
from shoplens.operators.orders import orders_of_buyers
from shoplens.sources.workspace import materialize


def listed_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per customer_id.

    Repeated rows of a shopper are identical copies, so a plain ``distinct``
    keeps one of each; grouping on every column keeps the aggregation
    hash-based (no string buffers).
    """
    return shoppers.distinct()


def cohort_index(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per order of a listed shopper with cohort month, order month and offset."""
    orders = materialize(orders_of_buyers(lines))  # also read to find the frequent buyers
    signups = listed.select("customer_id", month_start(F.col("signup_date")).alias("cohort_month"))
    joined = hot_split_join(orders, signups, "customer_id", "inner")
    order_month = month_start(F.col("order_date"))
    return joined.select(
        "order_id",
        "customer_id",
        "cohort_month",
        order_month.alias("order_month"),
        calendar_months_between(order_month, F.col("cohort_month")).cast("int").alias("cohort_index"),
    )


def cohort_activity(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct buying shoppers per (cohort_month, cohort_index)."""
    buyer_months = (
        lines.select("customer_id", month_start(F.col("order_date")).alias("order_month"))
        .distinct()
    )
    signups = listed.select("customer_id", month_start(F.col("signup_date")).alias("cohort_month"))
    cells = buyer_months.join(signups, "customer_id", "inner").select(
        "customer_id",
        "cohort_month",
        calendar_months_between(F.col("order_month"), F.col("cohort_month")).cast("int").alias(
            "cohort_index"
        ),
    )
    # (buyer, order month) is distinct, so each row is one buyer in its cell.
    return cells.groupBy("cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("active_customers")
    )


def cohort_retention(cells: DataFrame) -> DataFrame:
    """Retention on the first-observed-offset base; values above 1 are expected."""
    first = cells.agg(F.min("cohort_index").alias("_m"))
    base = (
        cells.crossJoin(F.broadcast(first))
        .where(F.col("cohort_index") == F.col("_m"))
        .select("cohort_month", F.col("active_customers").alias("base"))
    )
    out = cells.join(base, "cohort_month", "left")
    return out.select(
        "cohort_month",
        "cohort_index",
        "active_customers",
        "base",
        round_half_even(F.try_divide(F.col("active_customers").cast("double"), F.col("base")), 3).alias(
            "retention"
        ),
    )


def cohort_signups(listed: DataFrame) -> DataFrame:
    return listed.groupBy(month_start(F.col("signup_date")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("signups")
    )


def cohort_retention_signups(cells: DataFrame, listed: DataFrame) -> DataFrame:
    out = cells.join(cohort_signups(listed), "cohort_month", "left")
    return out.select(
        "cohort_month",
        "cohort_index",
        "active_customers",
        "signups",
        round_half_even(F.try_divide(F.col("active_customers").cast("double"), F.col("signups")), 3).alias(
            "retention"
        ),
    )


def cohort_matrix(cells: DataFrame) -> DataFrame:
    """Wide table: one row per cohort, one column per observed offset.

    Column ``m<k>`` holds active shoppers at offset k (``m_minus<k>`` for
    negative offsets); empty cells are null.  The offsets are gathered first
    (their number is the span of months, not the data size) and passed to
    ``pivot`` explicitly.
    """
    offsets = [r[0] for r in cells.select("cohort_index").distinct().orderBy("cohort_index").collect()]
    wide = cells.groupBy("cohort_month").pivot("cohort_index", offsets).agg(F.max("active_customers"))
    renamed = [
        F.col(f"`{k}`").alias(f"m{k}" if k >= 0 else f"m_minus{-k}") for k in offsets
    ]
    return wide.select("cohort_month", *renamed).orderBy("cohort_month")


def retention_view(retention: DataFrame, cohorts: int = 12, periods: int = 7) -> DataFrame:
    """First ``cohorts`` cohorts x first ``periods`` observed offsets; gaps are 0."""
    cohort_axis = retention.select("cohort_month").distinct().orderBy("cohort_month").limit(cohorts)
    offset_axis = retention.select("cohort_index").distinct().orderBy("cohort_index").limit(periods)
    grid = cohort_axis.crossJoin(offset_axis)
    cells = retention.select("cohort_month", "cohort_index", "retention")
    return (
        grid.join(cells, ["cohort_month", "cohort_index"], "left")
        .select("cohort_month", "cohort_index", F.coalesce("retention", F.lit(0.0)).alias("retention"))
        .orderBy("cohort_month", "cohort_index")
    )


def cohort_section(view: DataFrame) -> DataFrame:
    """One row: cohort labels, offsets and the row-major retention matrix."""
    rows = view.groupBy("cohort_month").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("cohort_index", "retention"))), lambda s: s["retention"]
        ).alias("row")
    )
    months = view.agg(F.array_sort(F.collect_set("cohort_index")).alias("months"))
    doc = rows.agg(
        F.array_sort(F.collect_list(F.struct("cohort_month", "row"))).alias("_rows")
    )
    return doc.crossJoin(months).select(
        F.transform("_rows", lambda s: F.date_format(s["cohort_month"], "yyyy-MM")).alias("cohorts"),
        F.col("months").cast("array<int>").alias("months"),
        F.transform("_rows", lambda s: s["row"]).alias("matrix"),
    )


def retention_labels(view: DataFrame) -> DataFrame:
    return view.select(
        year_month_label(F.col("cohort_month")).alias("cohort_label"),
        F.concat(F.lit("M"), F.col("cohort_index").cast("string")).alias("offset_label"),
        percent_or_dash(F.col("retention")).alias("cell_label"),
    )


def cohort_sizes(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Signups per month and how many of them ever bought."""
    buyers = lines.select("customer_id").distinct().withColumn("_bought", F.lit(1))
    flagged = listed.select("customer_id", month_start(F.col("signup_date")).alias("cohort_month")).join(
        buyers, "customer_id", "left"
    )
    return flagged.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("signups"), F.count("_bought").alias("buyers")
    )


def monthly_active_buyers(lines: DataFrame) -> DataFrame:
    """Distinct buyers and first-time buyers per month on a dense month axis."""
    buyer_months = lines.select(
        "customer_id", month_start(F.col("order_date")).alias("month")
    ).distinct()
    active = buyer_months.groupBy("month").agg(F.count(F.lit(1)).alias("active_buyers"))
    first = buyer_months.groupBy("customer_id").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_buyers"))
    bounds = lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return (
        month_spine(bounds)
        .join(active, "month", "left")
        .join(new, "month", "left")
        .select(
            "month",
            F.coalesce("active_buyers", F.lit(0)).cast("long").alias("active_buyers"),
            F.coalesce("new_buyers", F.lit(0)).cast("long").alias("new_buyers"),
        )
        .orderBy("month")
    )
