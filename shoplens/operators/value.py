"""Expected spend of each buyer in the next 90 days.

Buyers with similar habits (days since the last order and number of orders, both
in doubling steps) keep a similar share of their former daily spend.  That share
is learned from the 90 days before the forecast begins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.orders import SUM_MONEY, money_sum, snapshot_date

DAYS = 90
_LONGEST_BREAK, _MOST_ORDERS = 7, 4  # the last doubling step of each habit


def buyer_spend(lines: DataFrame, start: dt.date) -> DataFrame:
    """Buyers with lines before ``start``: past_spend, daily (about how much a day), habits, and next_spend in the 90 days from then on."""
    day = F.lit(start)
    before = F.col("order_date") < day
    known = lines.where(F.col("order_date") < F.date_add(day, DAYS)).groupBy("customer_id").agg(
        money_sum(F.when(before, F.col("revenue"))).alias("past_spend"),
        money_sum(F.when(~before, F.col("revenue"))).alias("next_spend"),
        F.min("order_date").alias("first"),
        F.max(F.when(before, F.col("order_date"))).alias("last"),
        F.count_distinct(F.when(before, F.col("order_id"))).alias("orders"),
    ).where("last is not null")
    step = lambda count, most: F.least(F.lit(most), F.floor(F.log2(count))).cast("int")
    return known.select(
        "customer_id", "past_spend", "next_spend",
        (F.col("past_spend").cast("double") / (F.datediff(day, "first") + DAYS)).alias("daily"),
        step(F.datediff(day, "last"), _LONGEST_BREAK).alias("pause"), step(F.col("orders"), _MOST_ORDERS).alias("habit"),
    )


def value_forecast(lines: DataFrame, start: dt.date) -> DataFrame:
    """buyer_spend with forecast, learned from lines before ``start`` only."""
    learned = buyer_spend(lines.where(F.col("order_date") < F.lit(start)), start - dt.timedelta(DAYS))
    kept = learned.groupBy("pause", "habit").agg(F.try_divide(F.sum("next_spend").cast("double"), F.sum("daily")).alias("days_kept"))
    buyers = buyer_spend(lines, start).join(F.broadcast(kept), ["pause", "habit"], "left")  # at most 40 rows
    return buyers.withColumn("forecast", F.greatest(F.lit(0.0), F.col("daily") * F.coalesce("days_kept", F.lit(float(DAYS)))))


def customer_value_forecast(lines: DataFrame) -> DataFrame:
    """Each buyer's forecast from the snapshot on, and a back-test (held_out) of the 90 days before it."""
    snapshot = snapshot_date(lines).first()[0]
    if snapshot is None:
        snapshot = dt.date(1970, 1, 1)  # an empty table has no buyers whatever the date
    tested, ahead = value_forecast(lines, snapshot - dt.timedelta(DAYS)), value_forecast(lines, snapshot)
    columns = lambda rows, held_out, actual: rows.select(F.lit(held_out).alias("held_out"), "customer_id", "past_spend", "forecast", actual.cast(SUM_MONEY).alias("actual"))
    return columns(tested, True, F.col("next_spend")).unionByName(columns(ahead, False, F.lit(None)))
