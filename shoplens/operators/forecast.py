"""Monthly revenue forecasts per category.

The model is a level times a seasonal index.  A month's index is its revenue
over the mean of the seven months around it, which cancels a steady trend,
averaged over the years; the level is the mean of the last three months, each
divided by its own index.  It works on a table of one row per category and
month, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start
from shoplens.operators.orders import SUM_MONEY, money_sum
from shoplens.operators.repair import spelling_key
from shoplens.sources.workspace import materialize

HORIZON = 3
AROUND = 3
RECENT = 3


def monthly_category_series(lines: DataFrame) -> DataFrame:
    """category, month, revenue and last: every category in every month from the first order to last.

    last is the last calendar month that is over by the latest order date.
    """
    month = month_start(F.col("order_date"))
    sums = lines.where("category is not null").groupBy(spelling_key("category").alias("category"), month.alias("month")).agg(money_sum("revenue").alias("revenue"))
    latest = F.max("order_date")
    span = lines.agg(month_start(F.min("order_date")).alias("first"), F.add_months(month_start(F.date_add(latest, 1)), -1).alias("last"))
    begin = F.least("first", F.add_months("last", 1 - HORIZON))
    axis = span.where("last is not null").select("last", F.explode(F.sequence(begin, F.greatest("first", "last"), F.expr("interval 1 month"))).alias("month"))
    every = sums.select("category").distinct().crossJoin(F.broadcast(axis))
    return every.join(sums, ["category", "month"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY))


def forecast_after(series: DataFrame, until: Column) -> DataFrame:
    """category, month and forecast for the months that follow ``until``, learned from those up to it."""
    past = series.where(F.col("month") <= until).withColumn("revenue", F.col("revenue").cast("double"))
    window = Window.partitionBy("category").orderBy("month")
    near = window.rowsBetween(-AROUND, AROUND)
    whole = F.count(F.lit(1)).over(near) == 2 * AROUND + 1
    ratio = F.when(whole, F.try_divide("revenue", F.avg("revenue").over(near)))
    seasons = past.withColumn("ratio", ratio).groupBy("category", F.month("month").alias("season")).agg(F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("factor"))
    recent = past.where(F.col("month") > F.add_months(until, -RECENT)).withColumn("season", F.month("month")).join(seasons, ["category", "season"])
    levels = recent.groupBy("category").agg(F.avg(F.when(F.col("factor") > 0, F.col("revenue") / F.col("factor")).otherwise(0)).alias("level"))
    ahead = F.sequence(F.add_months(until, 1), F.add_months(until, HORIZON), F.expr("interval 1 month"))
    wanted = series.select("category", F.explode(ahead).alias("month")).distinct().withColumn("season", F.month("month"))
    value = F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0)))
    return wanted.join(levels, "category", "left").join(seasons, ["category", "season"], "left").select("category", "month", value.alias("forecast"))


def revenue_forecast(lines: DataFrame) -> DataFrame:
    """The next three months per category, and the last three as a back-test that learns from earlier months only."""
    series = materialize(monthly_category_series(lines))
    tested = forecast_after(series, F.add_months("last", -HORIZON)).join(series, ["category", "month"], "left")
    ahead = forecast_after(series, F.col("last"))
    return tested.select("category", "month", F.lit(True).alias("held_out"), F.col("revenue").alias("actual"), "forecast").unionByName(
        ahead.select("category", "month", F.lit(False).alias("held_out"), F.lit(None).cast(SUM_MONEY).alias("actual"), "forecast")
    )
