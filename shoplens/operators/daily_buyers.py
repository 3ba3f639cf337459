"""Small stored summaries of each day's buyers, which answer any range of days.

A summary is a sketch of fixed size.  Sketches of several days, or of lines that
arrive later for the same day, merge without loss, so lines are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRECISION = 14  # 2^14 cells of one byte: a standard error of 0.8 %
SUMMARIES = "order_date date, buyers binary"


def summarise_days(lines: DataFrame) -> DataFrame:
    """One summary per order day."""
    return lines.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("buyers"))


def add_lines(lines: DataFrame, path: str) -> None:
    """Store the summaries of newly arrived lines beside those that ``path`` has; earlier lines are not read."""
    summarise_days(lines).write.mode("append").parquet(path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per day from all that have been stored."""
    return spark.read.schema(SUMMARIES).parquet(path).groupBy("order_date").agg(F.hll_union_agg("buyers").alias("buyers"))


def rolling_active_buyers(summaries: DataFrame, days: int = 90) -> DataFrame:
    """day and active_buyers: about how many buyers ordered on that day or in the days before it, so many in all.

    Every day from the first to the last summary has a row.
    """
    span = summaries.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    axis = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    until = F.least(F.date_add("order_date", days - 1), F.col("last"))
    covered = summaries.crossJoin(F.broadcast(span)).select(F.explode(F.sequence("order_date", until)).alias("day"), "buyers")
    active = covered.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_buyers"))
    return axis.join(active, "day", "left").select("day", F.coalesce("active_buyers", F.lit(0)).cast("long").alias("active_buyers"))
