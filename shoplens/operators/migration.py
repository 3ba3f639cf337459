"""Every buyer's segment at every month start, and the moves between segments.

A line counts from the first month start after its day.  Lines are summed once
per buyer and month; running totals then give the buyer's figures at each month
start, and months without orders carry the last ones on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start
from shoplens.functions.scoring import quantile_bucket, segment_of
from shoplens.operators.orders import SUM_MONEY, money_sum
from shoplens.operators.ranking import min_rank, prefix_sums
from shoplens.sources.workspace import materialize

NO_ORDERS = "No orders yet"


def _monthly_figures(lines: DataFrame) -> DataFrame:
    """Per buyer and month start from which lines count: latest order day, spend and orders not seen before."""
    dated = lines.withColumn("month", F.add_months(month_start(F.col("order_date")), 1))
    sums = dated.groupBy("customer_id", "month").agg(F.max("order_date").alias("last_order"), money_sum("revenue").alias("monetary"))
    first = dated.groupBy("customer_id", "order_id").agg(F.min("month").alias("month"))
    orders = first.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("frequency"))
    return sums.join(orders, ["customer_id", "month"], "left")


def buyer_states(lines: DataFrame) -> DataFrame:
    """month, customer_id, recency, frequency and monetary at every month start that has earlier lines of the buyer.

    The last month start is not after the day that follows the latest order.
    """
    last = lines.agg(month_start(F.date_add(F.max("order_date"), 1)).alias("last_month"))
    monthly = _monthly_figures(lines).crossJoin(F.broadcast(last)).where("month <= last_month")
    order = Window.partitionBy("customer_id").orderBy("month")  # one row per month at most
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.col("last_month"))
    known = monthly.select(
        "customer_id",
        F.max("last_order").over(running).alias("last_order"),
        F.sum(F.coalesce("frequency", F.lit(0))).over(running).alias("frequency"),
        F.sum("monetary").over(running).cast(SUM_MONEY).alias("monetary"),
        F.sequence("month", until, F.expr("interval 1 month")).alias("months"),
    )
    carried = known.select(F.explode("months").alias("month"), "customer_id", "last_order", "frequency", "monetary")
    return carried.select("month", "customer_id", F.datediff("month", "last_order").alias("recency"), "frequency", "monetary")


def segments_by_month(lines: DataFrame) -> DataFrame:
    """month, customer_id and segment; scores are quintiles among the buyers of the same month."""
    states = materialize(buyer_states(lines))
    sizes = states.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))  # one row per month
    scored = states.join(F.broadcast(sizes), "month")
    for measure, score in (("recency", "_r"), ("monetary", "_m")):
        scored = min_rank(scored, measure, group=["month"], out=score)
    scored = prefix_sums(scored, ["frequency", "customer_id"], group=["month"], position="_f")
    r, f, m = (quantile_bucket(F.col(rank), F.col("_n")) for rank in ("_r", "_f", "_m"))
    return scored.select("month", "customer_id", segment_of(6 - r, f, m).alias("segment"))


def segment_migration(lines: DataFrame) -> DataFrame:
    """Buyers per month and pair of the segment a month earlier and the segment then."""
    before = F.lag("segment", 1, NO_ORDERS).over(Window.partitionBy("customer_id").orderBy("month"))
    moves = segments_by_month(lines).select("month", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("buyers"))
