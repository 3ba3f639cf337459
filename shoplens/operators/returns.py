"""What buyers did after a date or a pause: churn-score back-tests and returns after inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.orders import snapshot_date
from shoplens.operators.ranking import min_rank
from shoplens.sources.workspace import materialize

OUTCOME_DAYS = 90


def with_orders_after(events: DataFrame, lines: DataFrame, day: str, days: int = OUTCOME_DAYS, out: str = "returned") -> DataFrame:
    """events with a flag: did the customer order within so many days after ``day``?

    An interval join without comparing all pairs: time is cut into periods as
    long as the interval, which then touches two of them at most, so both sides
    meet on customer and period.  A customer has at most one row per day there.
    events must be unique by customer_id and ``day``.
    """
    period = lambda date: F.floor(F.unix_date(date) / days)
    bought = lines.select("customer_id", "order_date").distinct().withColumn("_period", period(F.col("order_date")))
    first, last = F.date_add(day, 1), F.date_add(day, days)
    asked = events.select("customer_id", day, F.explode(F.array_distinct(F.array(period(first), period(last)))).alias("_period"))
    inside = F.col("order_date").between(first, last)
    back = asked.join(bought, ["customer_id", "_period"]).where(inside).select("customer_id", day).distinct().withColumn(out, F.lit(True))
    return events.join(back, ["customer_id", day], "left").withColumn(out, F.coalesce(out, F.lit(False)))


def risk_score_backtest(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Churn within 90 days after each model run, by decile of the run's scores (1: riskiest).

    Runs whose 90 days are not over yet are left out.  A shopper counts once per
    run, with the highest score.
    """
    latest = lines.agg(F.max("order_date").alias("latest"))
    runs = scores.groupBy("model_run").agg(F.max("scored_on").alias("scored_on")).crossJoin(F.broadcast(latest))
    judged = runs.where(F.date_add("scored_on", OUTCOME_DAYS) <= F.col("latest")).select("model_run", "scored_on")
    best = scores.where("score is not null").groupBy("model_run", "customer_id").agg(F.max("score").alias("score"))
    scored = materialize(best.join(judged, "model_run"))
    outcome = with_orders_after(scored.select("customer_id", "scored_on").distinct(), lines, "scored_on")
    ranked = min_rank(scored, "score", group=["model_run"], out="_rank", descending=True).join(outcome, ["customer_id", "scored_on"])
    totals = ranked.groupBy("model_run").agg(F.count(F.lit(1)).alias("_n"), F.avg((~F.col("returned")).cast("int")).alias("_rate"))
    decile = (1 + F.floor(10 * (F.col("_rank") - 1) / F.col("_n"))).cast("int")
    groups = ranked.join(totals, "model_run").groupBy("model_run", decile.alias("decile"), "_rate").agg(
        F.count(F.lit(1)).alias("shoppers"), F.count_if(~F.col("returned")).alias("churned")
    )
    rate = F.col("churned") / F.col("shoppers")
    return groups.select("model_run", "decile", "shoppers", "churned", rate.alias("churn_rate"), F.try_divide(rate, F.col("_rate")).alias("lift"))


def inactivity_returns(lines: DataFrame) -> DataFrame:
    """For every number of days without an order: how many pauses lasted longer, and how many of these ended.

    The pause after a buyer's last order is still open.  Pauses are counted by
    length first; the totals then come from that short table, summed from its end.
    """
    days = lines.select("customer_id", "order_date").distinct().crossJoin(F.broadcast(snapshot_date(lines)))
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))  # one row per day at most
    pauses = days.select(F.datediff(F.coalesce(following, "snapshot_date"), "order_date").alias("length"), following.isNull().alias("open"))
    lengths = pauses.groupBy("length").agg(F.count_if(~F.col("open")).alias("returned"), F.count_if("open").alias("still_open"))
    longest = lengths.agg(F.max("length").alias("longest")).where("longest > 1")
    axis = longest.select(F.explode(F.sequence(F.lit(1), F.col("longest") - 1)).alias("inactive_days"))
    longer = Window.orderBy(F.desc("inactive_days"))
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(longer).alias(name)
    counts = axis.join(lengths, F.col("length") == F.col("inactive_days") + 1, "left").select("inactive_days", total("returned"), total("still_open"))
    pauses = F.col("returned") + F.col("still_open")
    return counts.select("inactive_days", pauses.alias("pauses"), "returned", "still_open", (F.col("returned") / pauses).alias("return_rate"))
