"""Recency-frequency-monetary scoring and segmentation.

Per buyer: last order, number of orders, total spend and days since the
last order.  Each measure becomes a 1-5 quintile score:

* R: quintile of recency by minimum rank, reversed (most recent = 5);
* F: quintile of a *unique* position by (frequency, customer_id), so equal
  order counts can get different scores;
* M: quintile of spend by minimum rank.

Ranks are exact and global but computed with ``operators.ranking``, so no
step gathers all buyers into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.scoring import quantile_bucket, segment_of
from shoplens.operators.orders import SUM_MONEY, money_sum, snapshot_date
from shoplens.operators.ranking import min_rank, prefix_sums
from shoplens.sources.workspace import materialize


def rfm_base(lines: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """customer_id, last_order, frequency, monetary, recency (days to snapshot, >= 1).

    ``snapshot`` is the one-row ``snapshot_date`` of the lines, if it is known already.
    """
    buyers = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.countDistinct("order_id").alias("frequency"),
        money_sum("revenue").alias("monetary"),
    )
    snap = F.broadcast(snapshot or snapshot_date(lines))
    return buyers.crossJoin(snap).select(
        "customer_id",
        "last_order",
        "frequency",
        "monetary",
        F.greatest(F.lit(1), F.datediff("snapshot_date", "last_order")).cast("int").alias("recency"),
    )


def _stored(base: DataFrame) -> tuple[DataFrame, Column]:
    """The buyers, stored because a rank reads them more than once, and their number."""
    base = materialize(base)
    return base, F.lit(base.count())


def _add_recency_score(base: DataFrame, n: Column) -> DataFrame:
    ranked = min_rank(base, "recency", out="_rank")
    return ranked.withColumn("R_score", (F.lit(6) - quantile_bucket(F.col("_rank"), n)).cast("int")).drop("_rank")


def _add_monetary_score(base: DataFrame, n: Column) -> DataFrame:
    ranked = min_rank(base, "monetary", out="_rank")
    return ranked.withColumn("M_score", quantile_bucket(F.col("_rank"), n)).drop("_rank")


def _add_frequency_score(base: DataFrame, n: Column) -> DataFrame:
    ranked = frequency_rank(base, out="_rank")
    return ranked.withColumn("F_score", quantile_bucket(F.col("_rank"), n)).drop("_rank")


def recency_scores(base: DataFrame) -> DataFrame:
    return _add_recency_score(*_stored(base))


def monetary_scores(base: DataFrame) -> DataFrame:
    return _add_monetary_score(*_stored(base))


def frequency_rank(base: DataFrame, out: str = "frequency_rank") -> DataFrame:
    """1-based unique position by frequency, then customer_id (code point order)."""
    return prefix_sums(base, ["frequency", "customer_id"], position=out)


def frequency_scores(base: DataFrame) -> DataFrame:
    return _add_frequency_score(*_stored(base))


def rfm_scores(base: DataFrame) -> DataFrame:
    """Add R_score, F_score, M_score and RFM_sum to an ``rfm_base`` frame."""
    base, n = _stored(base)
    scored = _add_frequency_score(_add_monetary_score(_add_recency_score(base, n), n), n)
    return scored.withColumn(
        "RFM_sum", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")
    )


def with_segment(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "segment", segment_of(F.col("R_score"), F.col("F_score"), F.col("M_score"))
    )


def rfm_segments(lines: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Per buyer: all measures, the three scores, their sum and the segment."""
    return with_segment(rfm_scores(rfm_base(lines, snapshot)))


def attach_profile(rfm: DataFrame, listed: DataFrame) -> DataFrame:
    """Left join the shopper's region and planted class; unlisted buyers stay.

    Both sides are one row per customer, so the join key is not skewed.
    """
    profile = listed.select("customer_id", "region", "segment_true")
    return rfm.join(profile, "customer_id", "left")


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per non-empty segment: buyers and mean spend, orders and recency."""
    return (
        segmented.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
            F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
            F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        )
        .orderBy(F.col("avg_monetary").desc(), F.col("segment"))
    )


def segment_share(summary: DataFrame) -> DataFrame:
    """Mean spend as a whole percentage of the best segment's mean spend."""
    best = summary.agg(F.max("avg_monetary").alias("_best"))
    share = F.try_divide(F.lit(100.0) * F.col("avg_monetary"), F.col("_best"))
    return (
        summary.crossJoin(F.broadcast(best))
        .select(
            "segment",
            "avg_monetary",
            F.when(F.col("_best") == 0, F.lit(None))
            .otherwise(F.round(share.cast("decimal(38,10)"), 0))
            .cast("int")
            .alias("share_pct"),
        )
        .orderBy(F.col("avg_monetary").desc(), F.col("segment"))
    )


def segment_region_counts(segmented_profiled: DataFrame) -> DataFrame:
    return segmented_profiled.groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(SUM_MONEY).alias("monetary")
    )


def segment_vs_true_class(segmented_profiled: DataFrame) -> DataFrame:
    cells = segmented_profiled.groupBy("segment", "segment_true").agg(
        F.count(F.lit(1)).alias("customers")
    )
    per_class = cells.groupBy(F.col("segment_true").alias("_class")).agg(
        F.sum("customers").alias("_class_total")
    )
    cond = F.col("segment_true").eqNullSafe(F.col("_class"))
    return cells.join(per_class, cond, "inner").select(
        "segment",
        "segment_true",
        "customers",
        (F.col("customers") / F.col("_class_total")).cast("double").alias("share"),
    )
