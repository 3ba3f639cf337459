"""Campaign lists from segments and churn scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each campaign and the buyers it is for.
CAMPAIGNS = {
    "Win-back": "segment = 'At Risk'",
    "No paid retargeting": "segment = 'Lost'",
    "Retention offer": "churn_score > 0.5",
}


def campaign_audience(segmented: DataFrame, scores: DataFrame, model_run: str, campaigns: dict[str, str] = CAMPAIGNS) -> DataFrame:
    """One row per campaign and buyer it applies to; a buyer can be in several.

    churn_score is the buyer's highest score in the model run, null without one.
    """
    highest = scores.where(F.col("model_run") == model_run).groupBy("customer_id").agg(F.max("score").alias("churn_score"))
    buyers = segmented.select("customer_id", "segment", "monetary").join(highest, "customer_id", "left")
    chosen = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in campaigns.items()]))
    return buyers.select(F.explode(chosen).alias("campaign"), "customer_id", "segment", "monetary", "churn_score")
