"""Churn features, eligibility, labels, region codes, split and class weights.

Features per buyer come from order baskets: order count, spend, mean order
value, the most categories in any *one* order, and the mean of per-order
mean discounts.  Eligible buyers are listed shoppers with at least
``min_tenure`` days from signup to the snapshot.  The default label looks
back: churned when the last order is more than ``inactive_days`` old at the
snapshot, over the same history the features use.  ``forward_labels`` gives
a true forecast label instead: features up to a cutoff, churn when nothing
is bought in the following ``inactive_days``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import checked_broadcast_join
from shoplens.operators.orders import SUM_MONEY, buyer_baskets, snapshot_date
from shoplens.operators.ranking import prefix_sums
from shoplens.sources.workspace import materialize

FEATURES = [
    "frequency",
    "monetary",
    "avg_order_value",
    "distinct_categories",
    "avg_discount_used",
    "tenure_days",
    "region_enc",
]
MIN_TENURE_DAYS = 90
INACTIVE_DAYS = 90
TEST_FRACTION = 0.25
SPLIT_SEED = 42


def customer_features(lines: DataFrame) -> DataFrame:
    baskets = buyer_baskets(lines)
    return baskets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_value").cast(SUM_MONEY).alias("monetary"),
        (F.sum("order_value").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
        F.max("n_categories").alias("distinct_categories"),
        F.avg("avg_discount").alias("avg_discount_used"),
        F.max("order_date").alias("last_order"),
    )


def label_buyers(
    features: DataFrame,
    listed: DataFrame,
    as_of: DataFrame,
    min_tenure: int = MIN_TENURE_DAYS,
) -> DataFrame:
    """Join listed shoppers, add recency and tenure to the one-row ``as_of`` date, keep tenured."""
    profile = listed.select("customer_id", "region", "signup_date")
    joined = features.join(profile, "customer_id", "inner").crossJoin(F.broadcast(as_of))
    return (
        joined.withColumn("recency", F.datediff("as_of", "last_order").cast("int"))
        .withColumn("tenure_days", F.datediff("as_of", "signup_date").cast("int"))
        .where(F.col("tenure_days") >= min_tenure)
    )


def churn_labels(
    lines: DataFrame,
    listed: DataFrame,
    min_tenure: int = MIN_TENURE_DAYS,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    as_of = snapshot_date(lines).select(F.col("snapshot_date").alias("as_of"))
    labelled = label_buyers(customer_features(lines), listed, as_of, min_tenure)
    return labelled.withColumn("churned", (F.col("recency") > inactive_days).cast("int")).select(
        "customer_id",
        "frequency",
        "monetary",
        "avg_order_value",
        "distinct_categories",
        "avg_discount_used",
        "recency",
        "tenure_days",
        "region",
        "churned",
    )


def forward_labels(
    lines: DataFrame,
    listed: DataFrame,
    cutoff: str | None = None,
    min_tenure: int = MIN_TENURE_DAYS,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Features from orders before the cutoff; churned = no order in [cutoff, cutoff + inactive_days).

    The cutoff defaults to ``inactive_days`` before the snapshot, so the
    label window is fully observed.
    """
    # The date is fetched first: as a constant it reaches the file reader, which skips files by it.
    day = F.lit(cutoff).cast("date")
    if cutoff is None:
        day = F.date_sub(F.lit(snapshot_date(lines).first()[0]).cast("date"), inactive_days)
    as_of = lines.sparkSession.range(1).select(day.alias("as_of"))
    before = lines.where(F.col("order_date") < day)
    window = lines.where((F.col("order_date") >= day) & (F.col("order_date") < F.date_add(day, inactive_days)))
    returned = window.select("customer_id").distinct().withColumn("_returned", F.lit(1))
    labelled = label_buyers(customer_features(before), listed, as_of, min_tenure)
    return (
        labelled.join(returned, "customer_id", "left")
        .withColumn("churned", F.when(F.col("_returned").isNull(), 1).otherwise(0).cast("int"))
        .select(
            "customer_id",
            "frequency",
            "monetary",
            "avg_order_value",
            "distinct_categories",
            "avg_discount_used",
            "recency",
            "tenure_days",
            "region",
            "churned",
        )
    )


def churn_summary(labelled: DataFrame) -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("long").alias("n_churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("n_churned").cast("double"), F.col("n_eligible")))


def churn_rate_by(labelled: DataFrame, key: str) -> DataFrame:
    return labelled.groupBy(key).agg(
        F.count(F.lit(1)).alias("eligible"),
        F.sum("churned").cast("long").alias("churned"),
        (F.sum("churned") / F.count(F.lit(1))).cast("double").alias("churn_rate"),
    )


def region_codes(labelled: DataFrame) -> DataFrame:
    """Ordinal code per stored region: 0..k-1 in code-point order, null region gets k."""
    regions = labelled.select("region").where(F.col("region").isNotNull()).distinct()
    coded = prefix_sums(regions, ["region"], position="_pos").select(
        "region", (F.col("_pos") - 1).cast("int").alias("region_enc")
    )
    k = regions.agg(F.count(F.lit(1)).cast("int").alias("region_enc"))
    has_null = labelled.where(F.col("region").isNull()).limit(1).select(F.lit(None).cast("string").alias("region"))
    null_row = has_null.crossJoin(k)
    return coded.unionByName(null_row)


def with_region_code(labelled: DataFrame, codes: DataFrame, max_broadcast_rows: int = 200_000) -> DataFrame:
    """Attach ``region_enc``; the code table is broadcast only after a size check.

    Buyers crowd into a few regions, so a shuffle join on region would put
    each big region in one task; the code table has one row per region
    spelling and is broadcast when it fits under ``max_broadcast_rows``.
    Beyond that, only the big regions' codes are.
    """
    keys = [F.col("region").isNull().alias("_missing"), F.coalesce("region", F.lit("")).alias("_region")]
    joined = checked_broadcast_join(labelled.select("*", *keys), codes.select("region_enc", *keys), ["_missing", "_region"], "left", max_broadcast_rows)
    return joined.drop("_missing", "_region")


def feature_matrix(labelled: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Eligible buyers with the seven model features as doubles and a double label.

    ``carry`` names extra input columns to keep (such as a split flag).
    """
    coded = with_region_code(labelled, region_codes(labelled))
    cols = {
        "frequency": F.col("frequency"),
        "monetary": F.col("monetary"),
        "avg_order_value": F.col("avg_order_value"),
        "distinct_categories": F.col("distinct_categories"),
        "avg_discount_used": F.coalesce(F.col("avg_discount_used"), F.lit(0.0)),
        "tenure_days": F.col("tenure_days"),
        "region_enc": F.col("region_enc"),
    }
    return coded.select(
        "customer_id",
        "churned",
        *carry,
        *[cols[name].cast("double").alias(name) for name in FEATURES],
        F.col("churned").cast("double").alias("label"),
    )


def split_quotas(n_by_class: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ceil(fraction x n) shared by largest remainder."""
    n = sum(n_by_class.values())
    if n == 0:
        return {c: 0 for c in n_by_class}
    t = math.ceil(test_fraction * n)
    quotas = {c: (t * nc) // n for c, nc in n_by_class.items()}
    left = t - sum(quotas.values())
    if left > 0:
        order = sorted(n_by_class, key=lambda c: (-((t * n_by_class[c]) % n), -n_by_class[c], c))
        for c in order[:left]:
            quotas[c] += 1
    return quotas


def stratified_split(
    labelled: DataFrame,
    label: str = "churned",
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    key: str = "customer_id",
) -> DataFrame:
    """Add ``is_test``: exact per-class quotas, members chosen by a seeded hash order.

    Within each class rows are ordered by md5(seed:key) and the first
    ``quota`` rows are held out, which is repeatable for the same input and
    seed.  Positions come from ``prefix_sums``, so even a class holding most
    rows is never ranked in one task.
    """
    # Counting the classes and ranking within them both read the eligible
    # buyers; fix them once instead of recomputing them from the lines.
    labelled = materialize(labelled)
    counts = {int(r[0]): int(r[1]) for r in labelled.groupBy(label).count().collect()}
    quotas = split_quotas(counts, test_fraction)
    hashed = labelled.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
    positioned = prefix_sums(hashed, ["_h", key], group=[label], position="_class_pos")
    quota_col = F.lit(0)
    for c, q in quotas.items():
        quota_col = F.when(F.col(label) == c, F.lit(q)).otherwise(quota_col)
    return positioned.withColumn("is_test", F.col("_class_pos") <= quota_col).drop("_h", "_class_pos")


def class_weights(split: DataFrame, label: str = "churned") -> DataFrame:
    """Balanced weights from training rows: n_train / (2 x n_class), also when only one class is there."""
    train = split.where(~F.col("is_test"))
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    totals = per_class.agg(F.sum("train_rows").alias("_n"))
    return per_class.crossJoin(F.broadcast(totals)).select(
        F.col(label).cast("int").alias(label),
        "train_rows",
        (F.col("_n") / (2 * F.col("train_rows"))).cast("double").alias("weight"),
    )
