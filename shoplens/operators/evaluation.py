"""Binary classifier evaluation over a scored table, per model run.

Input rows carry a group column (the model run), a ``score`` (probability of
class 1) and a 0/1 ``label``.  The prediction is ``score > threshold``, so a
score of exactly 0.5 is class 0.  Precision, recall and F1 are those of
class 1, and a ratio with a zero denominator is 0.

ROC work starts by collapsing rows to one per (run, distinct score) with
positive and negative counts; running counts over the score order come
from ``operators.ranking.prefix_sums``, so a run holding most rows is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rounding import round_half_even
from shoplens.operators.ranking import prefix_sums

THRESHOLD = 0.5
ROC_DISPLAY_POINTS = 50
APPROX_AUC_BINS = 100_000


def usable(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(
    scored: DataFrame, group: str = "model_run", score: str = "score", label: str = "label",
    threshold: float = THRESHOLD,
) -> DataFrame:
    pred = F.col(score) > threshold
    pos = F.col(label) == 1
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "*",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(tp * 2, tp * 2 + fp + fn).alias("f1"),
    )


def classification_metrics(scored: DataFrame, group: str = "model_run", **kw) -> DataFrame:
    counts = confusion_counts(usable(scored), group, **kw)
    return metrics_from_counts(counts).select(group, "n", "accuracy", "precision", "recall", "f1")


def confusion_matrix(scored: DataFrame, group: str = "model_run", score: str = "score",
                     label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """Four rows per run, (actual, predicted) in {0,1}^2, empty cells 0."""
    rows = usable(scored, score, label)
    cells = rows.groupBy(
        group,
        F.col(label).cast("int").alias("actual"),
        (F.col(score) > threshold).cast("int").alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("count"))
    runs = rows.select(group).distinct()
    grid = runs.crossJoin(
        rows.sparkSession.createDataFrame(
            [(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int"
        )
    )
    return grid.join(cells, [group, "actual", "predicted"], "left").select(
        group, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def score_counts(scored: DataFrame, group: str = "model_run", score: str = "score",
                 label: str = "label") -> DataFrame:
    """One row per (run, distinct score) with positive and negative row counts."""
    return usable(scored, score, label).groupBy(group, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _auc_from_counts(counts: DataFrame, group: str, exact: bool = True) -> DataFrame:
    """Pairs where the positive scores higher, ties half, over positives x negatives."""
    if exact:
        cum = prefix_sums(counts, ["score"], {"_neg_upto": "neg"}, group=[group], position=None)
    else:
        w = Window.partitionBy(group).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.withColumn("_neg_upto", F.sum("neg").over(w))
    contrib = F.col("pos").cast("double") * (
        (F.col("_neg_upto") - F.col("neg")).cast("double") + F.col("neg").cast("double") * 0.5
    )
    totals = cum.groupBy(group).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(contrib).alias("_wins"),
    )
    return totals.select(
        group,
        "positives",
        "negatives",
        F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives")).alias(
            "roc_auc"
        ),
    )


def roc_auc(scored: DataFrame, group: str = "model_run", score: str = "score",
            label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per run (null when a class is missing)."""
    return _auc_from_counts(score_counts(scored, group, score, label), group, exact=True)


def approx_roc_auc(scored: DataFrame, group: str = "model_run", score: str = "score",
                   label: str = "label", bins: int = APPROX_AUC_BINS) -> DataFrame:
    """Area under the ROC curve from a fixed-resolution score histogram.

    Scores are probabilities; they are bucketed into ``bins`` equal-width
    bins, so each run's working set is at most ``bins + 1`` rows however
    many rows were scored, and equal scores always share a bin.  Runs
    lacking a class are left out.
    """
    rows = usable(scored, score, label)
    b = F.floor(F.col(score) * bins).cast("long")
    counts = rows.groupBy(group, b.alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    out = _auc_from_counts(counts, group, exact=False)
    return out.where((F.col("positives") > 0) & (F.col("negatives") > 0))


def roc_points(scored: DataFrame, group: str = "model_run", score: str = "score",
               label: str = "label") -> DataFrame:
    """ROC points: one per distinct score, collinear interior points dropped, origin first.

    Columns: group, point_index (from 0), threshold, fpr, tpr.  Runs lacking
    either class are left out.
    """
    counts = score_counts(scored, group, score, label).withColumn("_desc", -F.col("score"))
    cum = prefix_sums(counts, ["_desc"], {"fp": "neg", "tp": "pos"}, group=[group], position="_i")
    totals = counts.groupBy(group).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.count(F.lit(1)).alias("_m")
    ).where((F.col("_P") > 0) & (F.col("_N") > 0))
    pts = cum.join(totals, group, "inner")

    prev = pts.select(group, (F.col("_i") + 1).alias("_i"), F.col("fp").alias("_fp_prev"),
                      F.col("tp").alias("_tp_prev"))
    nxt = pts.select(group, (F.col("_i") - 1).alias("_i"), F.col("fp").alias("_fp_next"),
                     F.col("tp").alias("_tp_next"))
    nb = pts.join(prev, [group, "_i"], "left").join(nxt, [group, "_i"], "left")
    collinear = (
        (F.col("_fp_prev") - 2 * F.col("fp") + F.col("_fp_next") == 0)
        & (F.col("_tp_prev") - 2 * F.col("tp") + F.col("_tp_next") == 0)
    )
    interior = (F.col("_i") > 1) & (F.col("_i") < F.col("_m"))
    kept = nb.where(~(interior & collinear))
    numbered = prefix_sums(kept, ["_i"], group=[group], position="point_index")
    points = numbered.select(
        group,
        F.col("point_index").cast("int").alias("point_index"),
        F.col("score").cast("double").alias("threshold"),
        (F.col("fp") / F.col("_N")).cast("double").alias("fpr"),
        (F.col("tp") / F.col("_P")).cast("double").alias("tpr"),
    )
    origin = totals.select(
        group,
        F.lit(0).alias("point_index"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def thin_curve(points: DataFrame, group: str = "model_run", k: int = ROC_DISPLAY_POINTS,
               dp: int = 4) -> DataFrame:
    """Keep min(k, n) evenly spaced points by position, rounded for display.

    Positions are floor(i * ((n - 1) / (k - 1))) in double precision for
    i = 0..k-1, the last pinned to n - 1; with n <= k every point is kept.
    """
    sizes = points.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    step = (F.col("_n") - 1).cast("double") / F.lit(float(k - 1))
    wanted = sizes.select(
        group, "_n", F.explode(F.sequence(F.lit(0), F.least(F.col("_n"), F.lit(k)) - 1)).alias("_j")
    ).select(
        group,
        F.when(F.col("_n") <= k, F.col("_j"))
        .when(F.col("_j") == k - 1, F.col("_n") - 1)
        .otherwise(F.floor(F.col("_j").cast("double") * step))
        .cast("int")
        .alias("position"),
    ).distinct()
    wanted = wanted.select(F.col(group).alias("_w_group"), "position")
    kept = points.join(
        wanted,
        (F.col(group) == F.col("_w_group")) & (F.col("point_index") == F.col("position")),
        "inner",
    )
    return kept.select(
        group,
        "position",
        round_half_even(F.col("fpr"), dp).alias("fpr"),
        round_half_even(F.col("tpr"), dp).alias("tpr"),
    )
