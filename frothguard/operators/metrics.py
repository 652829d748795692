"""Classification quality of scores: confusion counts, threshold metrics,
ranking metrics and threshold sweeps, all per grouping keys.

Every function takes a DataFrame with a 0/1 label ``y`` and a score ``score``
and returns one row per group, so a single job covers every experiment and
fold. Ratios with a zero divisor are 0, as in the usual library convention.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frothguard.operators.ordering import DEFAULT_BUCKETS, running_totals

# Decision-threshold grid: 181 points from 0.05 to 0.95, point i = 0.05 + i * 0.9 / 180.
GRID_POINTS = [0.05 + i * 0.9 / 180 for i in range(181)]
LOG_LOSS_EPS = 1e-6


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, groups: Sequence[str], pred: Column) -> DataFrame:
    """(groups..., tn, fp, fn, tp) counts; zero cells kept."""
    y = F.col("y")
    return df.groupBy(*groups).agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )


def f1_from(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def macro_from_counts(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy and unweighted class means of precision, recall and F1.

    A class counts only if it occurs among labels or predictions.
    """
    has1 = ((tp + fn) > 0) | ((tp + fp) > 0)
    has0 = ((tn + fp) > 0) | ((tn + fn) > 0)
    classes = has0.cast("int") + has1.cast("int")

    def mean(v0: Column, v1: Column) -> Column:
        return F.try_divide(
            F.when(has0, v0).otherwise(0.0) + F.when(has1, v1).otherwise(0.0), classes.cast("double")
        )

    return {
        "accuracy": F.try_divide((tp + tn).cast("double"), (tp + tn + fp + fn).cast("double")),
        "precision_macro": mean(ratio(tn, tn + fn), ratio(tp, tp + fp)),
        "recall_macro": mean(ratio(tn, tn + fp), ratio(tp, tp + fn)),
        "f1_macro": mean(f1_from(tn, fn, fp), f1_from(tp, fp, fn)),
    }


def threshold_metrics(df: DataFrame, groups: Sequence[str], threshold: Column) -> DataFrame:
    """Counts, accuracy, balanced accuracy, precision, recall, F1, Brier and log loss.

    ``threshold`` may be a literal or a column; predict 1 when score >= it.
    """
    y = F.col("y")
    p = F.col("score")
    pred = (p >= threshold).cast("int")
    clipped = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.avg(y.cast("double")).alias("valid_positive_rate"),
        F.avg(F.pow(p - y, 2)).alias("brier"),
        F.avg(-(y * F.log(clipped) + (1 - y) * F.log(1 - clipped))).alias("_ll"),
        F.first(threshold, ignorenulls=True).alias("threshold"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    pos, neg = tp + fn, tn + fp
    recall = ratio(tp, pos)
    specificity = ratio(tn, neg)
    both = (pos > 0) & (neg > 0)
    balanced = F.when(both, (recall + specificity) / 2).when(pos > 0, recall).otherwise(specificity)
    return agg.select(
        *groups, "rows", "valid_positive_rate", "threshold",
        ((tp + tn) / F.col("rows")).alias("accuracy"),
        balanced.alias("balanced_accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        recall.alias("recall"),
        f1_from(tp, fp, fn).alias("f1"),
        "brier",
        F.when(both, F.col("_ll")).alias("log_loss"),
        "tn", "fp", "fn", "tp",
    )


def ranking_metrics(df: DataFrame, groups: Sequence[str], buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """ROC-AUC (ties count half) and average precision per group; null with one class.

    Scores are reduced to class counts per distinct score, then running counts
    in score order give, for each distinct score s, the negatives below it
    (ROC) and the positives and negatives at or above it (precision at s).
    """
    per_score = df.groupBy(*groups, "score").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    cum = running_totals(per_score, groups, "score", ["pos", "neg"], buckets=buckets)
    totals = per_score.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = cum.join(totals, list(groups)) if groups else cum.crossJoin(totals)
    neg_below = F.col("neg_cum") - F.col("neg")
    pos_at_or_above = F.col("P") - F.col("pos_cum") + F.col("pos")
    neg_at_or_above = F.col("N") - F.col("neg_cum") + F.col("neg")
    out = joined.groupBy(*groups).agg(
        F.sum(F.col("pos") * (neg_below + F.col("neg") / 2.0)).alias("_auc"),
        F.sum(F.col("pos") * pos_at_or_above / (pos_at_or_above + neg_at_or_above)).alias("_ap"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return out.select(
        *groups,
        F.when(both, F.col("_auc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.col("_ap") / F.col("P")).alias("pr_auc"),
    )


def grid_cell(score: Column) -> Column:
    """Number of grid points at or below ``score`` (0 to 181)."""
    grid = F.array(*[F.lit(t) for t in GRID_POINTS])
    return F.size(F.filter(grid, lambda t: t <= score))


def sweep_counts(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Confusion counts at every grid point, per group: (groups..., i, t, tn, fp, fn, tp).

    Each score maps to its grid cell, so the group reduces to at most 182 cells
    before any ordering; suffix sums over the cells give the counts of scores
    at or above each point.
    """
    spark = df.sparkSession
    cells = df.groupBy(*groups, grid_cell(F.col("score")).alias("cell")).agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    grid = spark.range(0, 181).select(F.col("id").cast("int").alias("i"))
    keys = cells.select(*groups).distinct()
    full = keys.crossJoin(F.broadcast(grid)).join(
        cells.withColumnRenamed("cell", "i"), [*groups, "i"], "left"
    ).fillna(0, subset=["pos", "neg"])
    # Scores above the last point fall in cell 181, which predicts 1 at every point.
    top = cells.filter(F.col("cell") == 181).select(*groups, F.col("pos").alias("_p181"), F.col("neg").alias("_n181"))
    totals = cells.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    suffix = Window.partitionBy(*groups).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, -1)
    with_sums = (
        full.join(top, list(groups), "left").fillna(0, subset=["_p181", "_n181"])
        .withColumn("tp", F.coalesce(F.sum("pos").over(suffix), F.lit(0)) + F.col("_p181"))
        .withColumn("fp", F.coalesce(F.sum("neg").over(suffix), F.lit(0)) + F.col("_n181"))
        .join(totals, list(groups))
    )
    t_of = F.element_at(F.array(*[F.lit(t) for t in GRID_POINTS]), F.col("i") + 1)
    return with_sums.select(
        *groups, "i", t_of.alias("t"),
        (F.col("N") - F.col("fp")).alias("tn"), "fp", (F.col("P") - F.col("tp")).alias("fn"), "tp",
    )


def best_threshold(df: DataFrame, groups: Sequence[str], objective: str = "f1") -> DataFrame:
    """(groups..., threshold, best) maximising F1 of class 1 (``f1``) or macro F1
    (``f1_macro``) over the grid; the lowest point wins ties."""
    sweep = sweep_counts(df, groups)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    value = f1_from(tp, fp, fn) if objective == "f1" else macro_from_counts(tn, fp, fn, tp)["f1_macro"]
    scored = sweep.withColumn("_v", value)
    return scored.groupBy(*groups).agg(
        F.max_by(F.col("t"), F.struct(F.col("_v"), -F.col("i"))).alias("threshold"),
        F.max("_v").alias("best"),
    )
