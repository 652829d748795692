"""Jobs over out-of-fold risk scores: fold metrics, summaries, baseline tests,
leaderboards, decisions, and score-file validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.columns import LABEL, TARGET
from frothguard.functions.stats import paired_tests
from frothguard.operators import metrics as mt
from frothguard.operators.quantiles import exact_percentiles, wide_percentiles
from frothguard.operators.rollup import modelling_table
from frothguard.operators.scores import annotate, scored_hours
from frothguard.sources.sinks import output_dir, write_parquet
from frothguard.sources.tables import read_raw_readings, read_risk_scores, read_table

FOLD_METRIC_COLUMNS = [
    "experiment", "fold", "rows", "valid_positive_rate", "threshold", "accuracy", "balanced_accuracy",
    "precision", "recall", "f1", "brier", "roc_auc", "pr_auc", "log_loss",
]
SUMMARY_METRICS = ["balanced_accuracy", "precision", "recall", "f1", "brier", "roc_auc", "pr_auc", "log_loss"]
SETTING_COLUMNS = ["model_family", "impute", "missing_indicator", "clip", "sampling", "class_weight"]
BASELINE = "prior_baseline"
SPLIT_CUT = "2026-05-01 00:00:00"


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored hours J, persisted because every metric job reads it several times."""
    m = modelling_table(read_raw_readings(spark, data_dir))
    return scored_hours(read_risk_scores(spark, data_dir), m).persist()


def fold_metrics(j: DataFrame) -> DataFrame:
    """Per experiment and fold at 0.5, plus fold 0 pooled at the F1-tuned threshold."""
    pooled_t = mt.best_threshold(j, ["experiment"], "f1").select("experiment", "threshold")
    per_fold = j.withColumn("threshold", F.lit(0.5))
    pooled = j.withColumn("fold", F.lit(0)).join(F.broadcast(pooled_t), "experiment")
    stacked = per_fold.unionByName(pooled)
    quality = mt.threshold_metrics(stacked, ["experiment", "fold"], F.col("threshold"))
    ranking = mt.ranking_metrics(stacked, ["experiment", "fold"])
    return quality.join(ranking, ["experiment", "fold"]).select(*FOLD_METRIC_COLUMNS)


def experiment_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_metrics(load_scored(spark, data_dir))


def summarise(folds: DataFrame, settings: DataFrame) -> DataFrame:
    """Mean, sample spread and 95% interval of each metric over fold rows 1-5."""
    real = folds.filter(F.col("fold").between(1, 5))
    aggs = [F.count(F.lit(1)).alias("_k")]
    for m in SUMMARY_METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    per = real.groupBy("experiment").agg(*aggs)
    out = per.join(settings.select("experiment", *SETTING_COLUMNS), "experiment", "left")
    cols = ["experiment", *SETTING_COLUMNS]
    for m in SUMMARY_METRICS:
        half = F.lit(1.96) * F.col(f"{m}_std") / F.sqrt(F.col("_k"))
        cols += [F.col(f"{m}_mean"), F.col(f"{m}_std"),
                 (F.col(f"{m}_mean") - half).alias(f"{m}_ci95_low"), (F.col(f"{m}_mean") + half).alias(f"{m}_ci95_high")]
    return out.select(*cols)


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise(experiment_fold_metrics(spark, data_dir), read_table(spark, data_dir, "experiment_settings"))


def holm(df: DataFrame, p: str, out: str) -> DataFrame:
    """Holm step-down adjustment over all rows of a small result table.

    Ascending p, nulls last and counted in m; adjusted = running max of
    min((m - rank + 1) * p, 1); null stays null.
    """
    order = Window.orderBy(F.col(p).asc_nulls_last(), *[F.col(c) for c in df.columns if c != p])
    every = Window.partitionBy()
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    ranked = df.withColumn("_rank", F.row_number().over(order)).withColumn("_m", F.count(F.lit(1)).over(every))
    step = F.least(F.lit(1.0), (F.col("_m") - F.col("_rank") + 1) * F.col(p))
    return ranked.withColumn(out, F.when(F.col(p).isNotNull(), F.max(step).over(running))).drop("_rank", "_m")


def baseline_tests(folds: DataFrame, metric: str = "pr_auc", baseline: str = BASELINE) -> DataFrame:
    """Paired t and Wilcoxon tests of each experiment's fold metric against the baseline."""
    real = folds.filter(F.col("fold").between(1, 5) & F.col(metric).isNotNull())
    base = real.filter(F.col("experiment") == baseline).select("fold", F.col(metric).alias("_b"))
    cand = real.filter(F.col("experiment") != baseline).select("experiment", "fold", F.col(metric).alias("_c"))
    diffs = cand.join(F.broadcast(base), "fold").withColumn("d", F.col("_c") - F.col("_b"))
    everyone = folds.filter(F.col("experiment") != baseline).select("experiment").distinct()
    per = diffs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("d").alias("mean_diff"),
        F.median("d").alias("median_diff"),
        F.array_sort(F.collect_list("d")).alias("_d"),
    )
    tested = everyone.join(per, "experiment", "left").withColumn("_p", paired_tests(F.coalesce(F.col("_d"), F.array().cast("array<double>"))))
    table = tested.select(
        F.lit(baseline).alias("baseline"), F.col("experiment").alias("candidate"), F.lit(metric).alias("metric"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"), "mean_diff", "median_diff",
        F.col("_p.t_p").alias("paired_ttest_p"), F.col("_p.w_p").alias("wilcoxon_p"),
    )
    table = holm(holm(table, "paired_ttest_p", "paired_ttest_p_holm"), "wilcoxon_p", "wilcoxon_p_holm")
    return table.select(
        "baseline", "candidate", "metric", "n_pairs", "mean_diff", "median_diff", "paired_ttest_p",
        "wilcoxon_p", "paired_ttest_p_holm", "wilcoxon_p_holm",
    )


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_tests(experiment_fold_metrics(spark, data_dir))


def significant_comparisons(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    tests = compare_to_baseline(spark, data_dir)
    return tests.filter(
        F.coalesce(F.col("paired_ttest_p_holm") < alpha, F.lit(False))
        | F.coalesce(F.col("wilcoxon_p_holm") < alpha, F.lit(False))
    )


def ranked_experiments(summary: DataFrame) -> DataFrame:
    order = Window.orderBy(F.col("pr_auc_mean").desc_nulls_last(), F.col("f1_mean").desc_nulls_last(), F.col("experiment"))
    return summary.withColumn("rank", F.row_number().over(order).cast("int"))


def leaderboard(spark: SparkSession, data_dir: str, top: int = 8) -> DataFrame:
    ranked = ranked_experiments(experiment_summary(spark, data_dir))
    return ranked.filter(F.col("rank") <= top).select("rank", "experiment", "pr_auc_mean", "f1_mean", "roc_auc_mean")


def top_experiment_folds(spark: SparkSession, data_dir: str, top: int = 6) -> DataFrame:
    folds = experiment_fold_metrics(spark, data_dir)
    ranks = ranked_experiments(summarise(folds, read_table(spark, data_dir, "experiment_settings")))
    best = ranks.filter(F.col("rank") <= top).select("experiment", "rank")
    return folds.filter(F.col("fold").between(1, 5)).join(F.broadcast(best), "experiment").select(
        "experiment", "fold", "rank", "pr_auc", "roc_auc", "f1")


def fold_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    folds = experiment_fold_metrics(spark, data_dir).filter(F.col("fold").between(1, 5) & F.col("pr_auc").isNotNull())
    quartiles = wide_percentiles(
        exact_percentiles(folds, ["experiment"], "pr_auc", [0.25, 0.5, 0.75], buckets=None),
        ["experiment"], {0.25: "q1", 0.5: "median", 0.75: "q3"})
    box = folds.groupBy("experiment").agg(F.count(F.lit(1)).alias("folds"), F.min("pr_auc").alias("min"), F.max("pr_auc").alias("max"))
    return box.join(quartiles, "experiment").select("experiment", "folds", "min", "q1", "median", "q3", "max")


def pooled_thresholds(j: DataFrame) -> DataFrame:
    return mt.best_threshold(j, ["experiment"], "f1").select("experiment", "threshold")


def annotated_scores(j: DataFrame) -> DataFrame:
    """Every scored hour with decisions at its experiment's pooled threshold."""
    return annotate(j.join(F.broadcast(pooled_thresholds(j)), "experiment"), F.col("threshold"))


def decision_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    out = annotated_scores(load_scored(spark, data_dir))
    return out.select("experiment", "circuit_id", "date", TARGET, F.col("y").alias(LABEL), "score", "threshold",
                      "pred", "is_correct", "margin", "error_type")


def threshold_confusion(spark: SparkSession, data_dir: str, threshold: float = 0.35) -> DataFrame:
    j = load_scored(spark, data_dir)
    counts = mt.confusion(j, ["experiment"], (F.col("score") >= F.lit(threshold)).cast("int"))
    return counts.select("experiment", F.lit(threshold).alias("threshold"), "tn", "fp", "fn", "tp")


def macro_table(j: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    counts = mt.confusion(j, groups, (F.col("score") >= F.lit(threshold)).cast("int"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    macro = mt.macro_from_counts(tn, fp, fn, tp)
    return counts.select(*groups, (tn + fp + fn + tp).alias("rows"), *[v.alias(k) for k, v in macro.items()])


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_table(load_scored(spark, data_dir), ["experiment"])


def circuit_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and circuit: rows, positives, F1 at the pooled threshold, ROC-AUC, PR-AUC.

    A circuit holds at most one row per hour of the span, so its ranking
    metrics use a plain window per (experiment, circuit).
    """
    j = load_scored(spark, data_dir)
    with_t = j.join(F.broadcast(pooled_thresholds(j)), "experiment")
    groups = ["experiment", "circuit_id"]
    quality = mt.threshold_metrics(with_t, groups, F.col("threshold"))
    ranking = mt.ranking_metrics(j, groups, buckets=None)
    return quality.join(ranking, groups).select(
        "experiment", "circuit_id", "rows", (F.col("tp") + F.col("fn")).alias("positives"), "threshold", "f1",
        "roc_auc", "pr_auc")


def split_gap_report(spark: SparkSession, data_dir: str, cut: str = SPLIT_CUT, gap: float = 0.10) -> DataFrame:
    j = load_scored(spark, data_dir).withColumn(
        "split", F.when(F.col("date") < F.to_timestamp(F.lit(cut)), "Train").otherwise("Test"))
    per = macro_table(j, ["experiment", "split"])
    wide = per.groupBy("experiment").agg(
        F.max(F.when(F.col("split") == "Train", F.col("f1_macro"))).alias("train_f1_macro"),
        F.max(F.when(F.col("split") == "Test", F.col("f1_macro"))).alias("test_f1_macro"),
    )
    return wide.select(
        "experiment", "train_f1_macro", "test_f1_macro",
        (F.col("test_f1_macro") - F.col("train_f1_macro")).alias("test_minus_train"),
        ((F.col("train_f1_macro") - F.col("test_f1_macro")) > gap).alias("gap_warning"),
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    j = load_scored(spark, data_dir).filter(F.col("score").between(0.0, 1.0))
    # the product may round across an edge, so the bin is settled by comparing with the edges
    near = F.floor(F.col("score") * bins)
    near = near + F.when(F.col("score") < near / bins, -1).when(F.col("score") >= (near + 1) / bins, 1).otherwise(0)
    b = F.least(near + 1, F.lit(bins)).cast("int")
    counts = j.groupBy("experiment", F.col("y").alias("label"), b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "experiment", "label", "bin", ((F.col("bin") - 1) / bins).alias("bin_low"), (F.col("bin") / bins).alias("bin_high"), "rows")


def tune_threshold_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    best = mt.best_threshold(load_scored(spark, data_dir), ["experiment"], "f1_macro")
    return best.select("experiment", "threshold", F.col("best").alias("f1_macro"))


def score_file_checks(scores: DataFrame, modelling: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-experiment validation, rejected rows with reason)."""
    keys = ["circuit_id", "date"]
    per_copy = Window.partitionBy(*scores.columns).orderBy(F.lit(1))
    numbered = scores.withColumn("_copy", F.row_number().over(per_copy))
    distinct = numbered.filter(F.col("_copy") == 1)
    hours = modelling.select(*keys).withColumn("_known_hour", F.lit(True))
    known = settings.select("experiment").withColumn("_known", F.lit(True))
    at_key = Window.partitionBy(*keys)
    at_key_fold = Window.partitionBy(*keys, "fold")
    checked = (
        distinct.join(hours, keys, "left")
        .join(F.broadcast(known), "experiment", "left")
        .withColumn("_n_exp", F.size(F.collect_set("experiment").over(at_key)))
        .withColumn("_n_same", F.size(F.collect_set("experiment").over(at_key_fold)))
        .withColumn("_conflict", F.col("fold").isNotNull() & (F.col("_n_exp") > F.col("_n_same")))
        .withColumn("_orphan", F.col("score").isNotNull() & F.col("_known_hour").isNull())
    )
    per_exp_all = numbered.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_copy") > 1).alias("repeated_rows"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
        F.count_if((F.col("score") < 0) | (F.col("score") > 1)).alias("out_of_range"),
    )
    per_exp_distinct = checked.groupBy("experiment").agg(
        F.count_if(F.col("_orphan")).alias("orphan_rows"),
        F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("known_experiment"),
        F.count_distinct("fold").cast("int").alias("folds"),
        F.count_if(F.col("_conflict")).alias("fold_conflicts"),
    )
    summary = per_exp_all.join(per_exp_distinct, "experiment").select(
        "experiment", "rows", "repeated_rows", "null_scores", "out_of_range", "orphan_rows", "known_experiment",
        "folds", "fold_conflicts")
    reason = (
        F.when(F.col("_copy") > 1, "repeated_row")
        .when(F.col("score").isNull(), "null_score")
        .when((F.col("score") < 0) | (F.col("score") > 1), "score_out_of_range")
        .when(F.col("_orphan"), "no_modelling_row")
        .when(F.col("_known").isNull(), "unknown_experiment")
        .when(F.col("_conflict"), "fold_conflict")
    )
    repeats = numbered.filter(F.col("_copy") > 1).withColumn("_orphan", F.lit(False)).withColumn("_known", F.lit(True)).withColumn("_conflict", F.lit(False))
    rejected = checked.drop("_known_hour", "_n_exp", "_n_same").unionByName(repeats).withColumn("reason", reason)
    rejected = rejected.filter(F.col("reason").isNotNull()).select(*scores.columns, "reason")
    return summary, rejected


def score_file_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the score file; rejected rows and their reason go to a side table."""
    scores = read_risk_scores(spark, data_dir)
    m = modelling_table(read_raw_readings(spark, data_dir))
    summary, rejected = score_file_checks(scores, m, read_table(spark, data_dir, "experiment_settings"))
    write_parquet(rejected, f"{output_dir(scores, 'score_rejects', out_dir)}/rejected_scores")
    return summary


