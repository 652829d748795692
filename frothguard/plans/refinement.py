"""Refinement ablation, study scorecard and the restartable end-to-end study run.

Rolling features are computed per circuit in date order: the median of the
previous 3 and previous 6 rows of each watched feature, the value's distance
from its 3-row median, then a backward and a forward fill within the circuit.
A circuit holds at most one row per hour of the span, so these windows stay
small however large the plant is.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, LABEL
from frothguard.operators import models as md
from frothguard.operators import preprocess as pp
from frothguard.operators import sampling as sp
from frothguard.operators.metrics import confusion, macro_from_counts
from frothguard.operators.rollup import modelling_table
from frothguard.plans import audit as audit_jobs
from frothguard.plans import dataset, experiments, profile, study
from frothguard.plans.models import labelled, score_with
from frothguard.plans.preparation import SEGMENT_FEATURE, apply_segment_policy, fit_segment_policy, watched_features
from frothguard.session import fresh_dir
from frothguard.sources.sinks import write_csv, write_json_record, write_parquet
from frothguard.sources.store import TableStore
from frothguard.sources.tables import read_raw_readings, read_table

KEYS = ["circuit_id", "date"]
# Signals whose hourly mean or spread tells most about large errors.
WATCHED = ["air_flow_c07__std", "level_c02__std", "air_flow_c03", "air_flow_c01", "level_c06", "silica_feed_pct", "iron_feed_pct"]


VARIANT_METRICS = (
    "variant string, split string, rows long, accuracy double, precision_macro double, recall_macro double, f1_macro double"
)


def rolling_columns(watched: list[str]) -> list[str]:
    return [f"{c}{s}" for c in watched for s in ("__rolling3_median_lag1", "__rolling6_median_lag1", "__delta_vs_rolling3_median")]


def with_rolling_features(m: DataFrame, watched: list[str]) -> DataFrame:
    w = Window.partitionBy("circuit_id").orderBy("date")
    cols = {}
    for c in watched:
        r3 = F.percentile(F.col(c), F.lit(0.5)).over(w.rowsBetween(-3, -1))
        cols[f"{c}__rolling3_median_lag1"] = r3
        cols[f"{c}__rolling6_median_lag1"] = F.percentile(F.col(c), F.lit(0.5)).over(w.rowsBetween(-6, -1))
        cols[f"{c}__delta_vs_rolling3_median"] = F.col(c) - r3
    out = m.withColumns(cols)
    return fill_gaps(out, rolling_columns(watched))


def fill_gaps(hours: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls take the circuit's next value, else the one before; both frames only grow."""
    running = (Window.unboundedPreceding, 0)
    backwards = Window.partitionBy("circuit_id").orderBy(F.col("date").desc()).rowsBetween(*running)
    forwards = Window.partitionBy("circuit_id").orderBy("date").rowsBetween(*running)
    out = hours.withColumns({c: F.last(c, ignorenulls=True).over(backwards) for c in columns})
    return out.withColumns({c: F.last(c, ignorenulls=True).over(forwards) for c in columns})


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched features of every hour and how they compare with the circuit's recent past, without gaps."""
    m = modelling_table(read_raw_readings(spark, data_dir))
    out = fill_gaps(with_rolling_features(m, WATCHED), WATCHED)
    return out.select(*KEYS, *WATCHED, *rolling_columns(WATCHED))


def macro_rows(scored: DataFrame, pred: F.Column, split: str) -> DataFrame:
    counts = confusion(scored.withColumn("y", F.col(LABEL)), [], pred)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    macro = macro_from_counts(tn, fp, fn, tp)
    return counts.select(F.lit(split).alias("split"), (tn + fp + fn + tp).alias("rows"), *[v.alias(k) for k, v in macro.items()])


def run_variant(variant, table: DataFrame, watched: list[str], rolled: list[str], run: str) -> DataFrame:
    features = FEATURES + (rolled if variant["rolling"] else [])
    train = table.filter(F.col("split") == "train")
    test = table.filter(F.col("split") == "test")
    if variant["exclude_suspects"]:
        train = train.filter(~F.col("expert_review_flag"))
    if variant["clip"]:
        bounds = pp.percentile_bounds(train, features)
        train, test = pp.clip(train, bounds, features), pp.clip(test, bounds, features)
    if variant["sigma_flags"]:
        flags = pp.sigma_flag_columns(pp.fit_moments(train, watched), watched)
        names = {f"{c}__is_3sigma_anomaly": v for c, v in flags.items()}
        train, test = train.withColumns(names), test.withColumns(names)
        features = features + list(names)
    medians = pp.fit_medians(train, features)
    pipe = md.scoring_pipeline(md.classifier("boosted_basic"), medians, features)
    model = pipe.fit(labelled(train))
    train_scored = score_with(model, train).persist()
    test_scored = score_with(model, test)
    at_half = (F.col("score") >= 0.5).cast("int")
    train_rows = macro_rows(train_scored, at_half, "Train")
    if variant["segment_thresholds"]:
        policy = write_parquet(fit_segment_policy(train_scored, SEGMENT_FEATURE), f"{run}/threshold_policy/{variant['variant']}")
        decided = apply_segment_policy(test_scored, policy, SEGMENT_FEATURE)
        test_rows = macro_rows(decided, F.col("pred"), "Test")
    else:
        test_rows = macro_rows(test_scored, at_half, "Test")
    return train_rows.unionByName(test_rows).select(F.lit(variant["variant"]).alias("variant"), "*")


def variant_gaps(metrics: DataFrame) -> DataFrame:
    """Test and Train macro F1 of each variant, and their difference."""
    score = lambda split: F.max(F.when(F.col("split") == split, F.col("f1_macro"))).alias(split)
    both = metrics.groupBy("variant").agg(score("Test"), score("Train"))
    return both.withColumn("test_minus_train", F.col("Test") - F.col("Train"))


def run_summary(table: DataFrame, gaps: DataFrame, rolled: list[str]) -> DataFrame:
    """One record: the variant with the best Test score, feature counts, rows flagged for review and of each split."""
    best = gaps.agg(F.min_by("variant", F.struct(-F.col("Test"), "variant")).alias("best_variant"))
    counts = {"base_feature_count": len(FEATURES), "rolling_feature_count": len(rolled), "feature_count_after_rolling": len(FEATURES) + len(rolled)}
    sizes = table.agg(
        F.count_if("expert_review_flag").alias("expert_review_flag_count"), *[F.lit(n).alias(c) for c, n in counts.items()],
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows"))
    return best.crossJoin(sizes)


def ablation_run(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Metrics of every refinement variant on one shared split, and the run's summary record."""
    audit = audit_jobs.Audit(spark, data_dir)
    watched = watched_features(spark, data_dir)
    rolled = rolling_columns(watched)
    run = fresh_dir(spark, "refinement")
    candidates = write_parquet(audit.candidates(), f"{run}/candidates")
    flags = audit_jobs.flagged_hours(audit.modelling, candidates).select(*KEYS, "expert_review_flag")
    base = write_parquet(with_rolling_features(audit.modelling, watched).join(flags, KEYS), f"{run}/features")
    table = write_parquet(sp.stratified_holdout(base, seed), f"{run}/split")
    variants = [r.asDict() for r in read_table(spark, data_dir, "refinement_variants").orderBy("variant").collect()]
    with ThreadPoolExecutor(study.PARALLEL_FITS) as pool:
        parts = list(pool.map(
            lambda v: write_parquet(run_variant(v, table, watched, rolled, run), f"{run}/metrics/{v['variant']}"), variants))
    out = reduce(DataFrame.unionByName, parts, spark.createDataFrame([], VARIANT_METRICS))
    gaps = write_parquet(variant_gaps(out), f"{run}/gaps")
    write_csv(gaps, f"{run}/test_and_train_f1")
    summary = write_parquet(run_summary(table, gaps, rolled), f"{run}/summary")
    write_json_record(summary, f"{run}/run_summary")
    return out, summary


def refinement_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout macro metrics of every refinement variant on one shared split."""
    return ablation_run(spark, data_dir)[0]


def refinement_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record that a run of the ablation writes beside its metrics."""
    return ablation_run(spark, data_dir)[1]


def holdout_with_features(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The holdout metrics with the model's five weightiest features, from the importances written beside it."""
    metrics = study.holdout_baseline(spark, data_dir, folder)
    weights = spark.read.option("header", True).csv(f"{folder}/feature_importance").select("feature", F.col("importance").cast("double"))
    top = [r.feature for r in weights.orderBy(F.desc("importance"), "feature").limit(5).collect()]
    return metrics.withColumn("top_features", F.lit(", ".join(top)))


def study_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record: baseline test F1, best CV setting and PR-AUC, best variant and F1,
    top five features of the baseline model, suspect counts.

    Holdout and ablation are taken from the input's store where a study has finished them.
    """
    store = TableStore.of_input(spark, data_dir)
    summary = experiments.experiment_summary(spark, data_dir)
    best_cv = experiments.ranked_experiments(summary).filter(F.col("rank") == 1).select(
        F.col("experiment").alias("best_experiment"), F.col("pr_auc_mean").alias("best_pr_auc"))
    files = f"{store.folder}/holdout_files-{uuid.uuid4().hex[:12]}"
    holdout = store.keep("holdout_with_features", lambda: holdout_with_features(spark, data_dir, files)).filter(F.col("split") == "Test")
    ablation = store.keep("refinement_ablation", lambda: refinement_ablation(spark, data_dir)).filter(F.col("split") == "Test")
    best_variant = ablation.orderBy(F.col("f1_macro").desc(), "variant").limit(1).select(
        F.col("variant").alias("best_variant"), F.col("f1_macro").alias("best_variant_test_f1"))
    counts = audit_jobs.review_counts(spark, data_dir).select(
        F.col("candidates").alias("review_candidates"), F.col("flagged").alias("flagged_hours"),
        F.col("label_delay").alias("suspected_label_delays"), F.col("sensor_anomaly").alias("suspected_sensor_faults"))
    baseline = holdout.select(F.col("f1_macro").alias("baseline_test_f1"))
    return baseline.crossJoin(best_cv).crossJoin(best_variant).crossJoin(holdout.select("top_features")).crossJoin(counts)


STAGES = [
    ("build_modelling_table", dataset.build_modelling_table),
    ("profile_modelling_table", profile.profile_modelling_table),
    ("cross_validate_experiments", study.cross_validate_experiments),
    ("experiment_summary", experiments.experiment_summary),
    ("compare_to_baseline", experiments.compare_to_baseline),
    ("refit_best_model", study.refit_best_model),
    ("error_report", audit_jobs.error_report),
    ("error_audit", audit_jobs.error_audit),
    ("holdout_baseline", study.holdout_baseline),
    ("refinement_ablation", refinement_ablation),
]


def study_run(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """All stages in dependency order; each persists its output before the next runs.

    The run folder is named after the state of the input files, so a rerun after a stop finds the
    stages that finished and runs only the rest, while changed input gives a new run. Finished fits of a
    stopped cross-validation are found again too.
    """
    store = TableStore.of_input(spark, data_dir, run_dir)
    sizes = [(name, position, store.keep(name, lambda: job(spark, data_dir)).count()) for position, (name, job) in enumerate(STAGES, start=1)]
    return spark.createDataFrame(sizes, "stage string, position int, output_rows long")
