"""Study jobs: holdout baseline, model round trip, cross-validated comparison
of the model settings, refit of the best setting, scoring of new readings and
the refinement ablation.

Each model fit is a distributed MLlib job; independent fits (settings x folds,
ablation variants) are submitted from a small thread pool so that the cluster
runs them side by side. Preprocessing statistics and resampling always come
from the rows a model is trained on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from threading import RLock
from typing import Any

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, LABEL
from frothguard.operators import models as md
from frothguard.operators import preprocess as pp
from frothguard.operators import sampling as sp
from frothguard.operators.metrics import confusion, macro_from_counts
from frothguard.operators.neighbours import smote as smote_rows
from frothguard.operators.rollup import modelling_table
from frothguard.plans.experiments import fold_metrics, pooled_thresholds, ranked_experiments, summarise
from frothguard.plans.models import labelled, load_scoring_model, save_scoring_model, saved_origin, score_with
from frothguard.session import fresh_dir
from frothguard.sources.sinks import write_csv, write_parquet
from frothguard.sources.store import TableStore
from frothguard.sources.tables import read_raw_readings, read_risk_scores, read_table

KEYS = ["circuit_id", "date"]
PARALLEL_FITS = 8
ROWS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class Setting:
    experiment: str
    model_family: str
    missing_indicator: bool = False
    clip: str = "none"
    sampling: str = "none"
    class_weight: str = "none"


def settings_of(df: DataFrame, grid_mode: str | None = "quick") -> list[Setting]:
    rows = df if grid_mode is None else df.filter(F.col("grid_mode") == grid_mode)
    return [Setting(r["experiment"], r["model_family"], bool(r["missing_indicator"]), r["clip"], r["sampling"],
                    r["class_weight"]) for r in rows.orderBy("experiment").collect()]


def _sql_stage(exprs: list[str]) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def in_few_partitions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` in partitions of a good size, as boosting runs thousands of short jobs over them.

    They are dealt out and ordered by ``order``, so a fit depends on its rows alone.
    """
    parts = -(-max(rows.count(), 1) // ROWS_PER_PARTITION)
    return rows.repartition(parts, *order).sortWithinPartitions(*order)


class TrainingFacts:
    """What settings need to know about one set of training rows; each fact is computed once for all of them."""

    def __init__(self, train: DataFrame, features: list[str] = FEATURES) -> None:
        self.train, self.features = train.persist(), features
        self.known, self.lock = {}, RLock()

    def fact(self, name: str, make: Callable[[], Any]) -> Any:
        with self.lock:
            if name not in self.known:
                self.known[name] = make()
            return self.known[name]

    @property
    def counts(self) -> dict[int, int]:
        return self.fact("counts", lambda: sp.class_counts(self.train))

    @property
    def medians(self) -> dict[str, float]:
        return self.fact("medians", lambda: pp.fit_medians(self.train, self.features))

    @property
    def filled(self) -> DataFrame:
        return self.fact("filled", lambda: pp.impute(self.train, self.medians, list(self.medians)).persist())

    @property
    def features_with_nulls(self) -> list[str]:
        return self.fact("nulls", lambda: pp.fit_null_features(self.train, [f for f in self.features if f in self.medians]))

    @property
    def moments(self) -> dict[str, tuple[float | None, float | None]]:
        return self.fact("moments", lambda: pp.fit_moments(self.filled, [f for f in self.features if f in self.medians]))

    def bounds(self, clip: str) -> dict[str, tuple[float, float]]:
        fit = pp.percentile_bounds if clip == "p01_p99" else pp.iqr_bounds
        return self.fact(clip, lambda: fit(self.filled, [f for f in self.features if f in self.medians]))

    def release(self) -> None:
        self.train.unpersist()
        if "filled" in self.known:
            self.filled.unpersist()


def fit_setting(
    train: DataFrame | TrainingFacts, setting: Setting, size: md.ModelSize, features: list[str] = FEATURES, seed: int = 42
):
    """Fit one setting on ``train``; returns (scoring model, or None for the prior; prior rate)."""
    facts = train if isinstance(train, TrainingFacts) else TrainingFacts(train, features)
    train, counts = facts.train, facts.counts
    if setting.model_family == "prior":
        n = sum(counts.values())
        return None, (counts.get(1, 0) / n if n else None)
    if len(counts) == 1:
        return None, float(next(iter(counts)))
    medians = facts.medians
    kept = [f for f in features if f in medians]
    stages = [md.fill_stage(medians, kept)]
    inputs = [f"__in_{f}" for f in kept]
    if setting.missing_indicator:
        flagged = facts.features_with_nulls
        stages.append(_sql_stage([f"CAST(`{f}` IS NULL AS DOUBLE) AS `__miss_{f}`" for f in flagged] or ["1 AS `__no_flags`"]))
        inputs += [f"__miss_{f}" for f in flagged]
    if setting.clip in ("p01_p99", "iqr_1_5"):
        bounds = facts.bounds(setting.clip)
        stages.append(_sql_stage([
            f"CASE WHEN `__in_{f}` < {lo!r} THEN {lo!r} WHEN `__in_{f}` > {hi!r} THEN {hi!r} ELSE `__in_{f}` END AS `__clip_{f}`"
            for f, (lo, hi) in bounds.items()]))
        inputs = [f"__clip_{i.removeprefix('__in_')}" if i.removeprefix("__in_") in bounds else i for i in inputs]
    if setting.model_family == "logistic":
        moments = facts.moments
        stages.append(_sql_stage([
            f"(`{src}` - {moments[f][0]!r}) / {(moments[f][1] or 1.0)!r} AS `__z_{f}`"
            for f in kept for src in [next(i for i in inputs if i.endswith(f"_{f}") and not i.startswith("__miss_"))]]))
        inputs = [f"__z_{i.removeprefix('__in_')}" if i.startswith("__in_") else i for i in inputs]
    fit_rows = labelled(train)
    if setting.sampling == "undersample":
        fit_rows = labelled(sp.undersample(train, seed))
    elif setting.sampling == "oversample":
        fit_rows = labelled(sp.oversample(train, seed).drop("copy"))
    elif setting.sampling == "smote":
        filled = facts.filled.select(*KEYS, *kept, LABEL)
        synth = smote_rows(filled, kept, LABEL, seed=seed).select(*kept, LABEL)
        base = filled.select(*kept, LABEL)
        for f in features:
            if f not in kept:
                synth = synth.withColumn(f, F.lit(None).cast("double"))
                base = base.withColumn(f, F.lit(None).cast("double"))
        fit_rows = labelled(base.unionByName(synth, allowMissingColumns=True))
    weighted = setting.class_weight in ("balanced", "positive_weight")
    if weighted:
        w = sp.balanced_weight(counts) if setting.class_weight == "balanced" else sp.positive_weight(counts)
        fit_rows = fit_rows.withColumn("weight", w)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    estimator = md.classifier(setting.model_family, size, weighted, seed)
    if setting.model_family == "logistic":
        total = float(fit_rows.agg(F.sum("weight")).first()[0]) if weighted else float(sum(counts.values()))
        estimator = estimator.setRegParam(1.0 / total)
    model = Pipeline(stages=stages + [estimator]).fit(in_few_partitions(fit_rows, features))
    return model, None


def score_setting(model, prior, rows: DataFrame) -> DataFrame:
    if model is None:
        return rows.withColumn("score", F.lit(prior).cast("double"))
    return score_with(model, rows)


# Cross-validation --------------------------------------------------------------

def cross_validated_scores(
    m: DataFrame, settings: list[Setting], size: md.ModelSize, store: TableStore, k: int = 5, seed: int = 42
) -> DataFrame:
    """Out-of-fold scores of every setting: (experiment, fold, keys, score, y).

    The folds and each fit's scores are kept in ``store``, so a run after a stop does only the missing fits.
    """
    run = f"{k}-{seed}"
    folds = store.keep(f"folds-{run}", lambda: sp.stratified_kfold(m, k, seed))
    facts = {fold: TrainingFacts(folds.filter(F.col("fold") != fold).drop("fold")) for fold in range(1, k + 1)}

    def fit(setting: Setting, fold: int) -> DataFrame:
        model, prior = fit_setting(facts[fold], setting, size, seed=seed)
        return score_setting(model, prior, folds.filter(F.col("fold") == fold)).select(
            F.lit(setting.experiment).alias("experiment"), "fold", *KEYS, "score", F.col(LABEL).alias("y"))

    def kept(task: tuple[Setting, int]) -> DataFrame:
        setting, fold = task
        fitted = hashlib.sha1(repr((setting, size)).encode()).hexdigest()[:10]
        return store.keep(f"scores-{setting.experiment}-{fitted}-{run}-{fold}", lambda: fit(setting, fold))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(kept, [(s, fold) for fold in facts for s in settings]))
    for each in facts.values():
        each.release()
    return reduce(DataFrame.unionByName, parts)


def cross_validate_experiments(spark: SparkSession, data_dir: str, size: md.ModelSize = md.FULL, root: str | None = None) -> DataFrame:
    """Quick settings compared by stratified 5-fold CV; fold and pooled metrics of the OOF scores.

    Scores and metrics stay in the store of the input's present state.
    """
    store = TableStore.of_input(spark, data_dir, root)
    m = store.keep("build_modelling_table", lambda: modelling_table(read_raw_readings(spark, data_dir)))
    settings = settings_of(read_table(spark, data_dir, "experiment_settings"))
    oof = cross_validated_scores(m, settings, size, store)
    return write_parquet(fold_metrics(oof), fresh_dir(spark, "fold_metrics"))


# Holdout baseline and model round trip ---------------------------------------

BASIC = Setting("basic_boosted", "boosted_basic")


def holdout_model(m: DataFrame, seed: int = 42):
    split = sp.stratified_holdout(m, seed).persist()
    model, _ = fit_setting(split.filter(F.col("split") == "train").drop("split"), BASIC, md.FULL, seed=seed)
    return split, model


def split_metrics(scored: DataFrame, threshold: float = 0.5, gap_limit: float = 0.10) -> DataFrame:
    pred = (F.col("score") >= F.lit(threshold)).cast("int")
    counts = confusion(scored.withColumn("y", F.col(LABEL)), ["split"], pred)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    macro = macro_from_counts(tn, fp, fn, tp)
    per = counts.select(F.initcap("split").alias("split"), (tn + fp + fn + tp).alias("rows"),
                        *[v.alias(k) for k, v in macro.items()])
    f1 = per.agg(F.max(F.when(F.col("split") == "Train", F.col("f1_macro"))).alias("_tr"),
                 F.max(F.when(F.col("split") == "Test", F.col("f1_macro"))).alias("_te"))
    gap = F.col("_tr") - F.col("_te")
    return per.crossJoin(f1).select(
        "split", "rows", "accuracy", "precision_macro", "recall_macro", "f1_macro", gap.alias("train_test_gap"),
        F.when(gap > gap_limit, "warning").otherwise("ok").alias("overfitting_check"))


def holdout_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Basic boosted model on a stratified 80/20 split: macro metrics, gap and warning."""
    m = modelling_table(read_raw_readings(spark, data_dir)).persist()
    split, model = holdout_model(m)
    scored = score_with(model, split).persist()
    folder = out_dir or fresh_dir(spark, "holdout")
    split.select(*FEATURES, LABEL, "split").write.partitionBy("split").parquet(f"{folder}/sets")
    save_scoring_model(model, FEATURES, 0.5, f"{folder}/model", m)
    pred = (F.col("score") >= 0.5).cast("int")
    write_csv(confusion(scored.withColumn("y", F.col(LABEL)), ["split"], pred), f"{folder}/confusion_matrices")
    imp = md.feature_importance(model, FEATURES)
    write_csv(spark.createDataFrame(imp, "feature string, importance double"), f"{folder}/feature_importance")
    write_csv(scored.filter(F.col("split") == "test").select(
        *KEYS, LABEL, pred.alias("y_pred"), (1 - F.col("score")).alias("proba_0"), F.col("score").alias("proba_1")),
        f"{folder}/test_predictions")
    return split_metrics(scored)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the holdout model with its medians and feature order, reload it in a
    new session, and score every hour with both."""
    m = modelling_table(read_raw_readings(spark, data_dir)).persist()
    _, model = holdout_model(m)
    folder = save_scoring_model(model, FEATURES, 0.5, fresh_dir(spark, "roundtrip"), m)
    before = score_with(model, m).select(*KEYS, F.col("score").alias("score_before"))
    other = spark.newSession()
    loaded, _, _ = load_scoring_model(other, folder)
    after = score_with(loaded, m).select(*KEYS, F.col("score").alias("score_after"))
    return before.join(after, KEYS)


# Best setting: refit and scoring ---------------------------------------------

def best_setting(spark: SparkSession, data_dir: str, m: DataFrame) -> tuple[Setting, float]:
    from frothguard.operators.scores import scored_hours
    j = scored_hours(read_risk_scores(spark, data_dir), m).persist()
    settings_df = read_table(spark, data_dir, "experiment_settings")
    ranks = ranked_experiments(summarise(fold_metrics(j), settings_df))
    name = ranks.filter(F.col("rank") == 1).first()["experiment"]
    threshold = pooled_thresholds(j.filter(F.col("experiment") == name)).first()["threshold"]
    chosen = [s for s in settings_of(settings_df, None) if s.experiment == name]
    return (chosen[0] if chosen else Setting(name, "boosted_basic")), float(threshold)


def refit_best(spark: SparkSession, data_dir: str, folder: str | None = None, size: md.ModelSize = md.FULL):
    m = modelling_table(read_raw_readings(spark, data_dir)).persist()
    setting, threshold = best_setting(spark, data_dir, m)
    model, prior = fit_setting(m, setting, size)
    if model is None:
        model = md.scoring_pipeline(md.prior_stage(prior or 0.0), {}, FEATURES).fit(m)
    folder = folder or fresh_dir(spark, "best_model")
    save_scoring_model(model, FEATURES, threshold, folder, m)
    return folder, model, setting, threshold


def refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best cross-validated setting on all hours, save it; returns its importances."""
    folder, model, setting, threshold = refit_best(spark, data_dir)
    imp = md.feature_importance(model, model.stages[-2].getInputCols())
    names = [n.split("_", 3)[-1] if n.startswith("__") else n for n, _ in imp]
    rows = [(setting.experiment, n, v, threshold, folder) for n, (_, v) in zip(names, imp)]
    return spark.createDataFrame(rows, "experiment string, feature string, importance double, threshold double, model_path string")


def score_new_readings(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every hourly row with a saved model at its saved threshold; the scores are written to a table.

    Elapsed hours count from the saved model's origin, so a row's score doesn't depend on the other rows.
    """
    if model_dir is None:
        model_dir = refit_best(spark, data_dir)[0]
    model, _, threshold = load_scoring_model(spark, model_dir)
    m = modelling_table(read_raw_readings(spark, data_dir), saved_origin(spark, model_dir))
    scored = score_with(model, m).select(*KEYS, "score", (F.col("score") >= F.lit(threshold)).cast("int").alias("pred"))
    return write_parquet(scored, out_dir or fresh_dir(spark, "new_scores"))
