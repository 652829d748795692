"""Training-side preparation jobs: fitted preprocessing, splits, weights,
resampling and per-segment decision thresholds.

Training rows are modelling hours before a cut date (a parameter); every
statistic is fitted on them only and applied to all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, LABEL
from frothguard.operators import metrics as mt
from frothguard.operators import preprocess as pp
from frothguard.operators import sampling as sp
from frothguard.operators.neighbours import approx_knn, smote as smote_rows
from frothguard.operators.quantiles import QUARTILE_EDGES, bin_bounds, bin_of, exact_percentiles, quantile_edges
from frothguard.operators.rollup import modelling_table
from frothguard.plans.audit import Audit
from frothguard.sources.tables import read_raw_readings, read_table

CUT = pp.DEFAULT_CUT
KEYS = ["circuit_id", "date"]
SEGMENT_FEATURE = "air_flow_c07__std"
MIN_SEGMENT_ROWS = 30


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_table(read_raw_readings(spark, data_dir)).persist()


def watched_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Watched features named by the signal catalog, in feature order."""
    rows = read_table(spark, data_dir, "signal_catalog").select("signal", "watch_mean", "watch_std").collect()
    chosen = {r["signal"] for r in rows if r["watch_mean"]} | {f"{r['signal']}__std" for r in rows if r["watch_std"]}
    return [f for f in FEATURES if f in chosen]


def _feature_table(df: DataFrame) -> DataFrame:
    return df.select(*KEYS, *[F.col(f).cast("double") for f in FEATURES], F.col(LABEL).cast("int"))


def median_impute(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    m = _m(spark, data_dir)
    medians = pp.fit_medians(pp.training_rows(m, cut), FEATURES)
    return _feature_table(pp.impute(m, medians, FEATURES))


def missing_indicators(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    m = _m(spark, data_dir)
    flagged = pp.fit_null_features(pp.training_rows(m, cut), FEATURES)
    flags = {f: F.col(f).isNull().cast("int") for f in flagged}
    return pp.stack_flags(m, KEYS, flags, "missing")


def percentile_clip(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    m = _m(spark, data_dir)
    return _feature_table(pp.clip(m, pp.percentile_bounds(pp.training_rows(m, cut), FEATURES), FEATURES))


def iqr_clip(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    m = _m(spark, data_dir)
    return _feature_table(pp.clip(m, pp.iqr_bounds(pp.training_rows(m, cut), FEATURES), FEATURES))


def standard_scale(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    m = _m(spark, data_dir)
    return _feature_table(pp.scale(m, pp.fit_moments(pp.training_rows(m, cut), FEATURES), FEATURES))


def sigma_flags(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    m = _m(spark, data_dir)
    watched = watched_features(spark, data_dir)
    moments = pp.fit_moments(pp.training_rows(m, cut), watched)
    return pp.stack_flags(m, KEYS, pp.sigma_flag_columns(moments, watched), "is_3sigma_anomaly")


def stratified_holdout(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sp.stratified_holdout(_m(spark, data_dir).select(*KEYS, LABEL), seed).select(*KEYS, LABEL, "split")


def stratified_kfold(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    return sp.stratified_kfold(_m(spark, data_dir).select(*KEYS, LABEL), k, seed).select(*KEYS, LABEL, "fold")


def _train_keys(spark: SparkSession, data_dir: str, cut: str) -> DataFrame:
    return pp.training_rows(_m(spark, data_dir), cut).select(*KEYS, LABEL).persist()


def balanced_weights(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    train = _train_keys(spark, data_dir, cut)
    return train.withColumn("weight", sp.balanced_weight(sp.class_counts(train)))


def positive_weight(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    train = _train_keys(spark, data_dir, cut)
    return train.withColumn("weight", sp.positive_weight(sp.class_counts(train)))


def undersample(spark: SparkSession, data_dir: str, cut: str = CUT, seed: int = 42) -> DataFrame:
    return sp.undersample(_train_keys(spark, data_dir, cut), seed).select(*KEYS, LABEL)


def oversample(spark: SparkSession, data_dir: str, cut: str = CUT, seed: int = 42) -> DataFrame:
    return sp.oversample(_train_keys(spark, data_dir, cut), seed).select(*KEYS, "copy", LABEL)


def _imputed_train(spark: SparkSession, data_dir: str, cut: str) -> tuple[DataFrame, list[str]]:
    m = _m(spark, data_dir)
    train = pp.training_rows(m, cut)
    medians = pp.fit_medians(train, FEATURES)
    return _feature_table(pp.impute(train, medians, FEATURES)).persist(), [f for f in FEATURES if f in medians]


def smote(spark: SparkSession, data_dir: str, cut: str = CUT, seed: int = 42) -> DataFrame:
    train, usable = _imputed_train(spark, data_dir, cut)
    out = smote_rows(train.select(*KEYS, *usable, LABEL), usable, LABEL, seed=seed)
    missing = [f for f in FEATURES if f not in usable]
    out = out.withColumns({f: F.lit(None).cast("double") for f in missing})
    return out.select("source_circuit_id", "source_date", "neighbour_circuit_id", "neighbour_date", "u", *FEATURES, LABEL)


def approx_smote_neighbors(spark: SparkSession, data_dir: str, cut: str = CUT, seed: int = 42) -> DataFrame:
    """SMOTE rows whose neighbours come from an approximate search of the minority class."""
    train, usable = _imputed_train(spark, data_dir, cut)
    counts = sp.class_counts(train)
    if len(counts) < 2:
        return train.limit(0)
    small = min(counts, key=lambda c: (counts[c], c))
    deficit = max(counts.values()) - counts[small]
    minority = train.filter(F.col(LABEL) == small)
    knn = approx_knn(minority, usable, 5, seed=seed).persist()
    n_nb = knn.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_k"))
    pool = sp.class_ordinals(minority.join(n_nb, KEYS), seed)
    n_pool = pool.count()
    if n_pool == 0 or deficit == 0:
        return train.limit(0)
    draws = spark.range(0, deficit).select(
        F.pmod(sp.seeded_hash(seed, F.lit("source"), F.col("id")), F.lit(n_pool)).alias("_ord"),
        sp.seeded_hash(seed, F.lit("neighbour"), F.col("id")).alias("_nbh"),
        sp.uniform(seed, F.lit("u"), F.col("id")).alias("u"))
    src = pool.join(draws, "_ord").withColumn("nb_rank", (F.pmod("_nbh", "_k") + 1).cast("int"))
    nb = knn.select(*KEYS, "nb_rank", "nb_circuit_id", "nb_date")
    vals = minority.select(F.col("circuit_id").alias("nb_circuit_id"), F.col("date").alias("nb_date"),
                           *[F.col(f).alias(f"_nb_{i}") for i, f in enumerate(FEATURES)])
    joined = src.join(nb, [*KEYS, "nb_rank"]).join(vals, ["nb_circuit_id", "nb_date"])
    return joined.select(
        F.col("circuit_id").alias("source_circuit_id"), F.col("date").alias("source_date"),
        F.col("nb_circuit_id").alias("neighbour_circuit_id"), F.col("nb_date").alias("neighbour_date"), "u",
        *[(F.col(f) + F.col("u") * (F.col(f"_nb_{i}") - F.col(f))).alias(f) for i, f in enumerate(FEATURES)],
        F.lit(small).cast("int").alias(LABEL))


# Per-segment thresholds ------------------------------------------------------

def fit_segment_policy(train: DataFrame, feature: str, score: str = "score", label: str = LABEL,
                       min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    """Policy rows: bin 0 (global) plus one per non-empty quartile bin of ``feature``."""
    rows = train.select(F.col(feature).cast("double").alias("_x"), F.col(score).alias("score"),
                        F.col(label).alias("y"), F.lit(1).alias("_all")).persist()
    global_t = mt.best_threshold(rows, ["_all"], "f1_macro").select("_all", F.col("threshold").alias("_global"))
    edges = quantile_edges(exact_percentiles(rows.select("_all", F.col("_x").alias("value")), ["_all"], "value",
                                             QUARTILE_EDGES), ["_all"])
    binned = rows.join(F.broadcast(edges), "_all").withColumn("bin", bin_of(F.col("_x"), F.col("edges"))).filter(
        F.col("bin").isNotNull())
    per_bin = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg(F.col("y").cast("double")).alias("train_positive_rate"),
        F.count_if(F.col("y") == 1).alias("_pos"), F.first("edges").alias("_edges"))
    tuned = mt.best_threshold(binned, ["bin"], "f1_macro").select("bin", F.col("threshold").alias("_t"))
    thin = (F.col("train_rows") < min_rows) | (F.col("_pos") == 0) | (F.col("_pos") == F.col("train_rows"))
    low, high = bin_bounds(F.col("_edges"), F.col("bin"))
    bins = per_bin.join(tuned, "bin").crossJoin(F.broadcast(global_t.drop("_all"))).select(
        F.lit(feature).alias("segment_feature"), F.col("bin").cast("int"), low.alias("bin_low"), high.alias("bin_high"),
        "train_rows", "train_positive_rate",
        F.when(thin, F.col("_global")).otherwise(F.col("_t")).alias("threshold"), thin.alias("used_global"))
    overall = rows.agg(F.count(F.lit(1)).alias("train_rows"), F.avg(F.col("y").cast("double")).alias("train_positive_rate"),
                       F.lit(1).alias("_all")).join(global_t, "_all").select(
        F.lit(feature).alias("segment_feature"), F.lit(0).cast("int").alias("bin"), F.lit(None).cast("double").alias("bin_low"),
        F.lit(None).cast("double").alias("bin_high"), "train_rows", "train_positive_rate",
        F.col("_global").alias("threshold"), F.lit(True).alias("used_global"))
    return overall.unionByName(bins)


def apply_segment_policy(rows: DataFrame, policy: DataFrame, feature: str, score: str = "score") -> DataFrame:
    """Per row: its policy bin (exact edges, first bin closed), threshold and decision."""
    bins = policy.filter(F.col("bin") > 0).agg(
        F.array_sort(F.collect_list(F.struct("bin", "bin_low", "bin_high", "threshold"))).alias("_bins"))
    global_t = policy.filter(F.col("bin") == 0).select(F.col("threshold").alias("_global"))
    value = F.col(feature).cast("double")
    joined = rows.crossJoin(F.broadcast(bins)).crossJoin(F.broadcast(global_t))
    hit = F.filter(F.coalesce(F.col("_bins"), F.array().cast("array<struct<bin:int,bin_low:double,bin_high:double,threshold:double>>")),
                   lambda b: ((value > b["bin_low"]) | ((b["bin"] == 1) & (value >= b["bin_low"]))) & (value <= b["bin_high"]))
    first = F.element_at(hit, 1)
    out = joined.withColumn("segment_value", value).withColumn(
        "bin", F.when(value.isNotNull() & (F.size(hit) > 0), first["bin"])).withColumn(
        "threshold", F.coalesce(F.when(F.col("bin").isNotNull(), first["threshold"]), F.col("_global")))
    return out.withColumn("pred", (F.col(score) >= F.col("threshold")).cast("int"))


def _segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = Audit(spark, data_dir)
    return audit.with_features(audit.report())


def segment_threshold_fit(spark: SparkSession, data_dir: str, cut: str = CUT, feature: str = SEGMENT_FEATURE) -> DataFrame:
    rows = _segment_rows(spark, data_dir)
    return fit_segment_policy(pp.training_rows(rows, cut), feature)


def segment_threshold_apply(spark: SparkSession, data_dir: str, cut: str = CUT, feature: str = SEGMENT_FEATURE) -> DataFrame:
    rows = _segment_rows(spark, data_dir).persist()
    policy = fit_segment_policy(pp.training_rows(rows, cut), feature).persist()
    later = rows.filter(F.col("date") >= F.to_timestamp(F.lit(cut)))
    return apply_segment_policy(later, policy, feature).select(
        "circuit_id", "date", "segment_value", "score", "bin", "threshold", "pred")
