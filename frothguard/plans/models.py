"""Model jobs: fit the study's model families on the training hours, score every
hour, report importances, and save and reload fitted pipelines."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, LABEL
from frothguard.operators import models as md
from frothguard.operators import preprocess as pp
from frothguard.operators import sampling as sp
from frothguard.operators.ordering import ordinals
from frothguard.operators.rollup import modelling_table
from frothguard.session import fresh_dir
from frothguard.sources.tables import read_raw_readings

KEYS = ["circuit_id", "date"]
CUT = pp.DEFAULT_CUT


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_table(read_raw_readings(spark, data_dir)).persist()


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def model_prior(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """Every hour scored with the training positive rate."""
    # only these columns are kept, so that the means and spreads of the other signals are never computed
    m = modelling_table(read_raw_readings(spark, data_dir)).select(*KEYS, LABEL).persist()
    rate = pp.training_rows(m, cut).agg(F.avg(F.col(LABEL).cast("double")).alias("score"))
    return m.select(*KEYS).crossJoin(F.broadcast(rate))


def logistic_fit(m: DataFrame, cut: str = CUT) -> tuple[list[tuple[str, float]], float]:
    """Balanced, L2-penalised logistic regression on standardised, imputed features.

    MLlib minimises the weight-averaged loss plus regParam/2 * |beta|^2, so the
    summed objective with a unit penalty is reached with regParam = 1 / sum(w).
    """
    train = pp.training_rows(m, cut)
    medians = pp.fit_medians(train, FEATURES)
    kept = [f for f in FEATURES if f in medians]
    filled = pp.impute(train, medians, kept)
    moments = pp.fit_moments(filled, kept)
    scaled = pp.scale(filled, moments, kept)
    counts = sp.class_counts(train)
    data = labelled(scaled).withColumn("weight", sp.balanced_weight(counts))
    total_weight = float(sum(counts.values()))
    vec = VectorAssembler(inputCols=kept, outputCol="features").transform(data)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=5000, tol=1e-12,
                            regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(vec)
    return list(zip(kept, [float(v) for v in model.coefficients.toArray()])), float(model.intercept)


def model_logistic(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    coefs, intercept = logistic_fit(_m(spark, data_dir), cut)
    return spark.createDataFrame(coefs + [("__intercept__", intercept)], "feature string, coefficient double")


def coefficient_importance(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    coefs = model_logistic(spark, data_dir, cut).filter(F.col("feature") != "__intercept__")
    ranked = coefs.withColumn("importance", F.abs("coefficient"))
    order = Window.orderBy(F.col("importance").desc(), "feature")
    return ranked.select("feature", "importance", F.row_number().over(order).cast("int").alias("importance_rank"))


def fit_family(m: DataFrame, family: str, cut: str = CUT, size: md.ModelSize = md.FULL,
               class_weight: str = "none") -> tuple[DataFrame, object, list[str]]:
    """Fit one family on training hours with median filling; score every hour."""
    train = pp.training_rows(m, cut)
    medians = pp.fit_medians(train, FEATURES)
    counts = sp.class_counts(train)
    weighted = class_weight != "none"
    if weighted:
        w = sp.balanced_weight(counts) if class_weight == "balanced" else sp.positive_weight(counts)
        train = train.withColumn("weight", w)
    pipe = md.scoring_pipeline(md.classifier(family, size, weighted), medians, FEATURES)
    model, scored = md.fit_and_score(pipe, labelled(train), m)
    return scored.select(*KEYS, "score"), model, FEATURES


def model_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family(_m(spark, data_dir), "random_forest", class_weight="balanced")[0]


def model_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family(_m(spark, data_dir), "extra_trees", class_weight="balanced")[0]


def model_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family(_m(spark, data_dir), "boosted_deep")[0]


def model_boosted_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family(_m(spark, data_dir), "boosted_shallow")[0]


def model_boosted_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family(_m(spark, data_dir), "boosted_basic")[0]


def split_counts(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Number of splits on each feature index, read from the saved tree data."""
    folder = fresh_dir(spark, "tree_model")
    model.stages[-1].write().save(folder)
    nodes = spark.read.parquet(f"{folder}/data")
    node = "nodeData" if "nodeData" in nodes.columns else None
    split = F.col(f"{node}.split.featureIndex") if node else F.col("split.featureIndex")
    return nodes.select(split.alias("index")).filter(F.col("index") >= 0).groupBy("index").agg(
        F.count(F.lit(1)).alias("splits"))


def tree_importance(spark: SparkSession, data_dir: str, size: md.ModelSize = md.FULL) -> DataFrame:
    """Each feature's importance and rank in two tree models fitted on the training hours.

    ``importance`` is the share of the impurity decrease in the forest, and the number of splits in
    the boosted model.
    """
    m = _m(spark, data_dir)
    _, forest, features = fit_family(m, "random_forest", size=size, class_weight="balanced")
    _, boosted, _ = fit_family(m, "boosted_basic", size=size)
    shares = spark.createDataFrame(md.feature_importance(forest, features), "feature string, importance double")
    places = spark.createDataFrame(list(enumerate(features)), "index int, feature string")
    counts = places.join(split_counts(boosted, spark), "index", "left").select(
        "feature", F.coalesce("splits", F.lit(0)).cast("double").alias("importance"))
    both = shares.select(F.lit("random_forest").alias("model_family"), "*").unionByName(
        counts.select(F.lit("boosted_basic").alias("model_family"), "*"))
    order = Window.partitionBy("model_family").orderBy(F.col("importance").desc(), "feature")
    return both.withColumn("importance_rank", F.row_number().over(order).cast("int"))


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = 42, cut: str = CUT) -> DataFrame:
    """Mean fall in training accuracy when one feature's column is shuffled.

    Rows are numbered by key. In each repeat every row meets the whole row that stands at its
    place in a seeded-hash order; one feature at a time is then taken from that row, so there
    are as many shuffles as repeats, not repeats times features.
    """
    m = _m(spark, data_dir)
    _, model, features = fit_family(m, "boosted_basic", cut)
    train = labelled(pp.training_rows(m, cut)).withColumn("_all", F.lit(1))
    base_acc = (F.col("prediction") == F.col("label")).cast("double")
    baseline = model.transform(train).agg(F.avg(base_acc).alias("_base"))
    numbered = ordinals(train.withColumn("_k", F.xxhash64(*KEYS)), ["_all"], "_k", KEYS, name="_row").persist()
    donors = numbered.select(F.col("_row").alias("_pos"), *[F.col(f).cast("double").alias(f"_donor_{f}") for f in features])
    copies = numbered.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))).withColumn(
        "_h", F.xxhash64(F.lit(seed), "repeat", *KEYS))
    shuffled = ordinals(copies, ["repeat"], "_h", KEYS, name="_pos").join(donors, "_pos")
    swapped = shuffled.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features]))).withColumns({
        f: F.when(F.col("feature") == f, F.col(f"_donor_{f}")).otherwise(F.col(f).cast("double")) for f in features})
    acc = model.transform(swapped).groupBy("feature", "repeat").agg(F.avg(base_acc).alias("_acc"))
    fall = acc.crossJoin(F.broadcast(baseline)).groupBy("feature").agg(
        F.avg(F.col("_base") - F.col("_acc")).alias("importance_mean"),
        F.stddev_pop(F.col("_base") - F.col("_acc")).alias("importance_std"))
    order = Window.orderBy(F.col("importance_mean").desc(), "feature")
    return fall.withColumn("importance_rank", F.row_number().over(order).cast("int"))


def save_scoring_model(model: PipelineModel, features: list[str], threshold: float, folder: str, rows: DataFrame) -> str:
    """Save the pipeline (fill stage, feature order, classifier), its decision threshold and time origin.

    The origin is the earliest hour of the modelling table ``rows``, from which its elapsed hours count.
    """
    spark = rows.sparkSession
    model.write().save(f"{folder}/pipeline")
    origin = rows.agg(F.min(F.unix_micros("date"))).first()[0]
    meta = spark.createDataFrame([(json.dumps({"features": features, "threshold": threshold, "origin": origin}),)], "value string")
    meta.coalesce(1).write.text(f"{folder}/meta")
    return folder


def load_scoring_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, list[str], float]:
    model = PipelineModel.load(f"{folder}/pipeline")
    meta = json.loads(spark.read.text(f"{folder}/meta").first()["value"])
    return model, meta["features"], float(meta["threshold"])


def saved_origin(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the hour from which the saved model's elapsed hours count."""
    micros = F.get_json_object("value", "$.origin").cast("long")
    return spark.read.text(f"{folder}/meta").select(F.timestamp_micros(micros).alias("_origin"))


def score_with(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return md.positive_score(model.transform(rows))
