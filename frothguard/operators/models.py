"""MLlib model settings and scoring pipelines.

The model families mirror the study's settings. MLlib has no extremely
randomised trees and no second-order, leaf-wise boosting, so ``extra_trees``
is a random forest without bootstrap and the boosted families are MLlib
gradient-boosted trees with the same round counts, rates and depths; they
match in role and size, not in fitted values.

A fitted scoring pipeline holds, in order: a SQL stage that fills nulls with
the training medians (literals, so they are saved with the model), a vector
assembler fixing the feature order, and the classifier. Saving the pipeline
saves all three.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelSize:
    """Tree and round counts of the ensemble families."""
    forest_trees: int = 300
    extra_trees: int = 400
    deep_rounds: int = 700
    shallow_rounds: int = 500
    basic_rounds: int = 100


FULL = ModelSize()
DEEPEST = 30  # forests grow until the leaf minimum; MLlib allows no deeper trees


def classifier(family: str, size: ModelSize = FULL, weighted: bool = False, seed: int = 42):
    weight = {"weightCol": "weight"} if weighted else {}
    if family == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=2000, tol=1e-10,
                                  elasticNetParam=0.0, standardization=False, **weight)
    if family == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=size.forest_trees,
                                      minInstancesPerNode=3, featureSubsetStrategy="sqrt", maxDepth=DEEPEST, seed=seed, **weight)
    if family == "extra_trees":
        return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=size.extra_trees,
                                      minInstancesPerNode=2, featureSubsetStrategy="sqrt", bootstrap=False,
                                      maxDepth=DEEPEST, seed=seed, **weight)
    if family == "boosted_deep":
        return GBTClassifier(featuresCol="features", labelCol="label", maxIter=size.deep_rounds, stepSize=0.035,
                             maxDepth=5, minInstancesPerNode=25, featureSubsetStrategy="0.85", seed=seed, **weight)
    if family == "boosted_shallow":
        return GBTClassifier(featuresCol="features", labelCol="label", maxIter=size.shallow_rounds, stepSize=0.035,
                             maxDepth=4, subsamplingRate=0.85, featureSubsetStrategy="0.85", seed=seed, **weight)
    if family == "boosted_basic":
        return GBTClassifier(featuresCol="features", labelCol="label", maxIter=size.basic_rounds, stepSize=0.05,
                             maxDepth=7, seed=seed, **weight)
    raise ValueError(f"unknown model family: {family}")


def fill_stage(medians: dict[str, float], features: Sequence[str]) -> SQLTransformer:
    """A saved stage that fills each feature's nulls with its training median."""
    cols = ", ".join(
        f"coalesce(CAST(`{f}` AS DOUBLE), CAST({medians[f]!r} AS DOUBLE)) AS `__in_{f}`" if f in medians
        else f"CAST(`{f}` AS DOUBLE) AS `__in_{f}`"
        for f in features
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def scoring_pipeline(estimator, medians: dict[str, float], features: Sequence[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"__in_{f}" for f in features], outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[fill_stage(medians, features), assembler, estimator])


def prior_stage(rate: float) -> SQLTransformer:
    """A saved model that gives every row the training rate of positives."""
    return SQLTransformer(statement=f"SELECT *, array({1 - rate!r}D, {rate!r}D) AS probability FROM __THIS__")


def positive_score(scored: DataFrame) -> DataFrame:
    """Adds ``score``: the positive-class probability."""
    if scored.schema["probability"].dataType.typeName() == "array":
        return scored.withColumn("score", F.col("probability")[1])
    return scored.withColumn("score", vector_to_array(F.col("probability"))[1])


def fit_and_score(pipeline: Pipeline, train: DataFrame, rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    model = pipeline.fit(train)
    return model, positive_score(model.transform(rows))


def feature_importance(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    clf = model.stages[-1]
    if hasattr(clf, "featureImportances"):
        imp = clf.featureImportances.toArray()
        return [(f, float(v)) for f, v in zip(features, imp)]
    if hasattr(clf, "coefficients"):
        return [(f, abs(float(v))) for f, v in zip(features, clf.coefficients.toArray())]
    return [(f, 0.0) for f in features]
