"""Out-of-fold scores joined to the modelling table, and decisions on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frothguard.columns import LABEL, TARGET


def scored_hours(scores: DataFrame, modelling: DataFrame) -> DataFrame:
    """Scores with a value, exact repeats once, inner-joined to the modelling
    table on (circuit_id, date); the label becomes ``y``."""
    clean = scores.filter(F.col("score").isNotNull()).dropDuplicates()
    hours = modelling.select("circuit_id", "date", TARGET, F.col(LABEL).alias("y"))
    return clean.join(hours, ["circuit_id", "date"])


def error_type(y: Column, pred: Column) -> Column:
    return (
        F.when((y == 1) & (pred == 1), "TP")
        .when((y == 0) & (pred == 0), "TN")
        .when((y == 0) & (pred == 1), "FP")
        .when((y == 1) & (pred == 0), "FN")
        .otherwise("unknown")
    )


def annotate(df: DataFrame, threshold: Column) -> DataFrame:
    """Adds threshold, pred, is_correct, margin and error_type."""
    pred = (F.col("score") >= threshold).cast("int")
    return (
        df.withColumn("threshold", threshold)
        .withColumn("pred", pred)
        .withColumn("is_correct", F.col("pred") == F.col("y"))
        .withColumn("margin", F.abs(F.col("score") - F.col("threshold")))
        .withColumn("error_type", error_type(F.col("y"), F.col("pred")))
    )
