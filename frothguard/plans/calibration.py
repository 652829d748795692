"""Risk scores turned into probabilities that match observed rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.columns import LABEL
from frothguard.operators.calibration import apply_blocks, fit_blocks
from frothguard.operators.rollup import modelling_table
from frothguard.operators.scores import scored_hours
from frothguard.session import fresh_dir
from frothguard.sources.sinks import write_csv, write_parquet
from frothguard.sources.tables import read_raw_readings, read_risk_scores

CURVE_BINS = 10


def calibrated_out_of_fold(scored: DataFrame) -> DataFrame:
    """``scored(experiment, fold, score, y, ...)`` with ``calibrated``, fitted on the experiment's other folds."""
    counts = scored.groupBy("experiment", "fold", "score").agg(F.sum("y").alias("positives"), F.count("*").alias("rows"))
    folds = scored.select("experiment", F.col("fold").alias("held_out")).distinct()
    others = counts.join(F.broadcast(folds), "experiment").where("fold <> held_out")
    points = others.groupBy("experiment", F.col("held_out").alias("fold"), "score").agg(
        F.sum("positives").alias("positives"), F.sum("rows").alias("rows"))
    return apply_blocks(scored, fit_blocks(points, ["experiment", "fold"]), ["experiment", "fold"])


def before_and_after(calibrated: DataFrame) -> DataFrame:
    """Each row twice: with its score as probability ``p`` before, and with the calibrated one after."""
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(c).alias("p")) for s, c in (("before", "score"), ("after", "calibrated"))])
    return calibrated.select("experiment", "y", F.inline(stages)).where("p IS NOT NULL")


def calibrate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every out-of-fold score with its calibrated probability.

    Calibration curves in ten equal steps of probability and Brier scores, each before and after, are
    written per experiment. Scores that are null, NaN or infinite are left out.
    """
    scores = read_risk_scores(spark, data_dir).where("score > double('-inf') AND score < double('inf')")
    modelling = modelling_table(read_raw_readings(spark, data_dir))
    folder = out_dir or fresh_dir(spark, "calibration")
    keys = ["circuit_id", "date", "experiment", "fold", "score"]
    scored = write_parquet(scored_hours(scores, modelling).select(*keys, "y"), f"{folder}/scored_hours")
    calibrated = write_parquet(calibrated_out_of_fold(scored), f"{folder}/calibrated")
    both = before_and_after(calibrated)
    step = F.greatest(F.least(F.floor(F.col("p") * CURVE_BINS), F.lit(CURVE_BINS - 1)), F.lit(0))
    curve = both.groupBy("experiment", "stage", step.alias("step")).agg(
        F.count("*").alias("rows"), F.avg("p").alias("mean_probability"), F.avg("y").alias("observed_rate"))
    write_csv(curve, f"{folder}/calibration_curves")
    write_csv(both.groupBy("experiment", "stage").agg(F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier")), f"{folder}/brier_scores")
    return calibrated.select(*keys, F.col("y").alias(LABEL), "calibrated")
