"""Warning some hours ahead that a circuit's silica concentrate grade will reach the limit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, KEYS, LABEL, OUTCOME, TARGET
from frothguard.operators import metrics as mt
from frothguard.operators import models as md
from frothguard.operators.rollup import modelling_table
from frothguard.plans.experiments import SPLIT_CUT
from frothguard.plans.study import BASIC, PARALLEL_FITS, fit_setting, score_setting
from frothguard.session import fresh_dir
from frothguard.sources.sinks import write_parquet
from frothguard.sources.tables import read_raw_readings

HORIZONS = (1, 2, 3, 6)
# Both grades of an hour are known when later hours are forecast.
KNOWN_NOW = [*FEATURES, OUTCOME, TARGET]
QUALITY = ["precision", "recall", "f1", "brier", "roc_auc", "pr_auc"]


def with_later_risk(hours: DataFrame, horizon: int) -> DataFrame:
    """``hours`` with the label of ``horizon`` hours later; null where that hour or its grade is unknown.

    The label of the hour itself becomes ``risk_now``.
    """
    later = hours.where(F.col(TARGET).isNotNull()).select(
        "circuit_id", (F.col("date") - F.make_interval(hours=F.lit(horizon))).alias("date"), F.col(LABEL).alias("later"))
    return hours.withColumnRenamed(LABEL, "risk_now").join(later, KEYS, "left").withColumnRenamed("later", LABEL)


def forecast(hours: DataFrame, folder: str, cut: str = SPLIT_CUT, horizons: tuple[int, ...] = HORIZONS, size: md.ModelSize = md.FULL) -> DataFrame:
    """Quality of the fitted forecast, and of expecting the present state to last, per horizon.

    The model learns from hours whose later hour lies before ``cut`` and is judged on the rest. Its score for
    every hour and horizon is written to ``folder``, also where the later hour isn't known yet; without
    any hour to learn from, scores are null.
    """
    spark = hours.sparkSession

    def score(horizon: int) -> DataFrame:
        rows = write_parquet(with_later_risk(hours, horizon), f"{folder}/examples/{horizon}")
        early = F.col("date") + F.make_interval(hours=F.lit(horizon)) < F.lit(cut).cast("timestamp")
        train = rows.where(F.col(LABEL).isNotNull() & early)
        if train.isEmpty():
            scored = rows.withColumn("score", F.lit(None).cast("double"))
        else:
            scored = score_setting(*fit_setting(train, BASIC, size, KNOWN_NOW), rows)
        return write_parquet(
            scored.select(F.lit(horizon).alias("horizon_hours"), *KEYS, "score", "risk_now", F.col(LABEL).alias("y"), early.alias("early")),
            f"{folder}/scores/{horizon}")

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(score, horizons))
    known = scores.where("y IS NOT NULL")
    sizes = known.groupBy("horizon_hours").agg(
        F.count_if("early").alias("train_rows"), F.count_if(~F.col("early")).alias("rows"),
        F.avg(F.when(~F.col("early"), F.col("y"))).alias("valid_positive_rate"))
    methods = F.array(*[
        F.struct(F.lit(name).alias("method"), F.col(c).cast("double").alias("score")) for name, c in (("model", "score"), ("persistence", "risk_now"))])
    judged = known.where("NOT early").select("horizon_hours", "y", F.inline(methods)).where("score IS NOT NULL")
    groups = ["horizon_hours", "method"]
    quality = mt.threshold_metrics(judged, groups, F.lit(0.5)).join(mt.ranking_metrics(judged, groups), groups).select(*groups, *QUALITY)
    asked = spark.createDataFrame([(h, m) for h in horizons for m in ("model", "persistence")], "horizon_hours int, method string")
    return asked.join(sizes, "horizon_hours", "left").join(quality, groups, "left").fillna(0, ["train_rows", "rows"]).select(
        *groups, "train_rows", "rows", "valid_positive_rate", *QUALITY)


def risk_forecast(spark: SparkSession, data_dir: str, size: md.ModelSize = md.FULL) -> DataFrame:
    """How well high silica is foreseen one to six hours ahead, against expecting the present state to last."""
    folder = fresh_dir(spark, "risk_forecast")
    hours = write_parquet(modelling_table(read_raw_readings(spark, data_dir)), f"{folder}/hours")
    return forecast(hours, folder, size=size)
