"""Alarm thresholds chosen by what missed hours and false alarms cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.operators.rollup import modelling_table
from frothguard.operators.scores import scored_hours
from frothguard.sources.tables import read_raw_readings, read_risk_scores

# Thresholds are i / STEPS for i from FIRST to LAST.
STEPS, FIRST, LAST = 200, 10, 190


def thresholds_reached(score: Column) -> Column:
    """How many of the thresholds lie at or below ``score``."""
    near = F.floor(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)) * STEPS)
    # the product can round across a threshold, so compare with the neighbours themselves
    exact = F.when(near / STEPS > score, near - 1).when((near + 1) / STEPS <= score, near + 1).otherwise(near)
    return F.greatest(F.least(exact - (FIRST - 1), F.lit(LAST - FIRST + 1)), F.lit(0)).cast("int")


def cheapest_thresholds(scored: DataFrame, missed_cost: int = 10, false_alarm_cost: int = 1) -> DataFrame:
    """Per experiment of ``scored(experiment, fold, score, y)``, the cheapest threshold and its cost on unseen folds.

    Rows are counted per fold and threshold first, so all later steps see ``folds x 182`` rows an
    experiment. Each fold is decided by the threshold that is cheapest for the other folds; an experiment
    with one fold has no such figures. The lowest of equally cheap thresholds is taken.
    """
    fold, over_folds = ["experiment", "fold"], Window.partitionBy("experiment", "step")
    counts = scored.groupBy(*fold, thresholds_reached(F.col("score")).alias("step")).agg(
        F.count_if(F.col("y") == 1).alias("risky"), F.count_if(F.col("y") == 0).alias("calm"))
    totals = counts.groupBy(*fold).agg(F.sum("risky").alias("all_risky"), F.sum("calm").alias("all_calm"))
    steps = totals.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(LAST - FIRST))))
    up_to = Window.partitionBy(*fold).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    # a row that reaches k thresholds raises an alarm at steps 0 to k - 1
    decided = (
        steps.join(counts, [*fold, "step"], "left")
        .withColumn("missed", F.coalesce(F.sum("risky").over(up_to), F.lit(0)))
        .withColumn("false_alarms", F.col("all_calm") - F.coalesce(F.sum("calm").over(up_to), F.lit(0)))
        .withColumn("cost", F.col("missed") * missed_cost + F.col("false_alarms") * false_alarm_cost)
        .withColumn("total", F.sum("cost").over(over_folds))
        .withColumn("folds", F.count("*").over(over_folds))
    )
    per_fold = decided.groupBy(*fold, "all_risky", "all_calm", "folds").agg(
        F.min(F.struct("total", "step")).alias("overall"),
        F.min(F.struct((F.col("total") - F.col("cost")).alias("elsewhere"), "step", "missed", "false_alarms", "cost")).alias("unseen"),
    )
    unseen = {c: F.sum(F.when(F.col("folds") > 1, F.col(f"unseen.{c}"))).alias(c) for c in ("missed", "false_alarms", "cost")}
    return per_fold.groupBy("experiment").agg(
        ((F.first("overall.step") + FIRST) / STEPS).alias("threshold"),
        F.sum(F.col("all_risky") + F.col("all_calm")).alias("rows"),
        *unseen.values(),
        (F.sum("all_risky") * missed_cost).alias("cost_never_alarming"),
        (F.sum("all_calm") * false_alarm_cost).alias("cost_always_alarming"),
    )


def cost_based_thresholds(spark: SparkSession, data_dir: str, missed_cost: int = 10, false_alarm_cost: int = 1) -> DataFrame:
    """Each experiment's cheapest alarm threshold, with the cost of alarming never, always and by it."""
    scores = read_risk_scores(spark, data_dir).where("score IS NOT NULL AND NOT isnan(score)")
    scored = scored_hours(scores, modelling_table(read_raw_readings(spark, data_dir)))
    return cheapest_thresholds(scored, missed_cost, false_alarm_cost)
