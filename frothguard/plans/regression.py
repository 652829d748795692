"""Prediction of the silica grade itself, compared with always expecting the mean."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, TARGET
from frothguard.operators import preprocess as pp
from frothguard.operators.rollup import modelling_table
from frothguard.plans.study import KEYS, PARALLEL_FITS, in_few_partitions
from frothguard.session import fresh_dir
from frothguard.sources.sinks import write_csv, write_parquet
from frothguard.sources.tables import read_raw_readings

BANDS_PER_PERCENT = 2
MEASURES = ("mae", "rmse", "r2", "mape")


def regressors(seed: int = 42) -> dict:
    """The planned models by name; linear models see standardised features."""
    linear = dict(maxIter=500, standardization=True)
    return {
        "linear": LinearRegression(**linear),
        "ridge": LinearRegression(regParam=0.1, elasticNetParam=0.0, **linear),
        "lasso": LinearRegression(regParam=0.01, elasticNetParam=1.0, **linear),
        "random_forest": RandomForestRegressor(numTrees=100, maxDepth=12, minInstancesPerNode=3, seed=seed),
        "boosted_deep": GBTRegressor(maxIter=60, stepSize=0.1, maxDepth=5, minInstancesPerNode=10, seed=seed),
        "boosted_shallow": GBTRegressor(maxIter=100, stepSize=0.1, maxDepth=3, minInstancesPerNode=10, seed=seed),
    }


def predicted_grades(hours: DataFrame, models: dict) -> DataFrame:
    """(keys, split, y, model, p) for every hour and model; medians and models come from the Train rows.

    ``hours`` has the features, ``y`` and ``split``. Without Train rows every ``p`` is null.
    """
    train = hours.where("split = 'Train'")
    mean = train.agg(F.avg("y")).first()[0]
    names = ["mean", *models]
    if mean is None:
        scored = hours.withColumns({f"p_{n}": F.lit(None).cast("double") for n in names})
    else:
        medians = pp.fit_medians(train, FEATURES)
        inputs = list(medians)
        filled = VectorAssembler(inputCols=inputs, outputCol="features").transform(pp.impute(hours, medians, inputs))
        filled = filled.select(*KEYS, "split", "y", "features").persist()
        rows = in_few_partitions(filled.where("split = 'Train'"), KEYS).persist()

        def fit(name: str):
            return models[name].setParams(labelCol="y", predictionCol=f"p_{name}").fit(rows)

        scored = filled.withColumn("p_mean", F.lit(mean))
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            for model in pool.map(fit, models):
                scored = model.transform(scored)
    each = F.array(*[F.struct(F.lit(n).alias("model"), F.col(f"p_{n}").alias("p")) for n in names])
    return scored.select(*KEYS, "split", "y", F.inline(each))


def grade_errors(predicted: DataFrame, names: list[str]) -> DataFrame:
    """Error measures per model and split; both splits are there even without rows."""
    spark = predicted.sparkSession
    means = predicted.groupBy("split").agg(F.avg("y").alias("m"))
    wrong = F.col("p") - F.col("y")
    explained = 1 - F.try_divide(F.sum(wrong**2), F.sum((F.col("y") - F.col("m")) ** 2))
    errors = predicted.join(F.broadcast(means), "split").groupBy("model", "split").agg(
        F.count("*").alias("n"), F.avg(F.abs(wrong)).alias("mae"), F.sqrt(F.avg(wrong**2)).alias("rmse"),
        explained.alias("r2"), F.avg(F.when(F.col("y") != 0, F.abs(wrong) / F.abs("y"))).alias("mape"))
    every = spark.createDataFrame([(n, s) for n in names for s in ("Train", "Test")], "model string, split string")
    return every.join(errors, ["model", "split"], "left").select("model", "split", F.coalesce("n", F.lit(0)).cast("long").alias("rows"), *MEASURES)


def silica_grade_regression(spark: SparkSession, data_dir: str, cut: str = pp.DEFAULT_CUT, out_dir: str | None = None) -> DataFrame:
    """Errors of each regression model before and after ``cut``; models know only the earlier hours.

    Predicted and actual grades per hour, and errors per half percent of the actual grade, are written.
    """
    split = F.when(F.col("date") < F.to_timestamp(F.lit(cut)), "Train").otherwise("Test")
    hours = modelling_table(read_raw_readings(spark, data_dir)).where(F.col(TARGET).isNotNull())
    folder, models = out_dir or fresh_dir(spark, "grade_regression"), regressors()
    hours = write_parquet(hours.select(*KEYS, *FEATURES, F.col(TARGET).alias("y"), split.alias("split")), f"{folder}/hours")
    predicted = write_parquet(predicted_grades(hours, models), f"{folder}/predicted_grades")
    band = F.floor(F.col("y") * BANDS_PER_PERCENT) / BANDS_PER_PERCENT
    by_band = predicted.groupBy("model", "split", band.alias("grade_from")).agg(
        F.count("*").alias("rows"), F.avg(F.abs(F.col("p") - F.col("y"))).alias("mae"), F.avg(F.col("p") - F.col("y")).alias("bias"))
    write_csv(by_band, f"{folder}/errors_by_grade")
    return grade_errors(predicted, ["mean", *models])
