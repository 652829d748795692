import math

import pytest
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, LABEL
from frothguard.operators import sampling as sp
from frothguard.operators.quantiles import bin_of
from frothguard.plans import preparation
from tests.conftest import data_dir


def test_holdout_sizes_follow_largest_remainder():
    assert sp.holdout_sizes({0: 3622, 1: 475}) == {0: 725, 1: 95}


def test_holdout_and_folds_have_exact_class_shares(spark):
    folder = data_dir("sf0.01")
    split = preparation.stratified_holdout(spark, folder).toPandas()
    n = len(split)
    assert (split["split"] == "test").sum() == math.ceil(0.2 * n)
    folds = preparation.stratified_kfold(spark, folder).toPandas()
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    for _, per_class in folds.groupby(LABEL):
        counts = per_class.groupby("fold").size().reindex(range(1, 6), fill_value=0)
        assert counts.max() - counts.min() <= 1


def test_folds_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select(
        F.concat(F.lit("C"), (F.col("id") % 7).cast("string")).alias("circuit_id"),
        F.timestamp_seconds(F.col("id") * 3600).alias("date"),
        (F.col("id") % 5 == 0).cast("int").alias(LABEL))
    a = {(r.circuit_id, r.date): r.fold for r in sp.stratified_kfold(df.repartition(3)).collect()}
    b = {(r.circuit_id, r.date): r.fold for r in sp.stratified_kfold(df.repartition(11)).collect()}
    assert a == b


def test_oversample_balances_classes(spark):
    folder = data_dir("sf0.01")
    out = preparation.oversample(spark, folder).toPandas()
    counts = out.groupby(LABEL).size()
    assert counts[0] == counts[1]
    assert (out["copy"] == 0).sum() == len(out.drop_duplicates(["circuit_id", "date"]))


def clustered_points(spark, n):
    return spark.range(0, n, 1, 4).select(
        F.concat(F.lit("c"), F.col("id") % 3).alias("circuit_id"), F.timestamp_seconds(F.col("id") * 3600).alias("date"),
        *[(F.randn(i) + 5 * (F.col("id") % 20) * (i % 3)).alias(f"f{i}") for i in range(12)]).persist()


def test_smote_rows_lie_on_segments(spark):
    folder = data_dir("sf0.01")
    out = preparation.smote(spark, folder).toPandas()
    train = preparation.median_impute(spark, folder).toPandas().set_index(["circuit_id", "date"])
    counts = train[train.index.get_level_values("date") < "2026-05-01"].groupby(LABEL).size()
    assert len(out) == counts.max() - counts.min()
    row = out.iloc[0]
    x = train.loc[(row["source_circuit_id"], row["source_date"])]
    nb = train.loc[(row["neighbour_circuit_id"], row["neighbour_date"])]
    for f in FEATURES[:5]:
        assert row[f] == pytest.approx(x[f] + row["u"] * (nb[f] - x[f]))


def test_bins_are_right_closed_with_first_bin_closed(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, None]], "v double")
    edges = F.array(F.lit(1.0), F.lit(2.25), F.lit(4.0))
    got = [r.b for r in df.select(bin_of(F.col("v"), edges).alias("b")).collect()]
    assert got == [1, 1, 1, 1, 1, 1, 2, 2, None]
