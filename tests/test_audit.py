"""Audit tables on small made-up rows with known answers."""

from pyspark.sql import functions as F

from frothguard.columns import FEATURES, LABEL
from frothguard.plans import experiments
from frothguard.plans.audit import segment_concentration
from frothguard.plans.refinement import with_rolling_features


def test_concentration_has_every_bin_without_errors(spark):
    rows = spark.range(40).select(
        *[(F.col("id") * 1.0).alias(f) for f in FEATURES], F.lit(True).alias("is_correct"), F.lit(0.2).alias("margin"),
        F.lit("TN").alias("error_type"), F.lit(0).alias(LABEL))
    got = segment_concentration(rows).filter(F.col("feature") == FEATURES[0]).collect()
    assert len(got) == 4 and sum(r.rows for r in got) == 40
    assert all(r.error_rate == 0 and r.large_margin_error_rate == 0 for r in got)


def test_histogram_bins_hold_their_edges(spark, monkeypatch):
    scores = [(k / 50, k) for k in range(51)] + [(0.5799999, 28)]
    table = spark.createDataFrame([("e", 0, s) for s, _ in scores], "experiment string, y int, score double")
    monkeypatch.setattr(experiments, "load_scored", lambda *_: table)
    got = {r.bin: r.rows for r in experiments.score_histogram(spark, "").collect()}
    assert got == {b: 1 + (b in (29, 50)) for b in range(1, 51)}


def test_only_rolling_columns_are_filled(spark):
    values = [None, 1.0, 3.0, None, 5.0, 2.0]
    rows = [("c", i, v) for i, v in enumerate(values)]
    got = with_rolling_features(spark.createDataFrame(rows, "circuit_id string, date long, x double"), ["x"]).orderBy("date").collect()
    assert [r.x for r in got] == values
    assert [r.x__rolling3_median_lag1 for r in got] == [1.0, 1.0, 1.0, 2.0, 2.0, 4.0]
    assert [r.x__delta_vs_rolling3_median for r in got] == [2.0, 2.0, 2.0, 3.0, 3.0, -2.0]
