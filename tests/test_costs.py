"""Cheapest thresholds against plain SQL, and on scores that lie on a threshold."""

import pytest
from pyspark.sql import functions as F

from frothguard.plans.costs import cheapest_thresholds, cost_based_thresholds, thresholds_reached
from frothguard.plans.sqltext import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_views


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_costs_equal_plain_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(cost_based_thresholds(spark, folder), duck_views(folder).sql(reference_sql("cost_based_thresholds")), ["experiment"])


def test_scores_on_and_beside_thresholds(spark):
    grid = [i / 200 for i in range(10, 191)]
    scores = grid + [t - 1e-15 for t in grid] + [t + 1e-15 for t in grid] + [0.0, -3.0, 1.0, 7.0, float("inf"), float("-inf")]
    rows = spark.createDataFrame([(s,) for s in scores], "score double")
    for score, reached in rows.select("score", thresholds_reached(F.col("score"))).collect():
        assert reached == sum(t <= score for t in grid), score


def test_folds_are_decided_by_the_others(spark):
    # fold 1 alone would pick a threshold above 0.3, fold 2 one up to 0.3
    rows = [("a", 1, 0.3, 0), ("a", 1, 0.6, 1), ("a", 2, 0.3, 1), ("a", 2, 0.2, 0), ("one fold", 1, 0.5, 1)]
    table = spark.createDataFrame(rows, "experiment string, fold int, score double, y int")
    got = {r.experiment: r for r in cheapest_thresholds(table).collect()}
    assert (got["a"].missed, got["a"].false_alarms, got["a"].cost) == (1, 1, 11)
    assert got["a"].threshold == 0.205 and got["a"].rows == 4
    assert got["a"].cost_never_alarming == 20 and got["a"].cost_always_alarming == 2
    assert (got["one fold"].missed, got["one fold"].cost, got["one fold"].threshold) == (None, None, 0.05)
    assert cheapest_thresholds(table.limit(0)).count() == 0
