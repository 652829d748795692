import pytest
from pyspark.sql import functions as F

from frothguard.operators import metrics as mt
from frothguard.plans import experiments
from frothguard.plans.sqltext import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_views


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fold_metrics_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    got = experiments.experiment_fold_metrics(spark, folder)
    assert_same_rows(got, duck_views(folder).sql(reference_sql("experiment_fold_metrics")),
                     ["experiment", "fold"], rel_tol=1e-9, abs_tol=1e-9)


def _small(spark):
    # Labels and scores with ties, from the published small case.
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.5), (1, 0.3), (0, 0.2), (0, 0.1), (0, 0.1)]
    return spark.createDataFrame([("e", y, s) for y, s in rows], "experiment string, y int, score double")


def test_losses_and_ranking_on_small_case(spark):
    df = _small(spark)
    q = mt.threshold_metrics(df, ["experiment"], F.lit(0.5)).first()
    r = mt.ranking_metrics(df, ["experiment"], buckets=3).first()
    assert q["brier"] == pytest.approx(0.18625)
    assert q["log_loss"] == pytest.approx(0.533616, abs=1e-6)
    assert r["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert r["pr_auc"] == pytest.approx(0.755556, abs=1e-6)


def test_sweep_picks_lowest_best_point(spark):
    best = mt.best_threshold(_small(spark), ["experiment"], "f1").first()
    assert best["threshold"] == mt.GRID_POINTS[31]
    assert best["best"] == pytest.approx(0.75)


def test_sweep_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [("a" if k % 2 else "b", rnd.randint(0, 1), round(rnd.random(), 2)) for k in range(400)]
    df = spark.createDataFrame(rows, "experiment string, y int, score double")
    got = {r.experiment: (r.threshold, r.best) for r in mt.best_threshold(df, ["experiment"], "f1_macro").collect()}
    for e in ("a", "b"):
        sub = [(y, s) for g, y, s in rows if g == e]
        best = None
        for t in mt.GRID_POINTS:
            tp = sum(1 for y, s in sub if y == 1 and s >= t); fp = sum(1 for y, s in sub if y == 0 and s >= t)
            fn = sum(1 for y, s in sub if y == 1 and s < t); tn = sum(1 for y, s in sub if y == 0 and s < t)
            f1 = lambda a, b, c: 0.0 if 2 * a + b + c == 0 else 2 * a / (2 * a + b + c)
            v = (f1(tp, fp, fn) + f1(tn, fn, fp)) / 2
            if best is None or v > best[1]:
                best = (t, v)
        assert got[e][0] == best[0] and got[e][1] == pytest.approx(best[1])


def test_holm_counts_nulls(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None)], "k string, p double")
    got = {r.k: r.adj for r in experiments.holm(df, "p", "adj").collect()}
    assert got["a"] == pytest.approx(0.04) and got["b"] == pytest.approx(0.09)
    assert got["c"] == pytest.approx(0.09) and got["d"] is None
