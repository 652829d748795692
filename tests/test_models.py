"""Saved models, their time origin, and importances of small tree models."""

from pyspark.sql import functions as F

from frothguard.columns import FEATURES
from frothguard.operators import models as md
from frothguard.operators.rollup import modelling_table
from frothguard.plans import models
from frothguard.plans.study import score_new_readings
from frothguard.sources.tables import read_raw_readings
from tests.conftest import data_dir


def test_saved_origin_makes_rows_independent_of_their_input(spark, tmp_path):
    raw = read_raw_readings(spark, data_dir("sf0.001"))
    whole = modelling_table(raw).persist()
    prior = md.scoring_pipeline(md.prior_stage(0.25), {}, FEATURES).fit(whole)
    folder = models.save_scoring_model(prior, FEATURES, 0.2, str(tmp_path / "model"), whole)
    middle = sorted(r.date for r in whole.select("date").collect())[whole.count() // 2]
    later = modelling_table(raw.filter(F.col("date") >= str(middle)), models.saved_origin(spark, folder))
    elapsed = lambda table: {(r.circuit_id, r.date): r.elapsed_hours for r in table.filter(F.col("date") >= middle).collect()}
    assert elapsed(later) and elapsed(later) == elapsed(whole)

    scores = score_new_readings(spark, data_dir("sf0.001"), folder, str(tmp_path / "scores"))
    assert scores.count() == whole.count() == spark.read.parquet(str(tmp_path / "scores")).count()
    assert {(r.score, r.pred) for r in scores.collect()} == {(0.25, 1)}


def test_tree_importance_by_impurity_and_by_splits(spark):
    size = md.ModelSize(forest_trees=5, basic_rounds=2)
    rows = models.tree_importance(spark, data_dir("sf0.01"), size).collect()
    forest, boosted = ([r for r in rows if r.model_family == f] for f in ("random_forest", "boosted_basic"))
    assert len(forest) == len(boosted) == len(FEATURES)
    assert abs(sum(r.importance for r in forest) - 1) < 1e-9
    assert all(r.importance == int(r.importance) for r in boosted) and max(r.importance for r in boosted) >= 1
    for part in (forest, boosted):
        ranked = sorted(part, key=lambda r: r.importance_rank)
        assert [r.importance for r in ranked] == sorted((r.importance for r in part), reverse=True)


def test_prior_computes_no_other_signal(spark):
    spark.catalog.clearCache()  # a table kept by an earlier test would stand in the plan
    scores = models.model_prior(spark, data_dir("sf0.001"))
    assert "stddev" not in scores._jdf.queryExecution().executedPlan().toString()
    m = modelling_table(read_raw_readings(spark, data_dir("sf0.001")))
    rate = m.filter(F.col("date") < models.CUT).agg(F.avg(models.LABEL)).first()[0]
    assert {r.score for r in scores.collect()} == {rate} and scores.count() == m.count()
