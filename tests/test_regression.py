"""Grade regression: its laws, a split without rows, and the measures by hand."""

import math

from frothguard.columns import FEATURES
from frothguard.plans import regression
from tests.conftest import data_dir


def test_laws_on_given_hours(spark, tmp_path):
    rows = {(r.model, r.split): r for r in regression.silica_grade_regression(spark, data_dir("sf0.01"), out_dir=str(tmp_path / "out")).collect()}
    assert len(rows) == 14
    assert len({r.rows for (_, split), r in rows.items() if split == "Train"}) == 1
    for r in rows.values():
        assert r.rmse >= r.mae - 1e-12 >= -1e-12
    assert abs(rows["mean", "Train"].r2) < 1e-9
    assert rows["linear", "Train"].rmse <= rows["mean", "Train"].rmse
    assert min(rows[m, "Test"].rmse for m in ("random_forest", "boosted_deep")) < rows["mean", "Test"].rmse
    hours = spark.read.parquet(str(tmp_path / "out/predicted_grades"))
    assert hours.count() == 7 * sum(rows["mean", s].rows for s in ("Train", "Test"))


def test_nothing_to_learn_from_gives_null_measures(spark):
    hours = spark.createDataFrame([("a", 1, 2.0, "Test")], "circuit_id string, date int, y double, split string")
    hours = hours.withColumns({f: regression.F.lit(1.0) for f in FEATURES})
    found = regression.grade_errors(regression.predicted_grades(hours, {}), ["mean"]).collect()
    assert sorted((r.split, r.rows, r.mae, r.r2) for r in found) == [("Test", 1, None, None), ("Train", 0, None, None)]


def test_measures_by_hand(spark):
    rows = [("m", "Test", 2.0, 3.0), ("m", "Test", 4.0, 4.0), ("m", "Test", 0.0, 1.0)]
    r = regression.grade_errors(spark.createDataFrame(rows, "model string, split string, y double, p double"), ["m"]).where("split = 'Test'").first()
    assert (r.rows, r.mae, r.mape, r.r2) == (3, 2 / 3, 0.25, 0.75) and math.isclose(r.rmse, math.sqrt(2 / 3))
