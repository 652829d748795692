"""Cross-validation at small model sizes: its laws, and a restart that keeps finished fits."""

import pytest

from frothguard.operators import models as md
from frothguard.plans import study
from tests.conftest import data_dir

SMALL = md.ModelSize(forest_trees=3, extra_trees=3, deep_rounds=1, shallow_rounds=1, basic_rounds=1)


def test_every_setting_has_all_folds_and_a_restart_fits_only_the_rest(spark, tmp_path, monkeypatch):
    fitted, fit = [], study.fit_setting

    def stops_late(facts, setting, size, **more):
        if len(fitted) == 40:
            raise RuntimeError("stopped")
        fitted.append(setting.experiment)
        return fit(facts, setting, size, **more)

    run = lambda: study.cross_validate_experiments(spark, data_dir("sf0.001"), SMALL, str(tmp_path))
    monkeypatch.setattr(study, "fit_setting", stops_late)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(study, "fit_setting", lambda *a, **more: fitted.append(a[1].experiment) or fit(*a, **more))
    rows = run().collect()
    assert len(fitted) == 14 * 5

    hours = spark.read.parquet(f"{tmp_path}/study-*/build_modelling_table-*").count()
    for name in {r.experiment for r in rows}:
        mine = {r.fold: r for r in rows if r.experiment == name}
        assert set(mine) == set(range(6)) and mine[0].rows == hours == sum(mine[k].rows for k in range(1, 6))
        assert all(0 <= r[c] <= 1 for r in mine.values() for c in ("accuracy", "f1", "brier", "precision", "recall"))
    assert len({r.experiment for r in rows}) == 14
    assert {r.roc_auc for r in rows if r.experiment == "prior_baseline" and r.fold} <= {0.5, None}
    assert run().count() == 84 and len(fitted) == 70
