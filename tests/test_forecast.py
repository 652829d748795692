"""Forecasts with a small model: the present state's figures recounted plainly, and laws for any model."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from frothguard.operators import models as md
from frothguard.operators.rollup import modelling_table
from frothguard.plans.forecast import HORIZONS, forecast
from frothguard.sources.tables import read_raw_readings
from tests.conftest import data_dir

SMALL = md.ModelSize(basic_rounds=2)
CUT = datetime(2026, 5, 1)


def test_present_state_and_unseen_hours(spark, tmp_path):
    hours = modelling_table(read_raw_readings(spark, data_dir("sf0.01"))).persist()
    got = {(r.horizon_hours, r.method): r for r in forecast(hours, str(tmp_path / "a"), size=SMALL).collect()}
    assert len(got) == 8
    rows = {(r.circuit_id, r.date): r for r in hours.collect()}
    for h in HORIZONS:
        later = {k: rows.get((k[0], k[1] + timedelta(hours=h))) for k in rows}
        pairs = [(k[1] + timedelta(hours=h) < CUT, rows[k].high_silica_risk, x.high_silica_risk)
                 for k, x in later.items() if x is not None and x.silica_conc_pct is not None]
        test = [(now, y) for early, now, y in pairs if not early]
        hits, alarms, risky = sum(now * y for now, y in test), sum(now for now, _ in test), sum(y for _, y in test)
        row = got[h, "persistence"]
        assert (row.train_rows, row.rows) == (len(pairs) - len(test), len(test)) == (got[h, "model"].train_rows, got[h, "model"].rows)
        assert abs(row.valid_positive_rate - risky / len(test)) < 1e-12
        assert abs(row.precision - (hits / alarms if alarms else 0)) < 1e-12 and abs(row.recall - (hits / risky if risky else 0)) < 1e-12
        assert abs(row.brier - sum(now != y for now, y in test) / len(test)) < 1e-12

    # grades after the cut change no score of an earlier hour, and each hour has a score
    turned = hours.withColumn("silica_conc_pct", F.when(F.col("date") >= F.lit(CUT), 9.0).otherwise(F.col("silica_conc_pct"))).withColumn(
        "high_silica_risk", F.when(F.col("date") >= F.lit(CUT), 1).otherwise(F.col("high_silica_risk")))
    forecast(turned, str(tmp_path / "b"), horizons=(2,), size=SMALL)
    scores = [{(r.circuit_id, r.date): r.score for r in spark.read.parquet(str(tmp_path / run / "scores/2")).collect()} for run in "ab"]
    assert scores[0].keys() == scores[1].keys() == rows.keys() and None not in scores[0].values()
    assert all(scores[1][k] == score for k, score in scores[0].items() if k[1] < CUT)


def test_nothing_to_learn_from_or_to_judge(spark, tmp_path):
    hours = modelling_table(read_raw_readings(spark, data_dir("sf0.001"))).persist()
    late = {(r.horizon_hours, r.method): r for r in forecast(hours, str(tmp_path / "late"), cut="2000-01-01 00:00:00", size=SMALL).collect()}
    assert len(late) == 8 and late[1, "model"].rows > 0 and late[1, "model"].train_rows == 0
    assert late[1, "model"].brier is None and late[1, "persistence"].brier is not None
    nothing = forecast(hours.limit(0), str(tmp_path / "empty"), size=SMALL).collect()
    assert len(nothing) == 8 and {(r.train_rows, r.rows, r.valid_positive_rate, r.f1) for r in nothing} == {(0, 0, None, None)}
