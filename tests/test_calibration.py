"""Isotonic calibration against a plain pooling loop, and its laws on the given scores."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from frothguard.operators import calibration as operator
from frothguard.plans import calibration
from tests.conftest import data_dir


def plain_rate(points, score):
    """The value at ``score`` of the best non-decreasing function through (score, label) points."""
    by_score = defaultdict(list)
    for s, y in points:
        by_score[s].append(y)
    blocks = []
    for s in sorted(by_score):
        blocks.append([[s], by_score[s]])
        while len(blocks) > 1 and sum(blocks[-2][1]) / len(blocks[-2][1]) >= sum(blocks[-1][1]) / len(blocks[-1][1]):
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1]]
    known = [(s, sum(ys) / len(ys)) for scores, ys in blocks for s in scores]
    below = [k for k in known if k[0] <= score]
    above = [k for k in known if k[0] >= score]
    if not known:
        return None
    if not below or not above:
        return (above or below[-1:])[0][1]
    (s0, v0), (s1, v1) = below[-1], above[0]
    return v0 if s0 == s1 else v0 + (v1 - v0) * (score - s0) / (s1 - s0)


def test_calibration_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(operator, "RANGES", 7)
    monkeypatch.setattr(operator, "ROWS_PER_GROUP", 100)
    rng = random.Random(4)
    rows = []
    for name, digits in (("fine", 6), ("tied", 1), ("flat", 0)):
        for i in range(200):
            score = round(rng.random(), digits)
            rows.append((i, name, rng.randrange(1, 6), score, int(rng.random() < score**2)))
    rows += [(i, "one fold", 1, 0.5, 1) for i in range(3)]
    table = spark.createDataFrame(rows, "id long, experiment string, fold int, score double, y int")
    got = calibration.calibrated_out_of_fold(table).collect()
    assert len(got) == len(rows)
    for r in got:
        train = [(s, y) for _, name, fold, s, y in rows if name == r.experiment and fold != r.fold]
        expected = plain_rate(train, r.score)
        assert r.calibrated == expected or abs(r.calibrated - expected) < 1e-12
    assert {r.calibrated for r in got if r.experiment == "one fold"} == {None}

    # labels of a fold never change its own values
    turned = table.withColumn("y", F.expr("if(fold = 2, 1 - y, y)"))
    values = lambda found: {(r.experiment, r.id, r.score): r.calibrated for r in found if r.fold == 2}
    assert values(calibration.calibrated_out_of_fold(turned).collect()) == values(got)


def test_laws_on_given_scores(spark, tmp_path):
    rows = calibration.calibrate_scores(spark, data_dir("sf0.01"), str(tmp_path / "out")).collect()
    assert rows and all(0 <= r.calibrated <= 1 for r in rows)
    groups = defaultdict(list)
    for r in rows:
        groups[r.experiment, r.fold].append((r.score, r.calibrated))
    for found in groups.values():
        found.sort()
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(found, found[1:], strict=False))
    briers = spark.read.option("header", True).csv(str(tmp_path / "out/brier_scores")).collect()
    assert len(briers) == 2 * len({r.experiment for r in rows})
