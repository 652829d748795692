"""Rolling features against a plain loop over each circuit, and the ablation's summary record."""

import math
from statistics import median

from frothguard.plans import refinement
from tests.conftest import data_dir


def filled(values):
    out = list(values)
    for i, v in enumerate(values):
        if v is None:
            after, before = [x for x in values[i:] if x is not None], [x for x in values[:i] if x is not None]
            out[i] = after[0] if after else before[-1] if before else None
    return out


def test_summary_record(spark):
    table = spark.createDataFrame([("train", True), ("train", False), ("test", True)], "split string, expert_review_flag boolean")
    gaps = spark.createDataFrame([("b", 0.7), ("a", 0.7), ("c", 0.1)], "variant string, Test double")
    assert tuple(refinement.run_summary(table, gaps, ["x"] * 21).first()) == ("a", 2, 48, 21, 69, 2, 1)
    assert refinement.run_summary(table, gaps.limit(0), []).first().best_variant is None
