import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir


def test_exact_percentiles_interpolate(spark):
    from frothguard.operators.quantiles import exact_percentiles
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "value double")
    got = {r["q"]: r["percentile"] for r in exact_percentiles(df, [], "value", [0.25, 0.5, 1.0]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 1.0: 10.0}


def test_bucketed_running_totals_equal_plain_window(spark):
    from frothguard.operators.ordering import ordinals, running_totals
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), F.hash("id").cast("double").alias("k"), F.lit(1).alias("one"))
    a = {(r.g, r.k): r.one_cum for r in running_totals(df, ["g"], "k", ["one"], buckets=16).collect()}
    b = {(r.g, r.k): r.one_cum for r in running_totals(df, ["g"], "k", ["one"], buckets=None).collect()}
    assert a == b
    c = {(r.g, r.k): r.ordinal for r in ordinals(df, ["g"], "k", [], buckets=7).collect()}
    assert all(c[key] == b[key] - 1 for key in b)
