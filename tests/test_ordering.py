"""Ordered counts over rows that arrive in another order each time they are computed."""

import pytest
from pyspark.sql import functions as F

from frothguard.operators.metrics import ranking_metrics
from frothguard.operators.ordering import _attach_bucket, running_totals
from frothguard.operators.quantiles import exact_percentiles

ROWS = 200_000


@pytest.fixture(autouse=True)
def every_use_computed(spark):
    """Parts that a plan uses twice are computed twice, as happens when their columns or filters differ."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def arriving_anew(spark):
    """Scores 0 to 1 in equal steps, the upper half positive, in a new random order whenever a task reads them."""

    def mixed(batches):
        for batch in batches:
            yield batch.sample(frac=1.0)

    scores = spark.range(0, ROWS, 1, 4).select(
        F.lit("a").alias("experiment"), (F.col("id") / (ROWS - 1)).alias("score"), (F.col("id") >= ROWS // 2).cast("int").alias("y"))
    return scores.mapInPandas(mixed, "experiment string, score double, y int")


def test_ranking_does_not_depend_on_arrival_order(spark):
    quality = ranking_metrics(arriving_anew(spark), ["experiment"]).first()
    assert (quality.roc_auc, quality.pr_auc) == (1.0, 1.0)


def test_percentiles_do_not_depend_on_arrival_order(spark):
    probs = [i / 200 for i in range(201)]
    got = exact_percentiles(arriving_anew(spark), ["experiment"], "score", probs).collect()
    assert len(got) == len(probs)
    assert all(abs(r.percentile - r.q) < 1e-9 for r in got)


@pytest.mark.parametrize("buckets", [2, 15, 16, 200])
def test_running_totals_for_any_number_of_ranges(spark, buckets):
    values = spark.range(0, 500).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 500).alias("v"), F.lit(1).alias("n"))
    got = running_totals(values, ["g"], "v", ["n"], buckets=buckets)
    expected = running_totals(values, ["g"], "v", ["n"], buckets=None)
    assert sorted(got.select(expected.columns).collect()) == sorted(expected.collect())
    ranges = _attach_bucket(values, ["g"], "v", buckets).groupBy("g", "_bucket").count().collect()
    assert len(ranges) > 2.5 * min(buckets, 100)
