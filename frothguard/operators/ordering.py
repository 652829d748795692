"""Ordered computations over large groups without a single-task window.

A window partitioned only by a few large groups (an experiment, a class, a
feature) runs each group in one task. These helpers instead cut each group's
sort key into ranges at approximate-quantile boundaries, total every range,
accumulate the totals on that small table, and finish with a window inside
each range. The per-range table has ``groups x buckets`` rows, so callers use
the bucketed form only where the number of groups is bounded (settings, folds,
classes, features); ``buckets=None`` gives the plain window for groups that
are small by construction, such as the hours of one circuit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 200
SKETCH_ACCURACY = 10000
STRIDE = 14  # about the root of the number of bounds


def _attach_bucket(df: DataFrame, groups: Sequence[str], key: str, buckets: int) -> DataFrame:
    """Adds ``_bucket``. The bounds are computed here, once: a sketch depends on the order in which its
    parts arrive, so each later use of a lazy one could cut the ranges elsewhere and break the totals."""
    probs = [i / buckets for i in range(1, buckets)]
    sketched = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(key), probs, SKETCH_ACCURACY).alias("_bounds")
    )
    bounds = df.sparkSession.createDataFrame(sketched.toArrow(), sketched.schema)
    every = F.sequence(F.lit(STRIDE), F.lit(max(STRIDE, buckets - 1)), F.lit(STRIDE))
    bounds = bounds.withColumn("_coarse", F.filter(F.transform(every, lambda i: F.get("_bounds", i - 1)), lambda b: b.isNotNull()))
    joined = df.join(F.broadcast(bounds), list(groups)) if groups else df.crossJoin(F.broadcast(bounds))
    return joined.withColumn("_bucket", _bounds_below(F.col(key))).drop("_bounds", "_coarse")


def _bounds_below(key: Column) -> Column:
    """How many of the ascending ``_bounds`` are below ``key``: ``_coarse``, every STRIDE-th of them, tells which few to compare."""
    skipped = F.size(F.filter("_coarse", lambda b: b < key)) * STRIDE
    return skipped + F.size(F.filter(F.slice("_bounds", skipped + 1, STRIDE), lambda b: b < key))


def _bucket_offsets(b: DataFrame, groups: Sequence[str], sums: dict[str, str]) -> DataFrame:
    totals = b.groupBy(*groups, "_bucket").agg(*[F.sum(src).alias(f"_t{i}") for i, src in enumerate(sums.values())])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *groups,
        "_bucket",
        *[
            F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}")
            for i in range(len(sums))
        ],
    )


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    key: str,
    values: Sequence[str],
    buckets: int | None = DEFAULT_BUCKETS,
    suffix: str = "_cum",
) -> DataFrame:
    """Inclusive running sums of ``values`` in ascending ``key`` order per group.

    ``key`` must be non-null and unique within a group (aggregate first).
    Adds ``<value><suffix>`` columns.
    """
    frame = Window.partitionBy(*groups).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    if not buckets:
        return df.withColumns({f"{v}{suffix}": F.sum(v).over(frame) for v in values})
    b = _attach_bucket(df, groups, key, buckets)
    sums = {v: v for v in values}
    offsets = _bucket_offsets(b, groups, sums)
    b = b.join(F.broadcast(offsets), [*groups, "_bucket"])
    inner = Window.partitionBy(*groups, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = b.withColumns(
        {f"{v}{suffix}": F.sum(v).over(inner) + F.col(f"_o{i}") for i, v in enumerate(values)}
    )
    return out.drop("_bucket", *[f"_o{i}" for i in range(len(values))])


def ordinals(
    df: DataFrame,
    groups: Sequence[str],
    key: str,
    tiebreak: Sequence[str],
    name: str = "ordinal",
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """0-based position of each row in ``(key, *tiebreak)`` order within its group."""
    order = [F.col(key), *[F.col(c) for c in tiebreak]]
    if not buckets:
        w = Window.partitionBy(*groups).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w) - 1)
    b = _attach_bucket(df, groups, key, buckets).withColumn("_ordinal_one", F.lit(1))
    offsets = _bucket_offsets(b, groups, {"_ordinal_one": "_ordinal_one"})
    b = b.join(F.broadcast(offsets), [*groups, "_bucket"])
    inner = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return b.withColumn(name, F.row_number().over(inner) - 1 + F.col("_o0")).drop("_bucket", "_ordinal_one", "_o0")
