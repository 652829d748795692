"""Percentiles and quantile bins over long-form (group, value) tables.

Exact percentiles interpolate linearly between the order statistics at
positions ``q * (n - 1)``. They are found without holding a group's values in
one task: distinct values are counted, running counts come from
``ordering.running_totals``, and a broadcast table of the wanted ranks picks
the two neighbours of each position by an equi-join on the group with a range
filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frothguard.operators.ordering import DEFAULT_BUCKETS, running_totals

QUARTILE_EDGES = [0.0, 0.25, 0.5, 0.75, 1.0]


def long_form(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "feature") -> DataFrame:
    """Unpivot ``columns`` to ``(*keys, feature, position, value)`` as doubles."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias(name), F.lit(i).alias("position"), F.col(c).cast("double").alias("value"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("_cell")
    return df.select(*keys, stacked).select(*keys, f"_cell.{name}", "_cell.position", "_cell.value")


def _probs_table(spark: SparkSession, probs: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(float(p),) for p in probs], T.StructType([T.StructField("q", T.DoubleType())]))


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """``(*groups, q, percentile)`` for every group with a non-null value."""
    spark = df.sparkSession
    counted = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cum = running_totals(counted, groups, value, ["_n"], buckets=buckets)
    sizes = counted.groupBy(*groups).agg(F.sum("_n").alias("_total"))
    targets = (
        sizes.crossJoin(F.broadcast(_probs_table(spark, probs)))
        .withColumn("_pos", F.col("q") * (F.col("_total") - 1))
        .withColumn("_lo", F.floor("_pos"))
        .withColumn("_hi", F.ceil("_pos"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
    )
    before = F.col("_n_cum") - F.col("_n")
    hits_lo = (before <= F.col("_lo")) & (F.col("_lo") < F.col("_n_cum"))
    hits_hi = (before <= F.col("_hi")) & (F.col("_hi") < F.col("_n_cum"))
    joined = cum.join(F.broadcast(targets), list(groups)) if groups else cum.crossJoin(F.broadcast(targets))
    picked = (
        joined.filter(hits_lo | hits_hi)
        .groupBy(*groups, "q", "_frac")
        .agg(
            F.max(F.when(hits_lo, F.col(value))).alias("_vlo"),
            F.max(F.when(hits_hi, F.col(value))).alias("_vhi"),
        )
    )
    return picked.select(
        *groups,
        "q",
        F.when(F.col("_frac") == 0, F.col("_vlo"))
        .otherwise(F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
        .alias("percentile"),
    )


def approx_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 100000
) -> DataFrame:
    """``(*groups, q, percentile)`` from a mergeable sketch; each result is a data value.

    The rank error is at most ``1 / accuracy`` of the group size.
    """
    arr = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.percentile_approx(F.col(value), list(probs), accuracy).alias("_p"))
    )
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_p").alias("percentile"))
    return arr.select(*groups, F.explode(zipped).alias("_z")).select(*groups, "_z.q", "_z.percentile")


def wide_percentiles(long_percentiles: DataFrame, groups: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot ``(*groups, q, percentile)`` to one column per named probability."""
    return long_percentiles.groupBy(*groups).agg(
        *[F.max(F.when(F.col("q") == F.lit(q), F.col("percentile"))).alias(n) for q, n in names.items()]
    )


def quantile_edges(percentiles: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Distinct sorted bin edges per group from its ``(q, percentile)`` rows."""
    return percentiles.groupBy(*groups).agg(
        F.array_sort(F.array_distinct(F.collect_list("percentile"))).alias("edges")
    )


def bin_of(value: Column, edges: Column) -> Column:
    """1-based bin of ``value`` among ``edges`` e0 < e1 < ... < ek.

    Bin i holds (e(i-1), e(i)]; the first bin also holds e0. Null for a null
    value, a value outside [e0, ek], or fewer than two edges.
    """
    k = F.size(edges) - 1
    inner = F.slice(edges, 1, F.greatest(k, F.lit(1)))
    position = F.greatest(F.lit(1), F.size(F.filter(inner, lambda e: e < value)))
    inside = (k >= 1) & (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, -1))
    return F.when(value.isNotNull() & inside, position).cast("int")


def bin_bounds(edges: Column, b: Column) -> tuple[Column, Column]:
    """(low, high) edges of 1-based bin ``b``."""
    return F.element_at(edges, b), F.element_at(edges, b + 1)
