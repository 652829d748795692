"""Pairwise-complete Pearson correlations of many columns in one scan.

Each task accumulates, over its rows, the Gram-type sums of every column pair
restricted to rows where both are present: count, sums, sums of squares and
cross products (values shifted by a global reference mean to avoid
cancellation), and the pair-restricted minimum and maximum. Spark then sums the
``columns^2`` cells of all tasks by a grouped aggregate. A column that is
constant on a pair's rows (minimum equals maximum) gives a null correlation,
decided exactly rather than from a rounded variance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ("i", "j")]
    + [T.StructField(n, T.DoubleType()) for n in ("n", "sa", "saa", "sab", "lo", "hi")]
)


def _partition_sums(refs: np.ndarray):
    k = len(refs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        lo = np.full((k, k), np.inf); hi = np.full((k, k), -np.inf)
        seen = False
        for batch in batches:
            x = batch.to_numpy(dtype=float, na_value=np.nan)
            if x.size == 0:
                continue
            seen = True
            present = ~np.isnan(x)
            mask = present.astype(float)
            shifted = np.where(present, x - refs, 0.0)
            n += mask.T @ mask
            sa += shifted.T @ mask
            saa += (shifted * shifted).T @ mask
            sab += shifted.T @ shifted
            for j in range(k):
                rows = x[present[:, j]]
                if rows.shape[0]:
                    with np.errstate(all="ignore"):
                        lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(rows), np.inf, rows), axis=0))
                        hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(rows), -np.inf, rows), axis=0))
        if not seen:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel(), "sa": sa.ravel(), "saa": saa.ravel(), "sab": sab.ravel(),
            "lo": lo.ravel(), "hi": hi.ravel(),
        })

    return run


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, pairs, corr)`` for every ordered pair, diagonal included."""
    columns = list(columns)
    numeric = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = numeric.agg(*[F.avg(c).alias(c) for c in columns]).first()
    refs = np.array([0.0 if means[c] is None else means[c] for c in columns])
    cells = numeric.mapInPandas(_partition_sums(refs), CELL_SCHEMA)
    total = cells.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("saa").alias("saa"),
        F.sum("sab").alias("sab"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
    )
    other = total.select(
        F.col("j").alias("i"), F.col("i").alias("j"), F.col("sa").alias("sb"),
        F.col("saa").alias("sbb"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"),
    )
    both = total.join(other, ["i", "j"])
    names = F.array(*[F.lit(c) for c in columns])
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / F.col("n")
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / F.col("n")
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")
    valid = (F.col("n") >= 2) & (F.col("lo") < F.col("hi")) & (F.col("lo_b") < F.col("hi_b"))
    corr = F.when(valid, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))))
    return both.select(
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        F.col("n").cast("long").alias("pairs"),
        corr.alias("corr"),
    )
