"""Preprocessing fitted on training rows and applied to every row.

Statistics are computed by Spark over the training rows and reduced to one
small record per feature (bounded by the feature count), then applied as
literal expressions, so applying them costs no join and no second pass over
the training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frothguard.operators.quantiles import exact_percentiles, long_form

DEFAULT_CUT = "2026-05-01 00:00:00"


def training_rows(m: DataFrame, cut: str = DEFAULT_CUT) -> DataFrame:
    return m.filter(F.col("date") < F.to_timestamp(F.lit(cut)))


def fit_percentiles(train: DataFrame, features: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float]]:
    """Interpolated percentiles of each feature's non-null training values."""
    pct = exact_percentiles(long_form(train, [], list(features)), ["feature"], "value", list(probs))
    out: dict[str, dict[float, float]] = {}
    for r in pct.collect():
        out.setdefault(r["feature"], {})[r["q"]] = r["percentile"]
    return out


def fit_medians(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    return {f: v[0.5] for f, v in fit_percentiles(train, features, [0.5]).items()}


def fit_moments(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(mean, population standard deviation) of each feature's training values."""
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(features)}


def fit_null_features(train: DataFrame, features: Sequence[str]) -> list[str]:
    """Features with at least one null among training rows."""
    row = train.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(features)]).first()
    return [c for i, c in enumerate(features) if row[f"n{i}"] > 0]


def impute(df: DataFrame, medians: dict[str, float], features: Sequence[str]) -> DataFrame:
    """Nulls replaced by the training median; features without one stay null."""
    return df.withColumns({
        c: (F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) if c in medians else F.col(c).cast("double"))
        for c in features
    })


def clamp(value: Column, lo: float, hi: float) -> Column:
    """Clamp keeping nulls null."""
    return F.when(value < F.lit(lo), F.lit(lo)).when(value > F.lit(hi), F.lit(hi)).otherwise(value)


def percentile_bounds(train: DataFrame, features: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> dict[str, tuple[float, float]]:
    pct = fit_percentiles(train, features, [lo, hi])
    return {f: (v[lo], v[hi]) for f, v in pct.items()}


def iqr_bounds(train: DataFrame, features: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float]]:
    pct = fit_percentiles(train, features, [0.25, 0.75])
    return {f: (v[0.25] - k * (v[0.75] - v[0.25]), v[0.75] + k * (v[0.75] - v[0.25])) for f, v in pct.items()}


def clip(df: DataFrame, bounds: dict[str, tuple[float, float]], features: Sequence[str]) -> DataFrame:
    return df.withColumns({
        c: (clamp(F.col(c).cast("double"), *bounds[c]) if c in bounds else F.col(c).cast("double")) for c in features
    })


def scale(df: DataFrame, moments: dict[str, tuple[float | None, float | None]], features: Sequence[str]) -> DataFrame:
    """(x - mean) / sigma with population sigma; sigma 0 counts as 1."""
    out = {}
    for c in features:
        mean, sd = moments.get(c, (None, None))
        if mean is None:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd if sd else 1.0)
    return df.withColumns(out)


def sigma_flag_columns(moments: dict[str, tuple[float | None, float | None]], watched: Sequence[str]) -> dict[str, Column]:
    """0/1 flag per usable watched feature: |x - mean| >= 3 sigma; null x gives 0."""
    cols = {}
    for c in watched:
        mean, sd = moments.get(c, (None, None))
        if sd is None or sd == 0:
            continue
        cols[c] = F.coalesce((F.abs(F.col(c) - F.lit(mean)) >= F.lit(3 * sd)).cast("int"), F.lit(0))
    return cols


def stack_flags(df: DataFrame, keys: Sequence[str], flags: dict[str, Column], name: str) -> DataFrame:
    """Long form (keys..., feature, name) of per-feature flag columns."""
    if not flags:
        return df.select(*keys, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("int").alias(name)).limit(0)
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), v.alias(name)) for f, v in flags.items()]))
    return df.select(*keys, cells.alias("_c")).select(*keys, "_c.feature", F.col(f"_c.{name}").cast("int").alias(name))
