"""Repeatable stratified splits, folds, class weights and resampling.

Randomness is a seeded hash of the row key, so a row's draw does not depend on
partitioning or row order and a rerun gives the same rows. Positions within a
class come from ``ordering.ordinals`` (bucketed, exact), never from a
single-task window over the whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frothguard.columns import LABEL
from frothguard.operators.ordering import ordinals

KEYS = ["circuit_id", "date"]


def seeded_hash(seed: int, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def uniform(seed: int, *cols: Column) -> Column:
    """Uniform draw on [0, 1) from 53 bits of a seeded hash."""
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def class_ordinals(df: DataFrame, seed: int, label: str = LABEL) -> DataFrame:
    """0-based position of each row within its class in seeded-hash order."""
    keyed = df.withColumn("_h", seeded_hash(seed, *[F.col(k) for k in KEYS]))
    return ordinals(keyed, [label], "_h", KEYS, name="_ord").drop("_h")


def holdout_sizes(counts: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Test rows per class: floor shares plus largest remainders (class 0 first on ties)."""
    n = sum(counts.values())
    total = math.ceil(test_share * n - 1e-9)
    base = {c: math.floor(test_share * k + 1e-9) for c, k in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(test_share * counts[c] - base[c]), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_holdout(df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    counts = class_counts(df)
    sizes = holdout_sizes(counts, test_share)
    size = F.coalesce(*[F.when(F.col(LABEL) == c, F.lit(v)) for c, v in sizes.items()], F.lit(0))
    ranked = class_ordinals(df, seed)
    return ranked.withColumn("split", F.when(F.col("_ord") < size, "test").otherwise("train")).drop("_ord")


def stratified_kfold(df: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 1..k dealt round-robin along (class, hash) order, so class and total
    fold sizes each differ by at most one."""
    counts = class_counts(df)
    offset, start = 0, {}
    for c in sorted(counts):
        start[c] = offset
        offset += counts[c]
    shift = F.coalesce(*[F.when(F.col(LABEL) == c, F.lit(v)) for c, v in start.items()], F.lit(0))
    ranked = class_ordinals(df, seed)
    return ranked.withColumn("fold", ((F.col("_ord") + shift) % k + 1).cast("int")).drop("_ord")


def balanced_weight(counts: dict[int, int]) -> Column:
    n = sum(counts.values())
    return F.coalesce(*[F.when(F.col(LABEL) == c, F.lit(n / (2.0 * v))) for c, v in counts.items()])


def positive_weight(counts: dict[int, int]) -> Column:
    w = counts.get(0, 0) / max(counts.get(1, 0), 1)
    return F.when(F.col(LABEL) == 1, F.lit(float(w))).otherwise(F.lit(1.0))


def undersample(train: DataFrame, seed: int = 42) -> DataFrame:
    counts = class_counts(train)
    if len(counts) < 2 or min(counts.values()) == 0:
        return train.limit(0)
    minority = min(counts.values())
    ranked = class_ordinals(train, seed)
    return ranked.filter(F.col("_ord") < minority).drop("_ord")


def oversample(train: DataFrame, seed: int = 42) -> DataFrame:
    """Every row once (copy 0) plus draws with replacement from the smaller class."""
    counts = class_counts(train)
    base = train.withColumn("copy", F.lit(0))
    if len(counts) < 2:
        return base
    small = min(counts, key=lambda c: (counts[c], c))
    n_small, deficit = counts[small], max(counts.values()) - counts[small]
    if deficit == 0:
        return base
    pool = class_ordinals(train.filter(F.col(LABEL) == small), seed)
    spark = train.sparkSession
    draws = spark.range(0, deficit).select(
        F.col("id").alias("_draw"), F.pmod(seeded_hash(seed, F.lit("draw"), F.col("id")), F.lit(n_small)).alias("_ord"))
    picked = pool.join(draws, "_ord")
    copies = picked.withColumn("copy", F.row_number().over(Window.partitionBy(*KEYS).orderBy("_draw")))
    return base.unionByName(copies.drop("_ord", "_draw"))
