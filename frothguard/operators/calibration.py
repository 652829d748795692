"""Isotonic calibration of scores over any number of rows.

Adjacent scores whose observed rates fall are pooled into blocks. Blocks of separate score ranges are
found side by side and then pooled again, which gives the same result as pooling all rows in order. A
fit over n rows has at most about n ** (2/3) blocks, as their rates are growing fractions of whole
counts, so the last step stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 200
ROWS_PER_GROUP = 1_000_000
BLOCK = "low double, high double, positives long, rows long"


def pool_blocks(low: np.ndarray, high: np.ndarray, positives: np.ndarray, rows: np.ndarray) -> list[tuple[float, float, int, int]]:
    """Merge neighbours, given by ascending score, until the rate of positives only grows."""
    blocks: list[tuple[float, float, int, int]] = []
    for block in zip(low.tolist(), high.tolist(), positives.tolist(), rows.tolist(), strict=True):
        while blocks and blocks[-1][2] * block[3] >= block[2] * blocks[-1][3]:
            before = blocks.pop()
            block = (before[0], block[1], before[2] + block[2], before[3] + block[3])
        blocks.append(block)
    return blocks


def fit_blocks(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups..., low, high, positives, rows): the blocks of ``points(groups..., score, positives, rows)``."""
    steps = [i / RANGES for i in range(1, RANGES)]
    bounds = points.groupBy(*groups).agg(F.percentile_approx("score", steps).alias("bounds"))
    ranged = points.join(F.broadcast(bounds), list(groups)).select(
        *groups, F.size(F.filter("bounds", lambda b: b < F.col("score"))).alias("range"),
        F.col("score").alias("low"), F.col("score").alias("high"), "positives", "rows")
    kinds = ", ".join(f"`{g}` {points.schema[g].dataType.simpleString()}" for g in groups)

    def pool(part: pa.Table) -> pa.Table:
        part = part.sort_by("low")
        blocks = pool_blocks(*(part.column(c).to_numpy() for c in ("low", "high", "positives", "rows")))
        kept = {g: pa.array([part.column(g)[0].as_py()] * len(blocks), part.schema.field(g).type) for g in groups}
        types = {"low": pa.float64(), "high": pa.float64(), "positives": pa.int64(), "rows": pa.int64()}
        return pa.table(kept | {c: pa.array(v, t) for (c, t), v in zip(types.items(), zip(*blocks, strict=True), strict=True)})

    partial = ranged.groupBy(*groups, "range").applyInArrow(pool, f"{kinds}, {BLOCK}")
    return partial.groupBy(*groups).applyInArrow(pool, f"{kinds}, {BLOCK}")


def apply_blocks(scored: DataFrame, blocks: DataFrame, groups: Sequence[str], name: str = "calibrated") -> DataFrame:
    """``scored`` with the fitted rate at each row's ``score``; null for groups without blocks.

    Between the scores of neighbouring blocks the rate runs linearly, beyond all of them it stays level.
    Large groups are dealt out to several tasks, each with the group's blocks.
    """
    parts = -(-max(scored.count(), 1) // ROWS_PER_GROUP)
    dealt = scored.withColumn("_part", F.pmod(F.xxhash64(*scored.columns), F.lit(parts)))
    copies = blocks.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def look_up(rows: pa.Table, fitted: pa.Table) -> pa.Table:
        fitted = fitted.sort_by("low") if fitted.num_rows else fitted
        rates = np.repeat(fitted.column("positives").to_numpy() / fitted.column("rows").to_numpy(), 2)
        at = np.stack([fitted.column("low").to_numpy(), fitted.column("high").to_numpy()], axis=1).ravel()
        rows = rows.drop_columns(["_part"])
        if not len(at):
            return rows.append_column(name, pa.nulls(rows.num_rows, pa.float64()))
        scores = rows.column("score").to_numpy()
        above = np.searchsorted(at, scores, side="right")
        # rounding must not carry a rate past that of the next block
        found = np.clip(np.interp(scores, at, rates), rates[np.maximum(above - 1, 0)], rates[np.minimum(above, len(at) - 1)])
        return rows.append_column(name, pa.array(found))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema)
    keys = [*groups, "_part"]
    return dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(look_up, f"{schema}, {name} double")
