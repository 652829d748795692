"""Typing of raw readings and the hourly rollup into the modelling table.

The historian stamps samples only with their hour, so one (circuit_id, date)
pair holds many raw rows. The rollup keeps one copy of rows that were delivered
twice, drops rows without a readable hour stamp and reduces each circuit-hour
to per-signal means, population spreads of the inputs and a sample count.

Plan shape: the raw rows are hash-partitioned once by (circuit_id, raw hour
text); de-duplication and the per-hour aggregates both run inside that
partitioning, so the whole rollup costs a single shuffle of the raw rows. The
hour text is parsed only after grouping, once per circuit-hour, which is exact
because the accepted layout maps text to time one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frothguard.columns import (
    CALENDAR, ELAPSED, INPUTS, LABEL, MODELLING_COLUMNS, RISK_LIMIT, ROW_COUNT,
    SIGNALS, STD_SUFFIX, TARGET,
)
from frothguard.functions.parse import HOUR_STAMP_PATTERN, parse_hour_stamp, parse_signal


def typed_readings(raw: DataFrame, *kept: str) -> DataFrame:
    """Every raw row, typed: hour stamp to timestamp, signal text to doubles.

    Rows are never dropped; unreadable cells become null. Columns named in ``kept`` stay.
    """
    return raw.select(
        "circuit_id",
        parse_hour_stamp(F.col("date")).alias("date"),
        *[parse_signal(F.col(s)).alias(s) for s in SIGNALS],
        "batch_id",
        "ingested_at",
        *kept,
    )


def hour_aggregates() -> list[Column]:
    """Per-hour means of all signals, population spreads of the inputs, count."""
    means = [F.avg(s).alias(s) for s in SIGNALS]
    spreads = [F.stddev_pop(s).alias(f"{s}{STD_SUFFIX}") for s in INPUTS]
    return means + spreads + [F.count(F.lit(1)).alias(ROW_COUNT)]


def hourly_rollup(raw: DataFrame) -> DataFrame:
    """One row per readable (circuit_id, date): means, spreads and row count.

    Rows identical in every column count once.
    """
    readable = raw.filter(F.col("date").rlike(HOUR_STAMP_PATTERN))
    distinct_rows = readable.repartition("circuit_id", "date").dropDuplicates()
    typed = distinct_rows.select(
        "circuit_id", "date", *[parse_signal(F.col(s)).alias(s) for s in SIGNALS]
    )
    hours = typed.groupBy("circuit_id", "date").agg(*hour_aggregates())
    return hours.withColumn("date", parse_hour_stamp(F.col("date"))).filter(
        F.col("date").isNotNull()
    )


def risk_label(target: Column, limit: float = RISK_LIMIT) -> Column:
    """1 when the target reaches the limit, else 0 (also when it is null)."""
    return F.when(target >= F.lit(limit), 1).otherwise(0).cast("int")


def with_calendar(df: DataFrame, time_col: str = "date") -> DataFrame:
    """hour, dayofweek (Monday 0 .. Sunday 6), day of month, month."""
    ts = F.col(time_col)
    return df.withColumns(
        {
            "hour": F.hour(ts).cast("int"),
            "dayofweek": F.weekday(ts).cast("int"),
            "day": F.dayofmonth(ts).cast("int"),
            "month": F.month(ts).cast("int"),
        }
    )


def elapsed_hours(ts: Column, origin: Column) -> Column:
    """Fractional hours from ``origin`` to ``ts``."""
    return (F.unix_micros(ts) - F.unix_micros(origin)) / F.lit(3.6e9)


def earliest_hour(raw: DataFrame) -> DataFrame:
    """One-row table with the earliest readable hour stamp of the raw rows.

    Every readable raw row yields a circuit-hour, so this equals the earliest
    date of the rollup, but costs only a pruned scan of one column and a global
    partial aggregate instead of a second pass over the rollup.
    """
    return raw.select(F.min(parse_hour_stamp(F.col("date"))).alias("_origin"))


def finish_modelling_table(hours: DataFrame, origin: DataFrame) -> DataFrame:
    """Add calendar parts, elapsed hours from ``origin`` and the risk label."""
    out = (
        with_calendar(hours)
        .crossJoin(F.broadcast(origin))
        .withColumn(ELAPSED, elapsed_hours(F.col("date"), F.col("_origin")))
        .withColumn(LABEL, risk_label(F.col(TARGET)))
    )
    return out.select(*MODELLING_COLUMNS)


def modelling_table(raw: DataFrame, origin: DataFrame | None = None) -> DataFrame:
    """The hourly modelling table of raw readings (see module docstring).

    Elapsed hours count from the one row of ``origin``, by default the earliest hour of ``raw``.
    """
    return finish_modelling_table(hourly_rollup(raw), earliest_hour(raw) if origin is None else origin)


__all__ = [
    "typed_readings", "hourly_rollup", "modelling_table", "finish_modelling_table",
    "earliest_hour", "with_calendar", "risk_label", "elapsed_hours", "hour_aggregates",
    "CALENDAR",
]
