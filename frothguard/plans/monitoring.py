"""Watching the plant's signals: drift from month to month, and faults of single sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.columns import INPUTS, ROW_COUNT, SIGNALS, STD_COLUMNS
from frothguard.functions.parse import HOUR_STAMP_PATTERN, parse_hour_stamp, parse_signal
from frothguard.operators.ordering import running_totals
from frothguard.operators.quantiles import long_form
from frothguard.operators.rollup import modelling_table
from frothguard.session import fresh_dir
from frothguard.sources.sinks import write_parquet
from frothguard.sources.tables import read_raw_readings

WATCHED = [*SIGNALS, *STD_COLUMNS, ROW_COUNT]
# Laboratory results arrive every few hours and repeat in between, so only online sensors are judged.
SENSORS = [s for s in INPUTS if s not in ("iron_feed_pct", "silica_feed_pct")]
SAME_VALUE_HOURS = 3
FAR_DEVIATIONS = 3.0


def drift(hours: DataFrame, columns: list[str], folder: str) -> DataFrame:
    """Each column's distribution in every month but the first, against all earlier months.

    Values are counted once per month. One ordered pass over a column's values then carries the running
    counts of all months, which give medians and the largest distance of the two distributions.
    """
    cells = long_form(hours.withColumn("month", F.date_trunc("month", "date")), ["month"], columns, "column")
    counted = write_parquet(
        cells.groupBy("column", "month", F.round("value", 9).alias("value")).agg(F.count("*").alias("n")), f"{folder}/value_counts")
    months = [r.month for r in counted.select("month").distinct().orderBy("month").collect()]
    before = Window.partitionBy("column").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        counted.groupBy("column", "month")
        .agg(F.sum("n").alias("cells"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("count"))
        .withColumn("earlier_cells", F.sum("cells").over(before))
        .withColumn("earlier_count", F.sum("count").over(before))
        .where("earlier_cells IS NOT NULL")
    )
    if len(months) < 2:
        steps = counted.select("column", "month", "value", F.col("n").alias("earlier"), F.col("n").alias("own")).limit(0)
    else:
        # until[k] counts the rows of a value in months 0 to k
        until = [F.sum(F.when(F.col("month") <= F.lit(m), F.col("n")).otherwise(0)).alias(f"until{k}") for k, m in enumerate(months)]
        per_value = counted.where("value IS NOT NULL").groupBy("column", "value").agg(*until)
        names = [f"until{k}" for k in range(len(months))]
        running = running_totals(per_value, ["column"], "value", names)
        sides = [
            F.struct(F.lit(months[k]).alias("month"), F.col(f"until{k - 1}_cum").alias("earlier"),
                     (F.col(f"until{k}_cum") - F.col(f"until{k - 1}_cum")).alias("own"))
            for k in range(1, len(months))
        ]
        steps = running.select("column", "value", F.inline(F.array(*sides)))

    def median(reached: str, size: str):
        middle = [F.min(F.when(F.col(reached) > at, F.col("value"))) for at in (F.floor((F.col(size) - 1) / 2), F.floor(F.col(size) / 2))]
        return (middle[0] + middle[1]) / 2

    gap = F.abs(F.try_divide("earlier", "earlier_count") - F.try_divide("own", "count"))
    found = steps.join(F.broadcast(sizes), ["column", "month"]).groupBy("column", "month").agg(
        median("earlier", "earlier_count").alias("earlier_median"), median("own", "count").alias("median"), F.max(gap).alias("distance"))
    missing = lambda present, cells: (F.col(cells) - F.col(present)) / F.col(cells)
    return sizes.join(found, ["column", "month"], "left").select(
        "column", F.col("month").alias("period_start"), "earlier_count", "count",
        missing("earlier_count", "earlier_cells").alias("earlier_missing_rate"), missing("count", "cells").alias("missing_rate"),
        "earlier_median", "median", "distance")


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each signal, spread and grade moved in each month from all earlier hours."""
    return drift(modelling_table(read_raw_readings(spark, data_dir)), WATCHED, fresh_dir(spark, "monthly_drift"))


def sensor_hours(raw: DataFrame) -> DataFrame:
    """Mean, lowest and highest value of each sensor in each circuit-hour; repeated readings count once."""
    readable = raw.where(F.col("date").rlike(HOUR_STAMP_PATTERN))
    distinct = readable.repartition("circuit_id", "date").dropDuplicates()
    typed = distinct.select("circuit_id", "date", *[parse_signal(F.col(s)).alias(s) for s in SENSORS])
    hours = typed.groupBy("circuit_id", "date").agg(
        *[F.struct(F.avg(s).alias("mean"), F.min(s).alias("low"), F.max(s).alias("high")).alias(s) for s in SENSORS])
    cells = F.array(*[
        F.struct(F.lit(s).alias("signal"), *[F.col(f"{s}.{part}").alias(part) for part in ("mean", "low", "high")]) for s in SENSORS])
    stamped = hours.withColumn("date", parse_hour_stamp(F.col("date"))).where("date IS NOT NULL")
    return stamped.select("circuit_id", "date", F.inline(cells))


def fault_episodes(hours: DataFrame, same_value_hours: int = SAME_VALUE_HOURS) -> DataFrame:
    """Unbroken runs of suspect hours in ``hours(circuit_id, date, signal, mean, low, high)``.

    An hour is marked as silent without values, as stuck with the one value that it holds, and as outlier
    far from the sensor's average. Marked hours that follow each other with equal marks form an episode;
    hours that the table lacks don't part them. A window holds one sensor's hours.
    """
    sensor = ["circuit_id", "signal"]
    whole = Window.partitionBy(*sensor)
    spread = F.stddev_pop("mean").over(whole)
    far = (spread >= 1e-9) & (F.abs(F.col("mean") - F.avg("mean").over(whole)) >= FAR_DEVIATIONS * spread)
    marks = {
        "silent": F.when(F.col("mean").isNull(), 0.0),
        "stuck": F.when(F.col("low") == F.col("high"), F.col("low")),
        "outlier": F.when(far, 0.0),
    }
    marked = (
        hours.withColumn("place", F.row_number().over(whole.orderBy("date")))
        .withColumn("marks", F.array(*[F.struct(F.lit(kind).alias("kind"), mark.alias("mark")) for kind, mark in marks.items()]))
        .select(*sensor, "date", "mean", "place", F.inline("marks"))
        .where("mark IS NOT NULL")
    )
    alike = [*sensor, "kind", "mark"]
    # within equal marks, place and position grow together as long as no other hour comes between
    run = F.col("place") - F.row_number().over(Window.partitionBy(*alike).orderBy("place"))
    return (
        marked.withColumn("run", run)
        .groupBy(*alike, "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("hours"), F.avg("mean").alias("value"))
        .where((F.col("kind") != "stuck") | (F.col("hours") >= same_value_hours))
        .select(*sensor, "kind", "start_date", "end_date", "hours", "value")
    )


def sensor_fault_episodes(spark: SparkSession, data_dir: str, same_value_hours: int = SAME_VALUE_HOURS) -> DataFrame:
    """When each circuit's sensors were silent, stuck on one value or far off their usual level."""
    return fault_episodes(sensor_hours(read_raw_readings(spark, data_dir)), same_value_hours)
