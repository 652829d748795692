"""Incremental maintenance of the modelling table.

The hourly rollup is stored in one folder per day. Readings that land later are merged by
(circuit_id, date): only circuit-hours touched by a new readable row are recomputed, from all their
raw rows, so repeated rows split across two merges still count once. A day with changed hours gets a
new version beside the old one; files of all other days stay as they are, and merging the same rows
again writes nothing. Calendar columns and elapsed hours, which depend on the earliest hour of the
whole table, are added on reading.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frothguard.columns import INPUTS, ROW_COUNT, SIGNALS, STD_SUFFIX
from frothguard.functions.parse import HOUR_STAMP_PATTERN, parse_hour_stamp
from frothguard.operators.rollup import finish_modelling_table, hourly_rollup
from frothguard.session import fresh_dir
from frothguard.sources.sinks import write_parquet
from frothguard.sources.tables import read_raw_readings

CUTOFF = "2026-04-01 00:00:00"
KEYS = ["circuit_id", "date"]
DAY, VERSION = "stored_day", "stored_version"
STORED_HOURS = T.StructType(
    [T.StructField("circuit_id", T.StringType()), T.StructField("date", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in [*SIGNALS, *[f"{s}{STD_SUFFIX}" for s in INPUTS]]]
    + [T.StructField(ROW_COUNT, T.LongType()), T.StructField(DAY, T.DateType()), T.StructField(VERSION, T.IntegerType())]
)


def matching(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """A semi or anti join on ``columns`` in which nulls match nulls."""
    keys = others.select([F.col(c).alias(f"_other_{c}") for c in columns])
    return rows.join(keys, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns]), how)


def touched_hours(new_raw: DataFrame) -> DataFrame:
    readable = new_raw.filter(F.col("date").rlike(HOUR_STAMP_PATTERN))
    return readable.select("circuit_id", parse_hour_stamp(F.col("date")).alias("_hour")).filter("_hour IS NOT NULL").distinct()


def stored_hours(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of every stored day."""
    rows = spark.read.schema(STORED_HOURS).parquet(store)
    # one row per day, read from folder names alone
    newest = rows.groupBy(DAY).agg(F.max(VERSION).alias(VERSION))
    return rows.join(F.broadcast(newest), [DAY, VERSION], "left_semi").select(STORED_HOURS.names)


def store_days(hours: DataFrame, store: str, version: int) -> None:
    rows = hours.withColumns({DAY: F.to_date("date"), VERSION: F.lit(version)}).select(STORED_HOURS.names)
    rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY, VERSION).parquet(store)


def merge_readings(spark: SparkSession, store: str, all_raw: DataFrame, new_raw: DataFrame) -> None:
    """Bring the stored hours that ``new_raw`` touches up to date with ``all_raw``."""
    stored = stored_hours(spark, store)
    hour = parse_hour_stamp(F.col("date"))
    fresh = hourly_rollup(matching(all_raw.withColumn("_hour", hour), touched_hours(new_raw), ["circuit_id", "_hour"], "left_semi").drop("_hour"))
    # rows are only ever added to an hour, so an equal count means that nothing changed
    changed = write_parquet(
        matching(fresh, stored, [*KEYS, ROW_COUNT], "left_anti").withColumn(DAY, F.to_date("date")), f"{fresh_dir(spark, 'changed-hours')}/hours"
    )
    rest = matching(matching(stored, changed, [DAY], "left_semi"), changed, KEYS, "left_anti")
    latest = spark.read.schema(STORED_HOURS).parquet(store).agg(F.max(VERSION)).first()[0]
    store_days(rest.drop(VERSION).unionByName(changed), store, 0 if latest is None else latest + 1)


def modelling_table_upsert(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, folder: str | None = None) -> DataFrame:
    """Store the hours of readings that landed before ``cutoff``, merge the later ones, and return the whole table."""
    store = f"{folder or fresh_dir(spark, 'modelling-upsert')}/hours"
    raw = read_raw_readings(spark, data_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    store_days(hourly_rollup(raw.filter(F.col("ingested_at") < cut)), store, 0)
    merge_readings(spark, store, raw, raw.filter(F.col("ingested_at") >= cut))
    hours = stored_hours(spark, store)
    return finish_modelling_table(hours, hours.select(F.min("date").alias("_origin")))
