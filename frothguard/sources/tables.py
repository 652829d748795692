"""Readers for the flotation tables.

Each reader takes the folder that holds the tables (one Parquet dataset per
table, ``<folder>/<name>.parquet``) and returns a lazy DataFrame. Raw readings
are read with a declared all-text schema, never an inferred one, so a bad cell
can never change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from frothguard.columns import RAW_COLUMNS

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in RAW_COLUMNS
        if c not in ("batch_id", "ingested_at")
    ]
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RISK_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("circuit_id", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_readings(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw historian export: every signal and the hour stamp as text.

    ``fmt='csv'`` reads a headed CSV export with the same declared schema.
    """
    if fmt == "csv":
        path = f"{data_dir.rstrip('/')}/flotation_readings.csv"
        return spark.read.schema(RAW_READINGS_SCHEMA).option("header", True).csv(path)
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(table_path(data_dir, "flotation_readings"))


def read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores, one row per circuit, hour and experiment."""
    return spark.read.schema(RISK_SCORES_SCHEMA).parquet(table_path(data_dir, "risk_scores"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table (circuits, signal_catalog, experiment_settings, ...)."""
    return spark.read.parquet(table_path(data_dir, name))
