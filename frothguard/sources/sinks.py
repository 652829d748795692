"""Writers for job outputs: tables, CSV exports and one-row JSON records.

Side outputs go to a folder the caller names, or to a new folder under the
session's shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from frothguard.session import fresh_dir


def output_dir(df: DataFrame, purpose: str, folder: str | None = None) -> str:
    return folder.rstrip("/") if folder else fresh_dir(df.sparkSession, purpose)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Headed CSV export, overwriting."""
    df.write.option("header", True).csv(path)
    return path


def write_json_record(df: DataFrame, path: str) -> str:
    """A flat summary record as JSON."""
    df.coalesce(1).write.json(path)
    return path
