"""Intermediate tables in the shared work folder, and sliced Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from frothguard.session import fresh_dir


class Scratch:
    """Writes a run's intermediate tables below one new folder and reads them back.

    A written table cuts the lineage, so lost executors cost only the tasks they ran. Spark deletes the
    shuffle files behind it once the driver has collected their plan, which is asked for at once: over a
    run of many steps they would fill the disks.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = fresh_dir(spark, purpose)
        self.tables = 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        table.write.parquet(path)
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(table.schema).parquet(path)


def sliced(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``; a longer text comes alone."""
    for batch in batches:
        step = max(1, int(batch.num_rows * most / max(1, batch.column(column).nbytes)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def unused(name: str, columns: list[str]) -> str:
    """``name``, lengthened until none of the columns has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
